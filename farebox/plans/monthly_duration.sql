-- Unweighted mean of the view's hourly mean durations per year and month.
SELECT year, month,
       CAST(sum(CAST(round(avg_trip_duration_min * 100) AS BIGINT)) AS DOUBLE) / (count(avg_trip_duration_min) * 100) AS avg_trip_duration_min
FROM trip_duration_analysis
WHERE year BETWEEN 2020 AND {as_of_year} AND month IS NOT NULL GROUP BY year, month
