-- Unweighted mean of the view's hourly mean durations per English weekday name, Monday first.
WITH d AS (
    SELECT make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER)) AS dt, avg_trip_duration_min
    FROM trip_duration_analysis
    WHERE year BETWEEN 2020 AND {as_of_year} AND month IS NOT NULL AND day IS NOT NULL
)
SELECT dayname(dt) AS day_of_week,
       CAST(sum(CAST(round(avg_trip_duration_min * 100) AS BIGINT)) AS DOUBLE) / (count(avg_trip_duration_min) * 100) AS avg_trip_duration_min
FROM d GROUP BY dayname(dt), isodow(dt) ORDER BY isodow(dt)
