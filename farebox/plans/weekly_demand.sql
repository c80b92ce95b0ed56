-- Trips per Sunday-based week number, years pooled.
SELECT week, CAST(sum(total_trips) AS BIGINT) AS total_trips FROM demand_over_time
WHERE year BETWEEN 2020 AND {as_of_year} AND week IS NOT NULL GROUP BY week
