-- Trips per calendar month, years pooled.
SELECT month, CAST(sum(total_trips) AS BIGINT) AS total_trips FROM demand_over_time
WHERE year BETWEEN 2020 AND {as_of_year} AND month IS NOT NULL GROUP BY month
