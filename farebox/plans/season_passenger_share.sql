-- Trips by season and category plus a subtotal per season, as percentages of all trips.
WITH w AS (
    SELECT * FROM passenger_trends_by_season
    WHERE year BETWEEN 2020 AND {as_of_year} AND season IS NOT NULL AND passenger_category IS NOT NULL
),
detail AS (SELECT season, passenger_category, sum(total_trips) AS total_trips FROM w GROUP BY ALL),
subtotal AS (SELECT season, CAST(NULL AS VARCHAR) AS passenger_category, sum(total_trips) AS total_trips FROM w GROUP BY season),
allrows AS (SELECT * FROM detail UNION ALL SELECT * FROM subtotal)
SELECT season, passenger_category, CAST(total_trips AS BIGINT) AS total_trips,
       100.0 * CAST(total_trips AS DOUBLE) / CAST((SELECT sum(total_trips) FROM w) AS DOUBLE) AS percentage
FROM allrows
