-- Trips and percentage of all trips per passenger category.
WITH g AS (
    SELECT passenger_category, sum(total_trips) AS total_trips FROM passenger_trends_by_season
    WHERE year BETWEEN 2020 AND {as_of_year} AND passenger_category IS NOT NULL GROUP BY passenger_category
)
SELECT passenger_category, CAST(total_trips AS BIGINT) AS total_trips,
       100.0 * CAST(total_trips AS DOUBLE) / CAST(sum(total_trips) OVER () AS DOUBLE) AS percentage
FROM g
