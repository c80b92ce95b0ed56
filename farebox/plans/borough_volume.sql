-- Trips per pickup borough, largest first.
SELECT pickup_borough, CAST(sum(total_trips) AS BIGINT) AS total_trips FROM trip_volume_by_borough
WHERE year BETWEEN 2020 AND {as_of_year} AND pickup_borough IS NOT NULL GROUP BY pickup_borough ORDER BY total_trips DESC
