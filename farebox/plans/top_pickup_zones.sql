-- The ten pickup zone names with most trips, ties broken by name.
SELECT pickup_zone, CAST(sum(total_trips) AS BIGINT) AS total_trips FROM popular_pickup_dropoff
WHERE year BETWEEN 2020 AND {as_of_year} AND pickup_zone IS NOT NULL GROUP BY pickup_zone
ORDER BY total_trips DESC, pickup_zone LIMIT 10
