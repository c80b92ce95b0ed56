-- Trips per pickup date and pickup-to-drop-off zone names; both ends joined.
WITH clean AS (
    SELECT * FROM trip_records
    WHERE passenger_count > 0 AND trip_distance > 0 AND total_amount > 0 AND payment_type <> 6
)
SELECT CAST(t.tpep_pickup_datetime AS DATE) AS trip_date,
       CAST(year(t.tpep_pickup_datetime) AS BIGINT) AS year,
       CAST(month(t.tpep_pickup_datetime) AS BIGINT) AS month,
       CAST(strftime(t.tpep_pickup_datetime, '%U') AS BIGINT) AS week,
       CAST(dayofweek(t.tpep_pickup_datetime) + 1 AS BIGINT) AS weekday,
       pz.Borough AS pickup_borough, pz.Zone AS pickup_zone,
       dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone,
       CAST(count(*) AS BIGINT) AS total_trips
FROM clean t
JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
GROUP BY ALL
