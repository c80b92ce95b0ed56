-- Trips per pickup hour and pickup borough and zone name; pickup end joined only.
WITH clean AS (
    SELECT * FROM trip_records
    WHERE passenger_count > 0 AND trip_distance > 0 AND total_amount > 0 AND payment_type <> 6
)
SELECT CAST(hour(t.tpep_pickup_datetime) AS BIGINT) AS pickup_hour,
       z.Borough AS Borough,
       z.Zone AS Zone,
       CAST(count(*) AS BIGINT) AS total_trips
FROM clean t JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY ALL
ORDER BY total_trips DESC
