-- Means rounded half away to cents from exact cent sums, per date, pickup hour and borough pair.
WITH clean AS (
    SELECT * FROM trip_records
    WHERE passenger_count > 0 AND trip_distance > 0 AND total_amount > 0 AND payment_type <> 6
),
g AS (
    SELECT CAST(t.tpep_pickup_datetime AS DATE) AS trip_date,
           CAST(year(t.tpep_pickup_datetime) AS BIGINT) AS year,
           CAST(month(t.tpep_pickup_datetime) AS BIGINT) AS month,
           CAST(hour(t.tpep_pickup_datetime) AS BIGINT) AS pickup_hour,
           pz.Borough AS pickup_borough,
           dz.Borough AS dropoff_borough,
           sum(CAST(round(t.fare_amount * 100) AS BIGINT)) AS s_fare, count(t.fare_amount) AS n_fare,
           sum(CAST(round(t.total_amount * 100) AS BIGINT)) AS s_total, count(t.total_amount) AS n_total,
           sum(CAST(round(t.trip_distance * 100) AS BIGINT)) AS s_dist, count(t.trip_distance) AS n_dist,
           count(*) AS total_trips
    FROM clean t
    JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
    JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
    GROUP BY ALL
)
SELECT trip_date, year, month, pickup_hour, pickup_borough, dropoff_borough,
       CASE WHEN n_fare > 0 THEN CAST(sign(s_fare) * ((2 * abs(s_fare) + n_fare) // (2 * n_fare)) AS DOUBLE) / 100 END AS avg_fare_per_trip,
       CASE WHEN n_total > 0 THEN CAST(sign(s_total) * ((2 * abs(s_total) + n_total) // (2 * n_total)) AS DOUBLE) / 100 END AS avg_total_amount_per_trip,
       CASE WHEN n_dist > 0 THEN CAST(sign(s_dist) * ((2 * abs(s_dist) + n_dist) // (2 * n_dist)) AS DOUBLE) / 100 END AS avg_trip_distance,
       CAST(total_trips AS BIGINT) AS total_trips
FROM g
