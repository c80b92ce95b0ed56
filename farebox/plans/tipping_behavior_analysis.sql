-- Card trips: tip frequency and rounded means per date, pickup hour and borough pair.
-- The tip share is held in units of 1e-8 per trip; its mean is rounded half away to 1e-4, then shown as a percentage.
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
           count(*) AS total_trips,
           count(*) FILTER (WHERE t.tip_amount > 0) AS tipped_trips,
           sum(CAST(round(t.tip_amount * 100) AS BIGINT)) AS s_tip, count(t.tip_amount) AS n_tip,
           sum(CAST(round(t.total_amount * 100) AS BIGINT)) AS s_total, count(t.total_amount) AS n_total,
           sum(CAST(round(t.fare_amount * 100) AS BIGINT)) AS s_fare, count(t.fare_amount) AS n_fare,
           sum(CAST(round(t.tip_amount / nullif(t.total_amount, 0) * 100000000) AS BIGINT)) AS s_ratio,
           count(t.tip_amount / nullif(t.total_amount, 0)) AS n_ratio
    FROM clean t
    JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
    JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
    WHERE t.payment_type = 1
    GROUP BY ALL
)
SELECT trip_date, year, month, pickup_hour, pickup_borough, dropoff_borough,
       CAST(total_trips AS BIGINT) AS total_trips,
       CAST(tipped_trips AS BIGINT) AS tipped_trips,
       CAST((2 * 10000 * tipped_trips + total_trips) // (2 * total_trips) AS DOUBLE) / 100 AS tip_frequency_percentage,
       CASE WHEN n_tip > 0 THEN CAST(sign(s_tip) * ((2 * abs(s_tip) + n_tip) // (2 * n_tip)) AS DOUBLE) / 100 END AS avg_tip_amount,
       CASE WHEN n_total > 0 THEN CAST(sign(s_total) * ((2 * abs(s_total) + n_total) // (2 * n_total)) AS DOUBLE) / 100 END AS avg_total_fare,
       CASE WHEN n_fare > 0 THEN CAST(sign(s_fare) * ((2 * abs(s_fare) + n_fare) // (2 * n_fare)) AS DOUBLE) / 100 END AS avg_fare,
       CASE WHEN n_ratio > 0 THEN CAST(sign(s_ratio) * ((2 * abs(s_ratio) + n_ratio * 10000) // (2 * n_ratio * 10000)) AS DOUBLE) / 100 END AS avg_tip_percentage
FROM g
