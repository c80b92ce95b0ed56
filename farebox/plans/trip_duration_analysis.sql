-- Mean whole-minute duration (truncated toward zero) per pickup year, month, day and hour.
WITH clean AS (
    SELECT * FROM trip_records
    WHERE passenger_count > 0 AND trip_distance > 0 AND total_amount > 0 AND payment_type <> 6
),
g AS (
    SELECT CAST(year(tpep_pickup_datetime) AS BIGINT) AS year,
           CAST(month(tpep_pickup_datetime) AS BIGINT) AS month,
           CAST(day(tpep_pickup_datetime) AS BIGINT) AS day,
           CAST(hour(tpep_pickup_datetime) AS BIGINT) AS hour,
           sum(date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime)) AS s_min,
           count(date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime)) AS n_min,
           count(*) AS total_trips
    FROM clean
    GROUP BY ALL
)
SELECT year, month, day, hour,
       CASE WHEN n_min > 0 THEN CAST(sign(s_min) * ((2 * 100 * abs(s_min) + n_min) // (2 * n_min)) AS DOUBLE) / 100 END AS avg_trip_duration_min,
       CAST(total_trips AS BIGINT) AS total_trips
FROM g
