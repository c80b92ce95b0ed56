-- Trips per pickup date with calendar parts (week Sunday-based 0-53, weekday 1 Sunday .. 7 Saturday).
WITH clean AS (
    SELECT * FROM trip_records
    WHERE passenger_count > 0 AND trip_distance > 0 AND total_amount > 0 AND payment_type <> 6
)
SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date,
       CAST(year(tpep_pickup_datetime) AS BIGINT) AS year,
       CAST(month(tpep_pickup_datetime) AS BIGINT) AS month,
       CAST(strftime(tpep_pickup_datetime, '%U') AS BIGINT) AS week,
       CAST(dayofweek(tpep_pickup_datetime) + 1 AS BIGINT) AS weekday,
       CAST(count(*) AS BIGINT) AS total_trips
FROM clean
GROUP BY ALL
ORDER BY trip_date
