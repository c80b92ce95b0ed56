-- Single versus multiple passenger trips per pickup date, with the season.
WITH clean AS (
    SELECT * FROM trip_records
    WHERE passenger_count > 0 AND trip_distance > 0 AND total_amount > 0 AND payment_type <> 6
)
SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date,
       CAST(year(tpep_pickup_datetime) AS BIGINT) AS year,
       CAST(month(tpep_pickup_datetime) AS BIGINT) AS month,
       CASE WHEN month(tpep_pickup_datetime) IN (12, 1, 2) THEN 'Winter'
            WHEN month(tpep_pickup_datetime) IN (3, 4, 5) THEN 'Spring'
            WHEN month(tpep_pickup_datetime) IN (6, 7, 8) THEN 'Summer'
            WHEN month(tpep_pickup_datetime) IN (9, 10, 11) THEN 'Fall' END AS season,
       CASE WHEN passenger_count = 1 THEN 'Single Passenger' ELSE 'Multiple Passengers' END AS passenger_category,
       CAST(count(*) AS BIGINT) AS total_trips
FROM clean
GROUP BY ALL
ORDER BY trip_date
