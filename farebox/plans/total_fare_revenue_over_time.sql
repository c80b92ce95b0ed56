-- Revenue components per pickup date, summed exactly in cents.
WITH clean AS (
    SELECT * FROM trip_records
    WHERE passenger_count > 0 AND trip_distance > 0 AND total_amount > 0 AND payment_type <> 6
)
SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date,
       CAST(year(tpep_pickup_datetime) AS BIGINT) AS year,
       CAST(month(tpep_pickup_datetime) AS BIGINT) AS month,
       CAST(strftime(tpep_pickup_datetime, '%U') AS BIGINT) AS week,
       CAST(dayofweek(tpep_pickup_datetime) + 1 AS BIGINT) AS weekday,
       CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_revenue,
       CAST(sum(CAST(round(fare_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS fare_revenue,
       CAST(sum(CAST(round(tip_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS tip_revenue,
       CAST(sum(CAST(round(tolls_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS tolls_revenue,
       CAST(sum(CAST(round(congestion_surcharge * 100) AS BIGINT)) AS DOUBLE) / 100 AS congestion_revenue
FROM clean
GROUP BY ALL
