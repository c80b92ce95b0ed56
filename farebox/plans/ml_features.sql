-- The eleven model inputs and the label of every model-table trip.
SELECT PULocationID, DOLocationID, passenger_count, trip_distance,
       CAST(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS DOUBLE) / 60000000 AS trip_duration,
       CAST(isodow(tpep_pickup_datetime) - 1 AS BIGINT) AS pickup_dayofweek,
       CAST(month(tpep_pickup_datetime) AS BIGINT) AS pickup_month,
       CAST(year(tpep_pickup_datetime) AS BIGINT) AS pickup_year,
       CAST(hour(tpep_pickup_datetime) AS BIGINT) AS pickup_hour,
       CAST(CASE WHEN isodow(tpep_pickup_datetime) >= 6 THEN 1 ELSE 0 END AS BIGINT) AS is_weekend,
       CAST(CASE WHEN payment_type = 1 THEN 1 ELSE 0 END AS BIGINT) AS is_credit_card,
       total_amount
FROM trip_records
WHERE passenger_count > 0 AND trip_distance > 0 AND total_amount > 0 AND payment_type <> 6
  AND tpep_pickup_datetime >= TIMESTAMP '2024-11-01 00:00:00'
  AND year(tpep_pickup_datetime) BETWEEN 2024 AND {as_of_year}
  AND payment_type IN (1, 2)
