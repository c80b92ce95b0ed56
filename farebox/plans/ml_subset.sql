-- Clean card and cash trips picked up from 2024-11-01, years 2024 to as_of_year.
SELECT * FROM trip_records
WHERE passenger_count > 0 AND trip_distance > 0 AND total_amount > 0 AND payment_type <> 6
  AND tpep_pickup_datetime >= TIMESTAMP '2024-11-01 00:00:00'
  AND year(tpep_pickup_datetime) BETWEEN 2024 AND {as_of_year}
  AND payment_type IN (1, 2)
