-- Raw trips with positive riders, distance and total and a payment code other than 6.
SELECT * FROM trip_records
WHERE passenger_count > 0 AND trip_distance > 0 AND total_amount > 0 AND payment_type <> 6
