-- Every landing row of both layouts in the raw schema, tagged with its file's base name.
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, CAST(passenger_count AS DOUBLE) AS passenger_count,
       trip_distance, CAST(RatecodeID AS DOUBLE) AS RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, Airport_fee AS airport_fee, regexp_extract(file_path, '[^/]*$') AS source_file
FROM landing_trips
UNION ALL
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, CAST(passenger_count AS DOUBLE),
       trip_distance, CAST(RatecodeID AS DOUBLE), store_and_fwd_flag, PULocationID, DOLocationID,
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, airport_fee, regexp_extract(file_path, '[^/]*$')
FROM landing_trips_legacy
