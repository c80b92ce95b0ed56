-- Each raw trip column in table order: its Spark type name, filled values and the row count.
SELECT column_name, data_type, CAST(non_null AS BIGINT) AS non_null, CAST(n AS BIGINT) AS rows FROM (
SELECT 0 AS pos, 'VendorID' AS column_name, 'bigint' AS data_type, count(VendorID) AS non_null, count(*) AS n FROM trip_records
UNION ALL
SELECT 1 AS pos, 'tpep_pickup_datetime' AS column_name, 'timestamp_ntz' AS data_type, count(tpep_pickup_datetime) AS non_null, count(*) AS n FROM trip_records
UNION ALL
SELECT 2 AS pos, 'tpep_dropoff_datetime' AS column_name, 'timestamp_ntz' AS data_type, count(tpep_dropoff_datetime) AS non_null, count(*) AS n FROM trip_records
UNION ALL
SELECT 3 AS pos, 'passenger_count' AS column_name, 'double' AS data_type, count(passenger_count) AS non_null, count(*) AS n FROM trip_records
UNION ALL
SELECT 4 AS pos, 'trip_distance' AS column_name, 'double' AS data_type, count(trip_distance) AS non_null, count(*) AS n FROM trip_records
UNION ALL
SELECT 5 AS pos, 'RatecodeID' AS column_name, 'double' AS data_type, count(RatecodeID) AS non_null, count(*) AS n FROM trip_records
UNION ALL
SELECT 6 AS pos, 'store_and_fwd_flag' AS column_name, 'string' AS data_type, count(store_and_fwd_flag) AS non_null, count(*) AS n FROM trip_records
UNION ALL
SELECT 7 AS pos, 'PULocationID' AS column_name, 'bigint' AS data_type, count(PULocationID) AS non_null, count(*) AS n FROM trip_records
UNION ALL
SELECT 8 AS pos, 'DOLocationID' AS column_name, 'bigint' AS data_type, count(DOLocationID) AS non_null, count(*) AS n FROM trip_records
UNION ALL
SELECT 9 AS pos, 'payment_type' AS column_name, 'bigint' AS data_type, count(payment_type) AS non_null, count(*) AS n FROM trip_records
UNION ALL
SELECT 10 AS pos, 'fare_amount' AS column_name, 'double' AS data_type, count(fare_amount) AS non_null, count(*) AS n FROM trip_records
UNION ALL
SELECT 11 AS pos, 'extra' AS column_name, 'double' AS data_type, count(extra) AS non_null, count(*) AS n FROM trip_records
UNION ALL
SELECT 12 AS pos, 'mta_tax' AS column_name, 'double' AS data_type, count(mta_tax) AS non_null, count(*) AS n FROM trip_records
UNION ALL
SELECT 13 AS pos, 'tip_amount' AS column_name, 'double' AS data_type, count(tip_amount) AS non_null, count(*) AS n FROM trip_records
UNION ALL
SELECT 14 AS pos, 'tolls_amount' AS column_name, 'double' AS data_type, count(tolls_amount) AS non_null, count(*) AS n FROM trip_records
UNION ALL
SELECT 15 AS pos, 'improvement_surcharge' AS column_name, 'double' AS data_type, count(improvement_surcharge) AS non_null, count(*) AS n FROM trip_records
UNION ALL
SELECT 16 AS pos, 'total_amount' AS column_name, 'double' AS data_type, count(total_amount) AS non_null, count(*) AS n FROM trip_records
UNION ALL
SELECT 17 AS pos, 'congestion_surcharge' AS column_name, 'double' AS data_type, count(congestion_surcharge) AS non_null, count(*) AS n FROM trip_records
UNION ALL
SELECT 18 AS pos, 'airport_fee' AS column_name, 'double' AS data_type, count(airport_fee) AS non_null, count(*) AS n FROM trip_records
UNION ALL
SELECT 19 AS pos, 'source_file' AS column_name, 'string' AS data_type, count(source_file) AS non_null, count(*) AS n FROM trip_records
) ORDER BY pos
