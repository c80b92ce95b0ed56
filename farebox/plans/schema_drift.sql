-- Per landing file, each column that is extra, missing, of another type or spelled with other letter case,
-- against the 19 delivered raw columns. A file's layout is its table's columns (without file_path).
WITH expected(column_name, expected_type) AS (
    VALUES ('VendorID', 'bigint'), ('tpep_pickup_datetime', 'timestamp_ntz'), ('tpep_dropoff_datetime', 'timestamp_ntz'),
           ('passenger_count', 'double'), ('trip_distance', 'double'), ('RatecodeID', 'double'),
           ('store_and_fwd_flag', 'string'), ('PULocationID', 'bigint'), ('DOLocationID', 'bigint'),
           ('payment_type', 'bigint'), ('fare_amount', 'double'), ('extra', 'double'), ('mta_tax', 'double'),
           ('tip_amount', 'double'), ('tolls_amount', 'double'), ('improvement_surcharge', 'double'),
           ('total_amount', 'double'), ('congestion_surcharge', 'double'), ('airport_fee', 'double')
),
layout AS (
    SELECT table_name, column_name,
           CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                          WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                          WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS found_type
    FROM information_schema.columns
    WHERE table_name IN ('landing_trips', 'landing_trips_legacy') AND lower(column_name) <> 'file_path'
),
files AS (
    SELECT DISTINCT 'landing_trips' AS table_name, file_path FROM landing_trips
    UNION ALL SELECT DISTINCT 'landing_trips_legacy', file_path FROM landing_trips_legacy
),
found AS (SELECT f.file_path, l.column_name, l.found_type FROM files f JOIN layout l USING (table_name)),
wanted AS (SELECT f.file_path, e.column_name, e.expected_type FROM (SELECT DISTINCT file_path FROM files) f, expected e)
SELECT coalesce(found.file_path, wanted.file_path) AS file_path,
       coalesce(found.column_name, wanted.column_name) AS column_name,
       found.found_type, wanted.expected_type
FROM found FULL OUTER JOIN wanted
  ON found.file_path = wanted.file_path AND lower(found.column_name) = lower(wanted.column_name)
WHERE found.column_name IS NULL OR wanted.column_name IS NULL
   OR found.found_type <> wanted.expected_type OR found.column_name <> wanted.column_name
