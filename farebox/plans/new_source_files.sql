-- Listed trip file names not yet carried by any raw row.
SELECT DISTINCT regexp_extract(path, '[^/]*$') AS source_file
FROM landing_listing
WHERE regexp_extract(path, '[^/]*$') LIKE '%.parquet'
  AND regexp_extract(path, '[^/]*$') NOT IN (SELECT source_file FROM trip_records WHERE source_file IS NOT NULL)
