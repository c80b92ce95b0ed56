-- Distinct base names of listed objects ending in '.parquet' (case-sensitive).
SELECT DISTINCT regexp_extract(path, '[^/]*$') AS source_file
FROM landing_listing
WHERE regexp_extract(path, '[^/]*$') LIKE '%.parquet'
