-- Expected monthly files from 2022 to as_of_year that no listed object carries as its base name.
WITH expected AS (
    SELECT printf('yellow_tripdata_%04d-%02d.parquet', y, m) AS source_file, CAST(y AS BIGINT) AS year, CAST(m AS BIGINT) AS month
    FROM range(2022, {as_of_year} + 1) AS years(y), range(1, 13) AS months(m)
)
SELECT source_file, year, month FROM expected
WHERE source_file NOT IN (SELECT regexp_extract(path, '[^/]*$') FROM landing_listing)
