-- Trips per pickup borough and rate code description.
SELECT pickup_borough, rate_code_description, CAST(sum(total_trips) AS BIGINT) AS total_trips FROM rate_code_analysis
WHERE year BETWEEN 2020 AND {as_of_year} AND pickup_borough IS NOT NULL AND rate_code_description IS NOT NULL GROUP BY ALL
