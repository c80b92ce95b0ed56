-- Trips per rate code description, largest first.
SELECT rate_code_description, CAST(sum(total_trips) AS BIGINT) AS total_trips FROM rate_code_analysis
WHERE year BETWEEN 2020 AND {as_of_year} AND rate_code_description IS NOT NULL GROUP BY rate_code_description ORDER BY total_trips DESC
