-- Daily fare, tip, toll and congestion revenue in long form; NULL amounts kept.
WITH w AS (SELECT * FROM total_fare_revenue_over_time WHERE year BETWEEN 2020 AND {as_of_year} AND trip_date IS NOT NULL)
SELECT trip_date, 'fare_revenue' AS component, fare_revenue AS amount FROM w
UNION ALL SELECT trip_date, 'tip_revenue', tip_revenue FROM w
UNION ALL SELECT trip_date, 'tolls_revenue', tolls_revenue FROM w
UNION ALL SELECT trip_date, 'congestion_revenue', congestion_revenue FROM w
