-- Revenue components summed per year and month (exact cents); a sum over only NULLs is 0.
SELECT year, month, printf('%04d-%02d', year, month) AS year_month,
       CAST(coalesce(sum(CAST(round(fare_revenue * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS fare_revenue,
       CAST(coalesce(sum(CAST(round(tip_revenue * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS tip_revenue,
       CAST(coalesce(sum(CAST(round(tolls_revenue * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS tolls_revenue,
       CAST(coalesce(sum(CAST(round(congestion_revenue * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS congestion_revenue
FROM total_fare_revenue_over_time
WHERE year BETWEEN 2020 AND {as_of_year} AND month IS NOT NULL GROUP BY year, month
