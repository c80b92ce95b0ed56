-- Total revenue by day, week, month or year for all days, weekends (weekday 1 or 7) or weekdays.
WITH w AS (
    SELECT *, CAST(round(total_revenue * 100) AS BIGINT) AS c,
           CASE WHEN weekday IN (1, 7) THEN 'weekends' ELSE 'weekdays' END AS kind
    FROM total_fare_revenue_over_time WHERE year BETWEEN 2020 AND {as_of_year} AND trip_date IS NOT NULL
),
tagged AS (
    SELECT 'all' AS day_type, * FROM w
    UNION ALL SELECT kind AS day_type, * FROM w
),
periods AS (
    SELECT 'day' AS granularity, day_type, strftime(trip_date, '%Y-%m-%d') AS period, c FROM tagged
    UNION ALL SELECT 'week', day_type, CAST(week AS VARCHAR), c FROM tagged
    UNION ALL SELECT 'month', day_type, CAST(month AS VARCHAR), c FROM tagged
    UNION ALL SELECT 'year', day_type, CAST(year AS VARCHAR), c FROM tagged
)
SELECT granularity, day_type, period, CAST(coalesce(sum(c), 0) AS DOUBLE) / 100 AS total_revenue
FROM periods GROUP BY ALL
