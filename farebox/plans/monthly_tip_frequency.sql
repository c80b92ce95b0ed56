-- Mean tip frequency per month labelled by its last day, every month from first to last included.
WITH m AS (
    SELECT last_day(trip_date) AS month_end,
           CAST(sum(CAST(round(tip_frequency_percentage * 100) AS BIGINT)) AS DOUBLE)
               / (count(tip_frequency_percentage) * 100) AS tip_frequency_percentage
    FROM tipping_behavior_analysis
    WHERE year BETWEEN 2020 AND {as_of_year} AND trip_date IS NOT NULL GROUP BY 1
),
spine AS (
    SELECT last_day(CAST(s AS DATE)) AS month_end
    FROM (SELECT unnest(generate_series(CAST(date_trunc('month', min(month_end)) AS TIMESTAMP),
                                        CAST(date_trunc('month', max(month_end)) AS TIMESTAMP),
                                        INTERVAL 1 MONTH)) AS s FROM m)
)
SELECT spine.month_end, m.tip_frequency_percentage FROM spine LEFT JOIN m USING (month_end)
