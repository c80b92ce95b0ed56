-- Box statistics of the view's mean totals per rate code description (linear quartiles, 1.5 IQR whiskers).
WITH v AS (
    SELECT rate_code_description, avg_fare FROM rate_code_analysis
    WHERE year BETWEEN 2020 AND {as_of_year} AND rate_code_description IS NOT NULL AND avg_fare IS NOT NULL
),
s AS (
    SELECT rate_code_description, count(*) AS n,
           quantile_cont(avg_fare, 0.25) AS q1, quantile_cont(avg_fare, 0.5) AS median,
           quantile_cont(avg_fare, 0.75) AS q3
    FROM v GROUP BY rate_code_description
)
SELECT s.rate_code_description, CAST(s.n AS BIGINT) AS n, s.q1, s.median, s.q3,
       min(v.avg_fare) FILTER (WHERE v.avg_fare >= s.q1 - 1.5 * (s.q3 - s.q1)) AS lower_whisker,
       max(v.avg_fare) FILTER (WHERE v.avg_fare <= s.q3 + 1.5 * (s.q3 - s.q1)) AS upper_whisker,
       CAST(count(*) FILTER (WHERE v.avg_fare < s.q1 - 1.5 * (s.q3 - s.q1) OR v.avg_fare > s.q3 + 1.5 * (s.q3 - s.q1)) AS BIGINT) AS outliers
FROM s JOIN v USING (rate_code_description)
GROUP BY s.rate_code_description, s.n, s.q1, s.median, s.q3
