-- Unweighted mean of the view's tip percentages per pickup borough.
SELECT pickup_borough,
       CAST(sum(CAST(round(avg_tip_percentage * 100) AS BIGINT)) AS DOUBLE) / (count(avg_tip_percentage) * 100) AS avg_tip_percentage
FROM tipping_behavior_analysis
WHERE year BETWEEN 2020 AND {as_of_year} AND pickup_borough IS NOT NULL GROUP BY pickup_borough
