-- Sum and unweighted mean of the view's mean fares per borough pair.
SELECT pickup_borough, dropoff_borough,
       CAST(sum(CAST(round(avg_fare_per_trip * 100) AS BIGINT)) AS DOUBLE) / 100 AS sum_avg_fare_per_trip,
       CAST(sum(CAST(round(avg_fare_per_trip * 100) AS BIGINT)) AS DOUBLE) / (count(avg_fare_per_trip) * 100) AS mean_avg_fare_per_trip
FROM avg_fare_analysis
WHERE year BETWEEN 2020 AND {as_of_year} AND pickup_borough IS NOT NULL AND dropoff_borough IS NOT NULL GROUP BY ALL
