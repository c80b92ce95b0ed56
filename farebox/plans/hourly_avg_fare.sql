-- Unweighted mean of the view's mean fares per pickup hour.
SELECT pickup_hour,
       CAST(sum(CAST(round(avg_fare_per_trip * 100) AS BIGINT)) AS DOUBLE) / (count(avg_fare_per_trip) * 100) AS avg_fare_per_trip
FROM avg_fare_analysis
WHERE year BETWEEN 2020 AND {as_of_year} AND pickup_hour IS NOT NULL GROUP BY pickup_hour
