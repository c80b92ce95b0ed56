-- Per view row: mean distance, mean fare, trips and boroughs.
SELECT trip_date, pickup_hour, pickup_borough, dropoff_borough, avg_trip_distance, avg_fare_per_trip, total_trips
FROM avg_fare_analysis
WHERE year BETWEEN 2020 AND {as_of_year} AND trip_date IS NOT NULL AND pickup_hour IS NOT NULL AND pickup_borough IS NOT NULL AND dropoff_borough IS NOT NULL
