-- Trips per date and pickup borough.
SELECT trip_date, pickup_borough, CAST(sum(total_trips) AS BIGINT) AS total_trips FROM trip_volume_by_borough
WHERE year BETWEEN 2020 AND {as_of_year} AND trip_date IS NOT NULL AND pickup_borough IS NOT NULL GROUP BY trip_date, pickup_borough
