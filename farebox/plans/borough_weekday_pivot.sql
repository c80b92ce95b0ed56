-- Trips, pickup borough rows by weekday columns (1 Sunday .. 7 Saturday); NULL where none.
SELECT pickup_borough,
       CAST(sum(total_trips) FILTER (WHERE weekday = 1) AS BIGINT) AS "1",
       CAST(sum(total_trips) FILTER (WHERE weekday = 2) AS BIGINT) AS "2",
       CAST(sum(total_trips) FILTER (WHERE weekday = 3) AS BIGINT) AS "3",
       CAST(sum(total_trips) FILTER (WHERE weekday = 4) AS BIGINT) AS "4",
       CAST(sum(total_trips) FILTER (WHERE weekday = 5) AS BIGINT) AS "5",
       CAST(sum(total_trips) FILTER (WHERE weekday = 6) AS BIGINT) AS "6",
       CAST(sum(total_trips) FILTER (WHERE weekday = 7) AS BIGINT) AS "7"
FROM popular_pickup_dropoff
WHERE year BETWEEN 2020 AND {as_of_year} AND pickup_borough IS NOT NULL AND weekday IS NOT NULL GROUP BY pickup_borough
