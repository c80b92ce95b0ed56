-- Trips per year and month, dated by the first of the month.
SELECT year, month, make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), 1) AS date,
       CAST(sum(total_trips) AS BIGINT) AS total_trips
FROM popular_pickup_dropoff
WHERE year BETWEEN 2020 AND {as_of_year} AND month IS NOT NULL GROUP BY year, month
