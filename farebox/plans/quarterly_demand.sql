-- Trips per calendar quarter of each year, labelled like 2024Q4.
SELECT CAST(year(trip_date) AS VARCHAR) || 'Q' || CAST(quarter(trip_date) AS VARCHAR) AS quarter,
       CAST(sum(total_trips) AS BIGINT) AS total_trips
FROM demand_over_time
WHERE year BETWEEN 2020 AND {as_of_year} AND trip_date IS NOT NULL GROUP BY 1
