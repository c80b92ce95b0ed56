-- Daily trip counts from demand_over_time, years 2020 to as_of_year.
SELECT trip_date, total_trips FROM demand_over_time
WHERE year BETWEEN 2020 AND {as_of_year} AND trip_date IS NOT NULL
