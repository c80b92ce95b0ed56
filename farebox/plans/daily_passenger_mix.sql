-- Trips per date and passenger category, the view's rows as they are.
SELECT trip_date, passenger_category, total_trips FROM passenger_trends_by_season
WHERE year BETWEEN 2020 AND {as_of_year} AND trip_date IS NOT NULL AND passenger_category IS NOT NULL
