-- Daily share of each labelled payment method, from the view.
SELECT trip_date, payment_method, payment_percentage FROM payment_type_trends
WHERE year BETWEEN 2020 AND {as_of_year} AND trip_date IS NOT NULL AND payment_method IS NOT NULL
