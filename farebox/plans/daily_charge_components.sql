-- Daily tax, congestion and airport totals in long form, NULL as 0.
WITH w AS (SELECT * FROM additional_charges_revenue WHERE year BETWEEN 2020 AND {as_of_year} AND trip_date IS NOT NULL)
SELECT trip_date, 'total_MTA_tax' AS charge, coalesce(total_MTA_tax, 0.0) AS amount FROM w
UNION ALL SELECT trip_date, 'total_congestion_surcharge', coalesce(total_congestion_surcharge, 0.0) FROM w
UNION ALL SELECT trip_date, 'total_airport_fees', coalesce(total_airport_fees, 0.0) FROM w
