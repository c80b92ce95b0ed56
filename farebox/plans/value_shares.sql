-- Share of each year among the daily demand view's rows (one per pickup date of clean trips).
WITH dates AS (
    SELECT DISTINCT CAST(tpep_pickup_datetime AS DATE) AS trip_date FROM trip_records
    WHERE passenger_count > 0 AND trip_distance > 0 AND total_amount > 0 AND payment_type <> 6
),
years AS (SELECT CAST(year(trip_date) AS BIGINT) AS year FROM dates WHERE trip_date IS NOT NULL)
SELECT year, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM years) AS proportion
FROM years GROUP BY year ORDER BY proportion DESC
