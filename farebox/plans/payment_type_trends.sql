-- Daily trips per payment code, each code's share of the day rounded half away to two decimals.
WITH clean AS (
    SELECT * FROM trip_records
    WHERE passenger_count > 0 AND trip_distance > 0 AND total_amount > 0 AND payment_type <> 6
),
per_code AS (
    SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, payment_type, count(*) AS total_trips
    FROM clean
    GROUP BY ALL
),
with_daily AS (
    SELECT *, sum(total_trips) OVER (PARTITION BY trip_date) AS daily_total_trips FROM per_code
)
SELECT trip_date,
       CAST(year(trip_date) AS BIGINT) AS year,
       CAST(month(trip_date) AS BIGINT) AS month,
       CAST(strftime(trip_date, '%U') AS BIGINT) AS week,
       CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
                         WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' END AS payment_method,
       CAST(total_trips AS BIGINT) AS total_trips,
       CAST(daily_total_trips AS BIGINT) AS daily_total_trips,
       CAST((2 * 10000 * total_trips + daily_total_trips) // (2 * daily_total_trips) AS DOUBLE) / 100 AS payment_percentage
FROM with_daily
