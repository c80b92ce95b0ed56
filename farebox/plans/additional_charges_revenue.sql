-- Daily tax, congestion and airport charges; the combined charge is added per row (a NULL drops the row from it).
WITH clean AS (
    SELECT * FROM trip_records
    WHERE passenger_count > 0 AND trip_distance > 0 AND total_amount > 0 AND payment_type <> 6
),
g AS (
    SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date,
           count(*) AS total_trips,
           sum(CAST(round(mta_tax * 100) AS BIGINT)) AS s_mta,
           sum(CAST(round(congestion_surcharge * 100) AS BIGINT)) AS s_cong,
           sum(CAST(round(airport_fee * 100) AS BIGINT)) AS s_air,
           sum(CAST(round(mta_tax * 100) AS BIGINT) + CAST(round(congestion_surcharge * 100) AS BIGINT)
               + CAST(round(airport_fee * 100) AS BIGINT)) AS s_comb,
           count(CAST(round(mta_tax * 100) AS BIGINT) + CAST(round(congestion_surcharge * 100) AS BIGINT)
               + CAST(round(airport_fee * 100) AS BIGINT)) AS n_comb
    FROM clean
    GROUP BY ALL
)
SELECT trip_date,
       CAST(year(trip_date) AS BIGINT) AS year,
       CAST(month(trip_date) AS BIGINT) AS month,
       CAST(total_trips AS BIGINT) AS total_trips,
       CAST(s_mta AS DOUBLE) / 100 AS total_MTA_tax,
       CAST(s_cong AS DOUBLE) / 100 AS total_congestion_surcharge,
       CAST(s_air AS DOUBLE) / 100 AS total_airport_fees,
       CAST(s_comb AS DOUBLE) / 100 AS total_additional_revenue,
       CASE WHEN n_comb > 0 THEN CAST(sign(s_comb) * ((2 * abs(s_comb) + n_comb) // (2 * n_comb)) AS DOUBLE) / 100 END AS avg_additional_charge_per_trip
FROM g
