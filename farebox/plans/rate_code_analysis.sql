-- Monthly trips and rounded mean total per pickup borough and rate code (pickup end joined only).
WITH clean AS (
    SELECT * FROM trip_records
    WHERE passenger_count > 0 AND trip_distance > 0 AND total_amount > 0 AND payment_type <> 6
),
g AS (
    SELECT CAST(year(t.tpep_pickup_datetime) AS BIGINT) AS year,
           CAST(month(t.tpep_pickup_datetime) AS BIGINT) AS month,
           pz.Borough AS pickup_borough,
           t.RatecodeID AS RateCodeID,
           count(*) AS total_trips,
           sum(CAST(round(t.total_amount * 100) AS BIGINT)) AS s_fare, count(t.total_amount) AS n_fare
    FROM clean t
    JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
    GROUP BY ALL
)
SELECT year, month, pickup_borough, RateCodeID,
       CASE WHEN RateCodeID = 1 THEN 'Standard rate' WHEN RateCodeID = 2 THEN 'JFK'
            WHEN RateCodeID = 3 THEN 'Newark' WHEN RateCodeID = 4 THEN 'Nassau or Westchester'
            WHEN RateCodeID = 5 THEN 'Negotiated fare' WHEN RateCodeID = 6 THEN 'Group ride'
            ELSE 'Unknown' END AS rate_code_description,
       CAST(total_trips AS BIGINT) AS total_trips,
       CASE WHEN n_fare > 0 THEN CAST(sign(s_fare) * ((2 * abs(s_fare) + n_fare) // (2 * n_fare)) AS DOUBLE) / 100 END AS avg_fare
FROM g
