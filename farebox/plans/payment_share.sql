-- Trips and share per labelled payment method; the largest is flagged.
WITH g AS (
    SELECT payment_method, sum(total_trips) AS total_trips FROM payment_type_trends
    WHERE year BETWEEN 2020 AND {as_of_year} AND payment_method IS NOT NULL GROUP BY payment_method
)
SELECT payment_method, CAST(total_trips AS BIGINT) AS total_trips,
       100.0 * CAST(total_trips AS DOUBLE) / CAST(sum(total_trips) OVER () AS DOUBLE) AS percentage,
       total_trips = max(total_trips) OVER () AS is_largest
FROM g
