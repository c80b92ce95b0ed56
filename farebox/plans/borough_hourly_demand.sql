-- Trips per pickup borough and hour, from peak_hours_by_zone (no year window).
SELECT Borough, pickup_hour, CAST(sum(total_trips) AS BIGINT) AS total_trips FROM peak_hours_by_zone
WHERE Borough IS NOT NULL AND pickup_hour IS NOT NULL GROUP BY Borough, pickup_hour
