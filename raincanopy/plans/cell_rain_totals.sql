-- 30-day totals per cell from on-slot values of the newest load.
WITH newest AS (
    SELECT r.* FROM rain_readings r
    WHERE NOT EXISTS (
        SELECT 1 FROM rain_readings o
        WHERE o.geom_id = r.geom_id AND o.measured_at = r.measured_at AND o.id > r.id)
), win AS (
    SELECT * FROM newest WHERE measured_at > TIMESTAMP '2024-01-01 00:01:00'
), on_slot AS (
    SELECT * FROM win
    WHERE measured_at >= TIMESTAMP '2024-01-01 00:50:00' AND measured_at <= TIMESTAMP '2024-01-30 23:50:00'
      AND minute(measured_at) = 50 AND microsecond(measured_at) = 0
)
SELECT c.geom_id,
       CAST(COALESCE(SUM(s.value), 0) AS BIGINT) AS radolan_sum,
       COALESCE(SUM(s.value), 0) / 10.0 AS liters,
       CAST(COUNT(*) FILTER (WHERE s.value > 0) AS INTEGER) AS wet_hours
FROM (SELECT DISTINCT geom_id FROM win) c
LEFT JOIN on_slot s ON s.geom_id = c.geom_id
GROUP BY c.geom_id
