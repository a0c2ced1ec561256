-- Positive values of the newest load per cell and calendar day.
SELECT r.geom_id, CAST(r.measured_at AS DATE) AS day, CAST(SUM(r.value) AS BIGINT) AS rain, COUNT(*) AS wet_hours
FROM rain_readings r
WHERE r.value > 0 AND NOT EXISTS (
    SELECT 1 FROM rain_readings o
    WHERE o.geom_id = r.geom_id AND o.measured_at = r.measured_at AND o.id > r.id)
GROUP BY 1, 2
