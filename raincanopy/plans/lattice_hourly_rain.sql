-- Areal rain per slot over all cells, dry cells counting 0.
WITH newest AS (
    SELECT r.* FROM rain_readings r
    WHERE r.measured_at > TIMESTAMP '2024-01-01 00:01:00' AND NOT EXISTS (
        SELECT 1 FROM rain_readings o
        WHERE o.geom_id = r.geom_id AND o.measured_at = r.measured_at AND o.id > r.id)
), slots AS (
    SELECT TIMESTAMP '2024-01-01 00:50:00' + range * INTERVAL 1 HOUR AS slot_time FROM range(720)
)
SELECT s.slot_time,
       COALESCE(SUM(n.value) FILTER (WHERE n.value > 0), 0) / (SELECT COUNT(*) FROM grid_cells) AS mean_rain,
       COUNT(n.value) FILTER (WHERE n.value > 0) AS wet_cells,
       CAST(COALESCE(MAX(n.value) FILTER (WHERE n.value > 0), 0) AS INTEGER) AS max_rain
FROM slots s LEFT JOIN newest n ON n.measured_at = s.slot_time
GROUP BY s.slot_time
