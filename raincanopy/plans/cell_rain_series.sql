-- Dense 720-slot hourly series per cell: the newest load of each cell and
-- hour (no row with the same key and a higher id), window rows after
-- 2024-01-01 00:01, slots hourly at minute 50 from 2024-01-01 00:50.
WITH newest AS (
    SELECT r.* FROM rain_readings r
    WHERE NOT EXISTS (
        SELECT 1 FROM rain_readings o
        WHERE o.geom_id = r.geom_id AND o.measured_at = r.measured_at AND o.id > r.id)
), win AS (
    SELECT * FROM newest WHERE measured_at > TIMESTAMP '2024-01-01 00:01:00'
), cells AS (
    SELECT DISTINCT geom_id FROM win
), slots AS (
    SELECT range AS k, TIMESTAMP '2024-01-01 00:50:00' + range * INTERVAL 1 HOUR AS ts FROM range(720)
)
SELECT c.geom_id,
       list(CAST(COALESCE(w.value, 0) AS INTEGER) ORDER BY s.k) AS radolan_days,
       CAST(SUM(COALESCE(w.value, 0)) AS BIGINT) AS radolan_sum
FROM cells c CROSS JOIN slots s
LEFT JOIN win w ON w.geom_id = c.geom_id AND w.measured_at = s.ts
GROUP BY c.geom_id
