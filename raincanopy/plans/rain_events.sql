-- Rain events: newest on-slot positive readings, split where a gap exceeds 3 hours.
WITH wet AS (
    SELECT r.* FROM rain_readings r
    WHERE r.value > 0 AND minute(r.measured_at) = 50 AND second(r.measured_at) = 0
      AND microsecond(r.measured_at) = 0
      AND NOT EXISTS (
        SELECT 1 FROM rain_readings o
        WHERE o.geom_id = r.geom_id AND o.measured_at = r.measured_at AND o.id > r.id)
), marked AS (
    SELECT *, CASE WHEN lag(measured_at) OVER w IS NULL
                     OR measured_at - lag(measured_at) OVER w > INTERVAL 3 HOUR THEN 1 ELSE 0 END AS new_event
    FROM wet WINDOW w AS (PARTITION BY geom_id ORDER BY measured_at, id)
), numbered AS (
    SELECT *, SUM(new_event) OVER (PARTITION BY geom_id ORDER BY measured_at, id) AS ev FROM marked
)
SELECT geom_id, MIN(measured_at) AS start_at, MAX(measured_at) AS end_at, COUNT(*) AS hours,
       CAST(SUM(value) AS BIGINT) AS rain
FROM numbered GROUP BY geom_id, ev
