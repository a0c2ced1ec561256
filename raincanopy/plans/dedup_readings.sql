-- Readings with no newer load of the same cell and hour.
SELECT r.id, r.geom_id, r.value, r.measured_at FROM rain_readings r
WHERE NOT EXISTS (
    SELECT 1 FROM rain_readings o
    WHERE o.geom_id = r.geom_id AND o.measured_at = r.measured_at AND o.id > r.id)
