-- Readings strictly after the window start, no upper bound.
SELECT id, geom_id, value, measured_at FROM rain_readings
WHERE measured_at > TIMESTAMP '2024-01-01 00:01:00'
