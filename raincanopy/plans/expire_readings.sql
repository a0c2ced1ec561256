-- Readings kept by retention; the cut-off instant itself stays.
SELECT id, geom_id, value, measured_at FROM rain_readings
WHERE measured_at >= TIMESTAMP '2024-01-01 00:01:00'
