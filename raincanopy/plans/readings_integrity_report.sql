-- Failing reading rows per validation check.
SELECT 'duplicate' AS "check", COUNT(*) AS n_rows FROM rain_readings r
WHERE EXISTS (SELECT 1 FROM rain_readings o WHERE o.geom_id = r.geom_id AND o.measured_at = r.measured_at AND o.id > r.id)
UNION ALL
SELECT 'off_slot', COUNT(*) FROM rain_readings WHERE NOT (minute(measured_at) = 50 AND second(measured_at) = 0 AND microsecond(measured_at) = 0)
UNION ALL
SELECT 'null_value', COUNT(*) FROM rain_readings WHERE value IS NULL
UNION ALL
SELECT 'nonpositive_value', COUNT(*) FROM rain_readings WHERE value <= 0
UNION ALL
SELECT 'unknown_cell', COUNT(*) FROM rain_readings r WHERE NOT EXISTS (SELECT 1 FROM grid_cells c WHERE c.id = r.geom_id)
UNION ALL
SELECT 'expired', COUNT(*) FROM rain_readings WHERE measured_at < TIMESTAMP '2024-01-01 00:01:00'
