-- Horizon dates per location without a stored row or with an unfinished one.
WITH locs AS (
    SELECT location_id FROM weather_days UNION SELECT location_id FROM weather_responses
), dates AS (
    SELECT CAST(generate_series AS DATE) AS measure_day
    FROM generate_series(TIMESTAMP '2020-12-31', TIMESTAMP '2024-01-31', INTERVAL 1 DAY)
)
SELECT l.location_id, d.measure_day FROM locs l CROSS JOIN dates d
WHERE NOT EXISTS (SELECT 1 FROM weather_days w WHERE w.location_id = l.location_id AND w.measure_day = d.measure_day)
   OR EXISTS (SELECT 1 FROM weather_days w WHERE w.location_id = l.location_id AND w.measure_day = d.measure_day
              AND w.day_finished = false)
