-- Horizon coverage of the stored weather per location.
WITH locs AS (
    SELECT location_id FROM weather_days UNION SELECT location_id FROM weather_responses
), per_day AS (
    SELECT location_id, measure_day, bool_and(COALESCE(day_finished, true)) AS done FROM weather_days
    WHERE measure_day BETWEEN DATE '2020-12-31' AND DATE '2024-01-31' GROUP BY 1, 2
)
SELECT l.location_id,
       (SELECT COUNT(*) FROM per_day p WHERE p.location_id = l.location_id AND p.done) AS n_finished,
       (SELECT COUNT(*) FROM per_day p WHERE p.location_id = l.location_id AND NOT p.done) AS n_unfinished,
       1127 - (SELECT COUNT(*) FROM per_day p WHERE p.location_id = l.location_id) AS n_missing,
       (SELECT COUNT(*) FROM weather_days w WHERE w.location_id = l.location_id AND w.measure_day < DATE '2020-12-31') AS n_expired
FROM locs l
