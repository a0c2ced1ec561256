-- Planned horizon dates of located places, with their address.
WITH locs AS (
    SELECT location_id, arg_max(lat, (fetched_at, id)) AS lat, arg_max(lon, (fetched_at, id)) AS lon
    FROM weather_responses GROUP BY location_id
), dates AS (
    SELECT CAST(generate_series AS DATE) AS request_date
    FROM generate_series(TIMESTAMP '2020-12-31', TIMESTAMP '2024-01-31', INTERVAL 1 DAY)
)
SELECT l.location_id, d.request_date, l.lat, l.lon,
       printf('https://api.brightsky.dev/weather?date=%s&lat=%.6f&lon=%.6f', strftime(d.request_date, '%Y-%m-%d'), l.lat, l.lon) AS address
FROM locs l CROSS JOIN dates d
WHERE NOT EXISTS (SELECT 1 FROM weather_days w WHERE w.location_id = l.location_id AND w.measure_day = d.request_date)
   OR EXISTS (SELECT 1 FROM weather_days w WHERE w.location_id = l.location_id AND w.measure_day = d.request_date
              AND w.day_finished = false)
