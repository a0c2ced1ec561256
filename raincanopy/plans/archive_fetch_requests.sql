-- One archive address per folder and day from the checkpoint's last day to yesterday.
WITH days AS (
    SELECT CAST(UNNEST(generate_series(date_trunc('day', end_date), TIMESTAMP '2024-01-30', INTERVAL 1 DAY)) AS DATE) AS day
    FROM harvest_checkpoint WHERE id = 1
), tiles AS (
    SELECT DISTINCT regexp_extract(path, '^(.*)/[^/]*$', 1) AS tile FROM radar_archives
), requests AS (
    SELECT tile || '/RW-' || strftime(day, '%Y%m%d') || '.tar.gz' AS path, day FROM tiles CROSS JOIN days
)
SELECT path, day, 'https://opendata.dwd.de/climate_environment/CDC/grids_germany/hourly/radolan/recent/asc/' || path AS address
FROM requests
