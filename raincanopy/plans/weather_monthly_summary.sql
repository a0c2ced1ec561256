-- Monthly figures from one stored row per day: finished first, then lowest id.
WITH chosen AS (
    SELECT * FROM weather_days
    QUALIFY row_number() OVER (PARTITION BY location_id, measure_day
                               ORDER BY CASE WHEN day_finished = false THEN 1 ELSE 0 END, id) = 1
)
SELECT location_id, CAST(date_trunc('month', measure_day) AS DATE) AS month, COUNT(*) AS n_days,
       SUM(sum_precipitation_mm_per_sqm) AS precipitation, SUM(sum_sunshine_minutes) AS sunshine,
       AVG(avg_temperature_celsius) AS mean_temperature,
       MIN(avg_temperature_celsius) AS min_day_temperature, MAX(avg_temperature_celsius) AS max_day_temperature
FROM chosen GROUP BY 1, 2
