-- Seven-calendar-day precipitation per chosen day, by self-join.
WITH chosen AS (
    SELECT * FROM weather_days
    QUALIFY row_number() OVER (PARTITION BY location_id, measure_day
                               ORDER BY CASE WHEN day_finished = false THEN 1 ELSE 0 END, id) = 1
)
SELECT a.location_id, a.measure_day,
       CAST(COALESCE(SUM(b.sum_precipitation_mm_per_sqm), 0) AS DOUBLE) AS precip_7d,
       CAST(COUNT(b.measure_day) AS INTEGER) AS days_present
FROM chosen a JOIN chosen b
  ON b.location_id = a.location_id AND b.measure_day BETWEEN a.measure_day - 6 AND a.measure_day
GROUP BY a.location_id, a.measure_day
