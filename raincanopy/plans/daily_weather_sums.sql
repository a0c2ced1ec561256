-- Sums over the records of the newest response per location and date.
WITH newest AS (
    SELECT * FROM weather_responses
    QUALIFY row_number() OVER (PARTITION BY location_id, request_date ORDER BY fetched_at DESC, id DESC) = 1
), rec AS (
    SELECT location_id, request_date,
           unnest(from_json(body, '{"weather":[{"precipitation":"DOUBLE","sunshine":"DOUBLE"}]}').weather) AS r
    FROM newest
)
SELECT location_id, request_date AS measure_day,
       COALESCE(SUM(r.precipitation), 0) AS sum_precipitation_mm_per_sqm,
       COALESCE(SUM(r.sunshine), 0) AS sum_sunshine_minutes
FROM rec GROUP BY location_id, request_date
