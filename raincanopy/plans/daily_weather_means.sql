-- Means as the sum of non-NULL values over the count of all records.
WITH newest AS (
    SELECT * FROM weather_responses
    QUALIFY row_number() OVER (PARTITION BY location_id, request_date ORDER BY fetched_at DESC, id DESC) = 1
), rec AS (
    SELECT location_id, request_date,
           unnest(from_json(body, '{"weather":[{"temperature":"DOUBLE","pressure_msl":"DOUBLE","wind_direction":"DOUBLE","wind_speed":"DOUBLE","cloud_cover":"DOUBLE","dew_point":"DOUBLE","relative_humidity":"DOUBLE","visibility":"DOUBLE","wind_gust_direction":"DOUBLE","wind_gust_speed":"DOUBLE"}]}').weather) AS r
    FROM newest
)
SELECT location_id, request_date AS measure_day,
       COALESCE(SUM(r.temperature), 0) / COUNT(*) AS avg_temperature_celsius,
       COALESCE(SUM(r.pressure_msl), 0) / COUNT(*) AS avg_pressure_msl,
       COALESCE(SUM(r.wind_direction), 0) / COUNT(*) AS avg_wind_direction_deg,
       COALESCE(SUM(r.wind_speed), 0) / COUNT(*) AS avg_wind_speed_kmh,
       COALESCE(SUM(r.cloud_cover), 0) / COUNT(*) AS avg_cloud_cover_percentage,
       COALESCE(SUM(r.dew_point), 0) / COUNT(*) AS avg_dew_point_celcius,
       COALESCE(SUM(r.relative_humidity), 0) / COUNT(*) AS avg_relative_humidity_percentage,
       COALESCE(SUM(r.visibility), 0) / COUNT(*) AS avg_visibility_m,
       COALESCE(SUM(r.wind_gust_direction), 0) / COUNT(*) AS avg_wind_gust_direction_deg,
       COALESCE(SUM(r.wind_gust_speed), 0) / COUNT(*) AS avg_wind_gust_speed_kmh
FROM rec GROUP BY location_id, request_date
