-- Every hourly record of every response with its position.
WITH parsed AS (
    SELECT id, location_id, request_date,
           from_json(body, '{"weather":[{"precipitation":"DOUBLE","temperature":"DOUBLE","pressure_msl":"DOUBLE","sunshine":"DOUBLE","wind_direction":"DOUBLE","wind_speed":"DOUBLE","cloud_cover":"DOUBLE","dew_point":"DOUBLE","relative_humidity":"DOUBLE","visibility":"DOUBLE","wind_gust_direction":"DOUBLE","wind_gust_speed":"DOUBLE"}]}').weather AS w
    FROM weather_responses
), rec AS (
    SELECT id, location_id, request_date, unnest(w) AS r, unnest(range(len(w))) AS pos FROM parsed
)
SELECT id AS response_id, location_id, request_date, CAST(pos AS INTEGER) AS pos,
       r.precipitation, r.temperature, r.pressure_msl, r.sunshine, r.wind_direction, r.wind_speed,
       r.cloud_cover, r.dew_point, r.relative_humidity, r.visibility, r.wind_gust_direction, r.wind_gust_speed
FROM rec
