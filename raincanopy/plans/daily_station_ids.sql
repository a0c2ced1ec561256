-- Non-NULL station ids of the newest response's sources, in order.
WITH newest AS (
    SELECT * FROM weather_responses
    QUALIFY row_number() OVER (PARTITION BY location_id, request_date ORDER BY fetched_at DESC, id DESC) = 1
)
SELECT location_id, request_date AS measure_day,
       list_filter(
           list_transform(
               COALESCE(from_json(body, '{"sources":[{"dwd_station_id":"VARCHAR"}]}').sources, []),
               lambda s: s.dwd_station_id),
           lambda x: x IS NOT NULL) AS source_dwd_station_ids
FROM newest
