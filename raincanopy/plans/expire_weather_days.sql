-- Stored days from the first horizon day on.
SELECT id, location_id, measure_day, day_finished FROM weather_days
WHERE measure_day >= DATE '2020-12-31'
