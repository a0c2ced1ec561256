-- Every stored reading per cell in time order (ties by id), values aligned.
SELECT geom_id, list(measured_at ORDER BY measured_at, id) AS measured,
       list(value ORDER BY measured_at, id) AS "values"
FROM rain_readings GROUP BY geom_id
