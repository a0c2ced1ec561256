-- Layer trees per tidy district key with true watering litres.
WITH v AS (
    SELECT unnest(from_json(geometry, '{"coordinates":"DOUBLE[][][]"}').coordinates[1]) AS xy FROM grid_cells
), b AS (
    SELECT min(xy[1]) AS xmin, min(xy[2]) AS ymin, max(xy[1]) AS xmax, max(xy[2]) AS ymax FROM v
), w AS (
    SELECT tree_id, SUM(amount) AS s FROM tree_waterings
    WHERE "timestamp" >= TIMESTAMP '2024-01-01' AND "timestamp" < TIMESTAMP '2024-01-31' GROUP BY tree_id
), layer AS (
    SELECT t.id, lower(trim(t.bezirk)) AS district, COALESCE(w.s, 0) AS watering_sum,
           COALESCE(t.radolan_sum, 0) / 10.0 AS rain,
           EXISTS (SELECT 1 FROM tree_adoptions a WHERE a.tree_id = t.id AND a.uuid IS NOT NULL) AS adopted
    FROM street_trees t CROSS JOIN b LEFT JOIN w ON w.tree_id = t.id
    WHERE t.lng > b.xmin AND t.lng < b.xmax AND t.lat > b.ymin AND t.lat < b.ymax
)
SELECT district, COUNT(*) AS n_trees, COUNT(*) FILTER (WHERE watering_sum > 0) AS n_watered,
       CAST(SUM(watering_sum) AS DOUBLE) AS liters_watered, AVG(rain) AS mean_rain_liters,
       COUNT(*) FILTER (WHERE adopted) AS n_adopted
FROM layer GROUP BY district
