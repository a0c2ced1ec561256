-- Tree water layer as one statement: trees strictly inside the grid extent,
-- left-joined to window waterings and to adoptions before the sum, so the
-- litres of a tree are multiplied by its number of adoption rows.
WITH vertex AS (
    SELECT unnest(flatten(from_json(geometry, '{"coordinates":"DOUBLE[][][]"}').coordinates)) AS xy
    FROM grid_cells
), extent AS (
    SELECT min(xy[1]) AS xmin, max(xy[1]) AS xmax, min(xy[2]) AS ymin, max(xy[2]) AS ymax FROM vertex
)
SELECT t.id, t.lat, t.lng,
       CAST(COALESCE(t.radolan_sum, 0) AS DOUBLE) AS radolan_sum,
       CAST(2024 - NULLIF(t.pflanzjahr, 0) AS INTEGER) AS age,
       CAST(COALESCE(SUM(w.amount), 0) AS DOUBLE) AS watering_sum,
       COALESCE(t.radolan_sum, 0) / 10.0 + COALESCE(SUM(w.amount), 0) AS total_water_sum_liters,
       COALESCE(bool_or(a.uuid IS NOT NULL), false) AS is_adopted_by_users,
       t.bezirk AS district
FROM street_trees t
CROSS JOIN extent e
LEFT JOIN tree_waterings w
       ON w.tree_id = t.id
      AND w."timestamp" >= TIMESTAMP '2024-01-01 00:00:00'
      AND w."timestamp" < TIMESTAMP '2024-01-31 00:00:00'
LEFT JOIN tree_adoptions a ON a.tree_id = t.id
WHERE t.lng > e.xmin AND t.lng < e.xmax AND t.lat > e.ymin AND t.lat < e.ymax
GROUP BY t.id, t.lat, t.lng, t.radolan_sum, t.pflanzjahr, t.bezirk
