-- Layer trees whose litres are multiplied by several adoption rows.
WITH v AS (
    SELECT unnest(from_json(geometry, '{"coordinates":"DOUBLE[][][]"}').coordinates[1]) AS xy FROM grid_cells
), b AS (
    SELECT min(xy[1]) AS xmin, min(xy[2]) AS ymin, max(xy[1]) AS xmax, max(xy[2]) AS ymax FROM v
), w AS (
    SELECT tree_id, SUM(amount) AS s FROM tree_waterings
    WHERE "timestamp" >= TIMESTAMP '2024-01-01' AND "timestamp" < TIMESTAMP '2024-01-31' GROUP BY tree_id
), a AS (
    SELECT tree_id, COUNT(*) AS n FROM tree_adoptions GROUP BY tree_id
)
SELECT t.id, a.n AS n_adoption_rows, w.s AS true_liters, w.s * a.n AS layer_liters
FROM street_trees t CROSS JOIN b JOIN w ON w.tree_id = t.id JOIN a ON a.tree_id = t.id
WHERE t.lng > b.xmin AND t.lng < b.xmax AND t.lat > b.ymin AND t.lat < b.ymax AND a.n >= 2 AND w.s > 0
