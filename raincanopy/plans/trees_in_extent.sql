-- Trees strictly inside the grid box.
WITH v AS (
    SELECT unnest(from_json(geometry, '{"coordinates":"DOUBLE[][][]"}').coordinates[1]) AS xy FROM grid_cells
), b AS (
    SELECT min(xy[1]) AS xmin, min(xy[2]) AS ymin, max(xy[1]) AS xmax, max(xy[2]) AS ymax FROM v
)
SELECT t.id, t.lng, t.lat FROM street_trees t, b
WHERE t.lng > b.xmin AND t.lng < b.xmax AND t.lat > b.ymin AND t.lat < b.ymax
