-- Box over every vertex of every cell polygon.
WITH v AS (
    SELECT unnest(from_json(geometry, '{"coordinates":"DOUBLE[][][]"}').coordinates[1]) AS xy FROM grid_cells
)
SELECT min(xy[1]) AS xmin, min(xy[2]) AS ymin, max(xy[1]) AS xmax, max(xy[2]) AS ymax FROM v
