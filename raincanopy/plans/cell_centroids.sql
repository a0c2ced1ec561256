-- Shoelace area centroid of each cell ring, relative to its first vertex.
WITH ring AS (
    SELECT id, from_json(geometry, '{"coordinates":"DOUBLE[][][]"}').coordinates[1] AS r FROM grid_cells
), edges AS (
    SELECT id, r[1][1] AS x0, r[1][2] AS y0,
           r[i][1] - r[1][1] AS px, r[i][2] - r[1][2] AS py,
           r[i + 1][1] - r[1][1] AS qx, r[i + 1][2] - r[1][2] AS qy
    FROM ring, range(1, len(r)) t(i)
)
SELECT id,
       any_value(x0) + SUM((px + qx) * (px * qy - qx * py)) / (3 * SUM(px * qy - qx * py)) AS centroid_x,
       any_value(y0) + SUM((py + qy) * (px * qy - qx * py)) / (3 * SUM(px * qy - qx * py)) AS centroid_y
FROM edges GROUP BY id
