-- Square lattice cells over the stored block, corners inverted from stereographic km.
WITH spec AS (
    SELECT min(grid_row) AS r0, max(grid_row) AS r1, min(grid_col) AS c0, max(grid_col) AS c1 FROM grid_cells
), cells AS (
    SELECT CAST(r.range AS INTEGER) AS grid_row, CAST(c.range AS INTEGER) AS grid_col
    FROM spec, range(spec.r0, spec.r1 + 1) r, range(spec.c0, spec.c1 + 1) c
), corners AS (
    SELECT *, -523.4622 + grid_col AS xw, -523.4622 + grid_col + 1 AS xe,
           -3758.6447 - grid_row AS yn, -3758.6447 - grid_row - 1 AS ys FROM cells
)
SELECT CAST(grid_row AS BIGINT) * 900 + grid_col + 1 AS id, grid_row, grid_col,
       round(10 + degrees(atan2(xw, -yn)), 5) AS nw_lon,
       round(90 - 2 * degrees(atan(sqrt(xw * xw + yn * yn) / (6370.04 * (1 + sin(radians(60)))))), 5) AS nw_lat,
       round(10 + degrees(atan2(xe, -ys)), 5) AS se_lon,
       round(90 - 2 * degrees(atan(sqrt(xe * xe + ys * ys) / (6370.04 * (1 + sin(radians(60)))))), 5) AS se_lat
FROM corners
