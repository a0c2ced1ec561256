-- Register rows failing each check.
WITH v AS (
    SELECT unnest(from_json(geometry, '{"coordinates":"DOUBLE[][][]"}').coordinates[1]) AS xy FROM grid_cells
), b AS (
    SELECT min(xy[1]) AS xmin, min(xy[2]) AS ymin, max(xy[1]) AS xmax, max(xy[2]) AS ymax FROM v
), t AS (
    SELECT s.*, COALESCE(s.lng > b.xmin AND s.lng < b.xmax AND s.lat > b.ymin AND s.lat < b.ymax, false) AS inside,
           list_sum(s.radolan_days) AS days_sum
    FROM street_trees s, b
)
SELECT 'null_position' AS "check", COUNT(*) FILTER (WHERE lng IS NULL OR lat IS NULL) AS n_trees FROM t
UNION ALL SELECT 'outside_extent', COUNT(*) FILTER (WHERE NOT inside) FROM t
UNION ALL SELECT 'unknown_age', COUNT(*) FILTER (WHERE pflanzjahr IS NULL OR pflanzjahr = 0) FROM t
UNION ALL SELECT 'future_planting', COUNT(*) FILTER (WHERE pflanzjahr > 2024) FROM t
UNION ALL SELECT 'null_district', COUNT(*) FILTER (WHERE bezirk IS NULL) FROM t
UNION ALL SELECT 'untidy_district', COUNT(*) FILTER (WHERE bezirk <> trim(bezirk)) FROM t
UNION ALL SELECT 'null_species', COUNT(*) FILTER (WHERE species IS NULL) FROM t
UNION ALL SELECT 'sum_mismatch', COUNT(*) FILTER (WHERE radolan_days IS NOT NULL AND (radolan_sum IS NULL OR COALESCE(days_sum, 0) <> radolan_sum)) FROM t
