-- The 20 young layer trees with the least true water per tidy district key.
WITH v AS (
    SELECT unnest(from_json(geometry, '{"coordinates":"DOUBLE[][][]"}').coordinates[1]) AS xy FROM grid_cells
), b AS (
    SELECT min(xy[1]) AS xmin, min(xy[2]) AS ymin, max(xy[1]) AS xmax, max(xy[2]) AS ymax FROM v
), w AS (
    SELECT tree_id, SUM(amount) AS s FROM tree_waterings
    WHERE "timestamp" >= TIMESTAMP '2024-01-01' AND "timestamp" < TIMESTAMP '2024-01-31' GROUP BY tree_id
), young AS (
    SELECT t.id, lower(trim(t.bezirk)) AS district, CAST(2024 - NULLIF(t.pflanzjahr, 0) AS INTEGER) AS age,
           COALESCE(t.radolan_sum, 0) / 10.0 + COALESCE(w.s, 0) AS total_liters
    FROM street_trees t CROSS JOIN b LEFT JOIN w ON w.tree_id = t.id
    WHERE t.lng > b.xmin AND t.lng < b.xmax AND t.lat > b.ymin AND t.lat < b.ymax
      AND 2024 - NULLIF(t.pflanzjahr, 0) BETWEEN 0 AND 15
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY district ORDER BY total_liters, id) AS INTEGER) AS rank FROM young
)
SELECT district, rank, id, age, total_liters FROM ranked WHERE rank <= 20
