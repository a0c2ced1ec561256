-- Tree layer with true litres: window waterings summed per tree first, so
-- each watering counts once whatever the number of adoption rows.
WITH vertex AS (
    SELECT unnest(from_json(geometry, '{"coordinates":"DOUBLE[][][]"}').coordinates[1]) AS xy FROM grid_cells
), box AS (
    SELECT min(xy[1]) AS xmin, max(xy[1]) AS xmax, min(xy[2]) AS ymin, max(xy[2]) AS ymax FROM vertex
), water AS (
    SELECT tree_id, SUM(amount) AS litres FROM tree_waterings
    WHERE "timestamp" >= TIMESTAMP '2024-01-01' AND "timestamp" < TIMESTAMP '2024-01-31'
    GROUP BY tree_id
)
SELECT t.id, t.lat, t.lng,
       CAST(COALESCE(t.radolan_sum, 0) AS DOUBLE) AS radolan_sum,
       CAST(2024 - NULLIF(t.pflanzjahr, 0) AS INTEGER) AS age,
       CAST(COALESCE(w.litres, 0) AS DOUBLE) AS watering_sum,
       COALESCE(t.radolan_sum, 0) / 10.0 + COALESCE(w.litres, 0) AS total_water_sum_liters,
       EXISTS (SELECT 1 FROM tree_adoptions a WHERE a.tree_id = t.id AND a.uuid IS NOT NULL) AS is_adopted_by_users,
       t.bezirk AS district
FROM street_trees t CROSS JOIN box b LEFT JOIN water w ON w.tree_id = t.id
WHERE t.lng > b.xmin AND t.lng < b.xmax AND t.lat > b.ymin AND t.lat < b.ymax
