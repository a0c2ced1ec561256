-- Stored rain in litres plus the true watering sum per tree.
WITH w AS (
    SELECT tree_id, SUM(amount) AS s FROM tree_waterings
    WHERE "timestamp" >= TIMESTAMP '2024-01-01' AND "timestamp" < TIMESTAMP '2024-01-31'
    GROUP BY tree_id
)
SELECT t.id,
       COALESCE(t.radolan_sum, 0) / 10.0 AS rain_liters,
       CAST(COALESCE(w.s, 0) AS DOUBLE) AS watering_sum,
       COALESCE(t.radolan_sum, 0) / 10.0 + COALESCE(w.s, 0) AS total_liters
FROM street_trees t LEFT JOIN w ON w.tree_id = t.id
