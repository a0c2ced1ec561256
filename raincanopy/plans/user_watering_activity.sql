-- Per user, everything watered before 2024-01-31.
SELECT uuid, COUNT(*) AS n_waterings, CAST(COALESCE(SUM(amount), 0) AS DOUBLE) AS liters,
       COUNT(DISTINCT tree_id) AS n_trees, COUNT(DISTINCT CAST("timestamp" AS DATE)) AS n_days,
       MIN("timestamp") AS first_at, MAX("timestamp") AS last_at
FROM tree_waterings
WHERE uuid IS NOT NULL AND "timestamp" < TIMESTAMP '2024-01-31'
GROUP BY uuid
