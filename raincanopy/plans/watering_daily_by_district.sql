-- Positive waterings of known trees per tidy district key and day.
SELECT lower(trim(t.bezirk)) AS district, CAST(w."timestamp" AS DATE) AS day,
       SUM(w.amount) AS liters, COUNT(*) AS n_waterings, COUNT(DISTINCT w.tree_id) AS n_trees
FROM tree_waterings w JOIN street_trees t ON t.id = w.tree_id
WHERE w."timestamp" < TIMESTAMP '2024-01-31' AND w.amount > 0
GROUP BY 1, 2
