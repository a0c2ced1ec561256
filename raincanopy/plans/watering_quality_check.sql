-- Failing waterings with the first failing rule.
SELECT id, reason FROM (
    SELECT w.id,
           CASE WHEN NOT EXISTS (SELECT 1 FROM street_trees t WHERE t.id = w.tree_id) THEN 'unknown_tree'
                WHEN w.amount IS NULL THEN 'null_amount'
                WHEN w.amount <= 0 THEN 'nonpositive_amount'
                WHEN w.amount > 1000 THEN 'excessive_amount'
                WHEN w."timestamp" >= TIMESTAMP '2024-01-31 00:01:00' THEN 'future' END AS reason
    FROM tree_waterings w
) WHERE reason IS NOT NULL
