-- Waterings of the 30 complete days before 2024-01-31.
SELECT id, tree_id, amount, "timestamp" FROM tree_waterings
WHERE "timestamp" >= TIMESTAMP '2024-01-01 00:00:00' AND "timestamp" < TIMESTAMP '2024-01-31 00:00:00'
