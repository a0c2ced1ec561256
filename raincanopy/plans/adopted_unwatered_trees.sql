-- Trees adopted by a named user but not watered in the 30 complete days.
SELECT t.id,
       (SELECT COUNT(DISTINCT a.uuid) FROM tree_adoptions a WHERE a.tree_id = t.id) AS n_adopters,
       (SELECT MAX(w."timestamp") FROM tree_waterings w
        WHERE w.tree_id = t.id AND w."timestamp" < TIMESTAMP '2024-01-01') AS last_watered_at
FROM street_trees t
WHERE EXISTS (SELECT 1 FROM tree_adoptions a WHERE a.tree_id = t.id AND a.uuid IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM tree_waterings w WHERE w.tree_id = t.id
                  AND w."timestamp" >= TIMESTAMP '2024-01-01' AND w."timestamp" < TIMESTAMP '2024-01-31')
