-- True litres and watering count per tree in the 30 complete days.
SELECT t.id,
       CAST(COALESCE((SELECT SUM(w.amount) FROM tree_waterings w
                      WHERE w.tree_id = t.id AND w."timestamp" >= TIMESTAMP '2024-01-01'
                        AND w."timestamp" < TIMESTAMP '2024-01-31'), 0) AS DOUBLE) AS watering_sum,
       (SELECT COUNT(*) FROM tree_waterings w
        WHERE w.tree_id = t.id AND w."timestamp" >= TIMESTAMP '2024-01-01'
          AND w."timestamp" < TIMESTAMP '2024-01-31') AS n_waterings
FROM street_trees t
