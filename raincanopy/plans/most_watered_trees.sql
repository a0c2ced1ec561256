-- Top 100 tree ids by litres before 2024-01-31.
WITH per AS (
    SELECT tree_id, SUM(amount) AS liters, COUNT(*) AS n_waterings FROM tree_waterings
    WHERE amount > 0 AND "timestamp" < TIMESTAMP '2024-01-31' GROUP BY tree_id
), ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY liters DESC, tree_id ASC) AS INTEGER) AS rank FROM per
)
SELECT r.rank, r.tree_id, r.liters, r.n_waterings,
       EXISTS (SELECT 1 FROM street_trees t WHERE t.id = r.tree_id) AS known
FROM ranked r WHERE r.rank <= 100
