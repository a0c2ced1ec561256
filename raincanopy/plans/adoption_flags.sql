-- Adoption rows per tree and whether any names a user.
SELECT t.id,
       COUNT(a.id) AS n_rows,
       COALESCE(bool_or(a.uuid IS NOT NULL), false) AS is_adopted_by_users
FROM street_trees t LEFT JOIN tree_adoptions a ON a.tree_id = t.id
GROUP BY t.id
