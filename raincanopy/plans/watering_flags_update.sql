-- Every watering with the flag set for exactly the 30 complete days.
SELECT id, tree_id, uuid, username, amount, "timestamp",
       COALESCE("timestamp" >= TIMESTAMP '2024-01-01' AND "timestamp" < TIMESTAMP '2024-01-31', false) AS included_in_map_layer
FROM tree_waterings
