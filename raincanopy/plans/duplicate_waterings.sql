-- Repeats: the previous submission of the same tree, user and amount is at most 10 s earlier.
WITH ordered AS (
    SELECT id, "timestamp",
           lag(id) OVER w AS prev_id, lag("timestamp") OVER w AS prev_ts
    FROM tree_waterings
    WHERE tree_id IS NOT NULL AND uuid IS NOT NULL AND amount IS NOT NULL
    WINDOW w AS (PARTITION BY tree_id, uuid, amount ORDER BY "timestamp", id)
)
SELECT id, prev_id AS repeat_of, epoch_us("timestamp" - prev_ts) / 1e6 AS gap_seconds
FROM ordered WHERE prev_id IS NOT NULL AND "timestamp" - prev_ts <= INTERVAL 10 SECOND
