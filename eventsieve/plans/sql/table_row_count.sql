-- Number of rows of the current aggregate table.
WITH RECURSIVE latest AS (
    SELECT snapshot_id FROM table_snapshots ORDER BY timestamp_ms DESC, snapshot_id DESC LIMIT 1
), chain(snapshot_id, depth) AS (
    SELECT snapshot_id, 0 FROM latest
    UNION ALL
    SELECT p.snapshot_id, c.depth + 1
    FROM chain c
    JOIN table_snapshots s ON s.snapshot_id = c.snapshot_id
    JOIN table_snapshots p ON p.snapshot_id = s.parent_id
    WHERE c.depth < (SELECT count(*) FROM table_snapshots)
)
SELECT CAST(count(*) AS BIGINT) AS row_count
FROM window_counts
WHERE commit_id IN (SELECT snapshot_id FROM chain)
