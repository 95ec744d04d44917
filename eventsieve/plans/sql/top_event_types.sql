-- Top five event types of the current table by summed event_count.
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
), totals AS (
    SELECT event_type, CAST(sum(coalesce(event_count, 0)) AS BIGINT) AS total
    FROM window_counts
    WHERE commit_id IN (SELECT snapshot_id FROM chain) AND event_type IS NOT NULL
    GROUP BY event_type
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, event_type COLLATE "binary" ASC) AS INTEGER) AS rank,
       event_type, total
FROM totals
QUALIFY rank <= 5
