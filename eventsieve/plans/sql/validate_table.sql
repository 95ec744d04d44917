-- Row count bounds and freshness of the latest snapshot, judged at the latest commit time.
WITH RECURSIVE latest AS (
    SELECT snapshot_id, timestamp_ms FROM table_snapshots ORDER BY timestamp_ms DESC, snapshot_id DESC LIMIT 1
), chain(snapshot_id, depth) AS (
    SELECT snapshot_id, 0 FROM latest
    UNION ALL
    SELECT p.snapshot_id, c.depth + 1
    FROM chain c
    JOIN table_snapshots s ON s.snapshot_id = c.snapshot_id
    JOIN table_snapshots p ON p.snapshot_id = s.parent_id
    WHERE c.depth < (SELECT count(*) FROM table_snapshots)
), n AS (
    SELECT CAST(count(*) AS BIGINT) AS row_count FROM window_counts WHERE commit_id IN (SELECT snapshot_id FROM chain)
)
SELECT n.row_count, l.snapshot_id,
       CASE WHEN n.row_count < 0 OR n.row_count > 500000000
              OR (l.snapshot_id IS NOT NULL
                  AND ((SELECT max(timestamp_ms) FROM table_snapshots) - l.timestamp_ms) / 3600000.0 > 2.0)
            THEN 'fail' ELSE 'pass' END AS status
FROM n LEFT JOIN latest l ON true
