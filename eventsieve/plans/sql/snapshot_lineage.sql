-- Depth of every snapshot on the latest snapshot's chain (null when off it) and the chain's root.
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
), depths AS (
    SELECT snapshot_id, CAST(min(depth) AS BIGINT) AS depth FROM chain GROUP BY snapshot_id
)
SELECT s.snapshot_id, d.depth, d.depth IS NOT NULL AS on_current_chain,
       d.depth IS NOT NULL AND (s.parent_id IS NULL OR s.parent_id NOT IN (SELECT snapshot_id FROM table_snapshots)) AS root
FROM table_snapshots s LEFT JOIN depths d USING (snapshot_id)
