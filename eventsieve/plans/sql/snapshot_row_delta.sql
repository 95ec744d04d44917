-- Row counts as of the latest and the previous snapshot.
WITH RECURSIVE two AS (
    SELECT snapshot_id, row_number() OVER (ORDER BY timestamp_ms DESC, snapshot_id DESC) AS r
    FROM table_snapshots QUALIFY r <= 2
), chain(start_id, snapshot_id, depth) AS (
    SELECT snapshot_id, snapshot_id, 0 FROM two
    UNION ALL
    SELECT c.start_id, p.snapshot_id, c.depth + 1
    FROM chain c
    JOIN table_snapshots s ON s.snapshot_id = c.snapshot_id
    JOIN table_snapshots p ON p.snapshot_id = s.parent_id
    WHERE c.depth < (SELECT count(*) FROM table_snapshots)
), members AS (
    SELECT DISTINCT start_id, snapshot_id FROM chain
), counts AS (
    SELECT m.start_id, count(w.commit_id) AS n
    FROM members m LEFT JOIN window_counts w ON w.commit_id = m.snapshot_id
    GROUP BY m.start_id
)
SELECT l.snapshot_id AS latest_id, p.snapshot_id AS previous_id,
       CAST(cl.n AS BIGINT) AS current_rows, CAST(cp.n AS BIGINT) AS previous_rows,
       CAST(cl.n - cp.n AS BIGINT) AS delta
FROM two l JOIN two p ON l.r = 1 AND p.r = 2
JOIN counts cl ON cl.start_id = l.snapshot_id
JOIN counts cp ON cp.start_id = p.snapshot_id
