-- Recorded and actual added/total records per snapshot, and rows of unlisted commits.
WITH RECURSIVE chain(start_id, snapshot_id, depth) AS (
    SELECT snapshot_id, snapshot_id, 0 FROM table_snapshots
    UNION ALL
    SELECT c.start_id, p.snapshot_id, c.depth + 1
    FROM chain c
    JOIN table_snapshots s ON s.snapshot_id = c.snapshot_id
    JOIN table_snapshots p ON p.snapshot_id = s.parent_id
    WHERE c.depth < (SELECT count(*) FROM table_snapshots)
), added AS (
    SELECT commit_id, count(*) AS n FROM window_counts GROUP BY commit_id
), totals AS (
    SELECT m.start_id AS snapshot_id, sum(coalesce(a.n, 0)) AS actual_total
    FROM (SELECT DISTINCT start_id, snapshot_id FROM chain) m LEFT JOIN added a ON a.commit_id = m.snapshot_id
    GROUP BY m.start_id
), per_snapshot AS (
    SELECT s.snapshot_id,
           TRY_CAST(s.summary['added-records'] AS BIGINT) AS recorded_added,
           CAST(coalesce(a.n, 0) AS BIGINT) AS actual_added,
           TRY_CAST(s.summary['total-records'] AS BIGINT) AS recorded_total,
           CAST(t.actual_total AS BIGINT) AS actual_total
    FROM table_snapshots s LEFT JOIN added a ON a.commit_id = s.snapshot_id LEFT JOIN totals t USING (snapshot_id)
)
SELECT snapshot_id, recorded_added, actual_added, recorded_total, actual_total,
       recorded_added = actual_added AS added_ok, recorded_total = actual_total AS total_ok
FROM per_snapshot
UNION ALL
SELECT NULL, NULL, CAST(coalesce(sum(n), 0) AS BIGINT), NULL, NULL, NULL, NULL
FROM added WHERE commit_id NOT IN (SELECT snapshot_id FROM table_snapshots)
