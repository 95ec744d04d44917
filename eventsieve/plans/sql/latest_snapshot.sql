-- Details of the latest snapshot; one row of nulls when there is none.
WITH latest AS (
    SELECT * FROM table_snapshots ORDER BY timestamp_ms DESC, snapshot_id DESC LIMIT 1
)
SELECT l.snapshot_id, l.timestamp_ms, l.operation,
       CASE WHEN l.snapshot_id IS NOT NULL THEN coalesce(TRY_CAST(l.summary['added-records'] AS BIGINT), 0) END AS added_records,
       CASE WHEN l.snapshot_id IS NOT NULL THEN coalesce(TRY_CAST(l.summary['total-records'] AS BIGINT), 0) END AS total_records
FROM (SELECT 1) one LEFT JOIN latest l ON true
