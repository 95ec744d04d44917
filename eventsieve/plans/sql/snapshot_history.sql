-- The five newest snapshots, listed oldest first.
WITH newest AS (
    SELECT * FROM table_snapshots ORDER BY timestamp_ms DESC, snapshot_id DESC LIMIT 5
)
SELECT CAST(row_number() OVER (ORDER BY timestamp_ms, snapshot_id) AS INTEGER) AS position,
       snapshot_id,
       make_timestamp(timestamp_ms * 1000) AS committed_at,
       coalesce(operation, '?') AS operation
FROM newest
