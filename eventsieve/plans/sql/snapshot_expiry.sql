-- Snapshots older than 7 days before the latest commit time, never the latest itself.
WITH latest AS (
    SELECT snapshot_id, timestamp_ms FROM table_snapshots ORDER BY timestamp_ms DESC, snapshot_id DESC LIMIT 1
)
SELECT s.snapshot_id, s.timestamp_ms
FROM table_snapshots s
WHERE s.timestamp_ms < (SELECT max(timestamp_ms) FROM table_snapshots) - 7 * 86400000
  AND s.snapshot_id NOT IN (SELECT snapshot_id FROM latest)
