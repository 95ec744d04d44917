-- Lag of group 'clickstream-agg' on 'page_events' per partition, plus a total row.
WITH bounds AS (
    SELECT "partition", min("offset") AS low, max("offset") + 1 AS high
    FROM page_log WHERE topic = 'page_events' GROUP BY "partition"
), latest AS (
    SELECT "partition", arg_max(committed_offset, (commit_time, committed_offset)) AS committed
    FROM consumer_commits WHERE group_id = 'clickstream-agg' AND topic = 'page_events'
    GROUP BY "partition"
), per_partition AS (
    SELECT b."partition", b.low, b.high, l.committed,
           CAST(CASE WHEN l.committed IS NULL OR l.committed < 0 THEN b.high - b.low
                     ELSE greatest(0, b.high - l.committed) END AS BIGINT) AS lag
    FROM bounds b LEFT JOIN latest l USING ("partition")
)
SELECT * FROM per_partition
UNION ALL
SELECT NULL, NULL, NULL, NULL, CAST(coalesce(sum(lag), 0) AS BIGINT) FROM per_partition
