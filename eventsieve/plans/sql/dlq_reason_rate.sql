-- Dead letters per second by reason label, per hour, from counter increases.
WITH s AS (
    SELECT DISTINCT list_sort(map_entries(labels)) AS series, labels['reason'] AS reason, ts, value
    FROM metric_samples WHERE metric = 'dlq_messages_total' AND NOT isnan(CAST(value AS VARCHAR)::DOUBLE)
), pairs AS (
    SELECT reason, ts, value, lag(value) OVER (PARTITION BY series ORDER BY ts, value) AS prev FROM s
)
SELECT to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS window_start, reason,
       sum(CASE WHEN value < prev THEN value ELSE value - prev END) / 3600 AS per_sec
FROM pairs WHERE prev IS NOT NULL GROUP BY 1, 2
