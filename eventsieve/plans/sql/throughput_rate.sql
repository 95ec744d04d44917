-- Records per second written by the job's tasks, per minute, from counter increases.
WITH s AS (
    SELECT DISTINCT metric, list_sort(map_entries(labels)) AS series, ts, value
    FROM metric_samples WHERE metric = 'task_records_out_total' AND NOT isnan(CAST(value AS VARCHAR)::DOUBLE)
), pairs AS (
    SELECT ts, value, lag(value) OVER (PARTITION BY series ORDER BY ts, value) AS prev FROM s
)
SELECT to_timestamp(floor(epoch_us(ts) / 60000000) * 60) AS window_start,
       sum(CASE WHEN value < prev THEN value ELSE value - prev END) / 60 AS records_per_sec
FROM pairs WHERE prev IS NOT NULL GROUP BY 1
