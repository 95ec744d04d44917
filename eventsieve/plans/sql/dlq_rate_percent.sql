-- Dead-letter log growth as a percentage of input log growth per 5 minutes, with bands.
WITH s AS (
    SELECT DISTINCT list_sort(map_entries(labels)) AS series, labels['topic'] AS topic, ts, value
    FROM metric_samples WHERE metric = 'log_end_offset' AND NOT isnan(CAST(value AS VARCHAR)::DOUBLE)
), pairs AS (
    SELECT topic, ts, value, lag(value) OVER (PARTITION BY series ORDER BY ts, value) AS prev FROM s
), inc AS (
    SELECT to_timestamp(floor(epoch_us(ts) / 300000000) * 300) AS window_start, topic,
           CASE WHEN value < prev THEN value ELSE value - prev END AS increase
    FROM pairs WHERE prev IS NOT NULL
), rates AS (
    SELECT window_start,
           coalesce(sum(increase) FILTER (WHERE topic = 'dlq_events'), 0) / 300 AS dlq,
           coalesce(sum(increase) FILTER (WHERE topic = 'page_events'), 0) / 300 AS main,
           count(*) FILTER (WHERE topic IN ('dlq_events', 'page_events')) AS pairs
    FROM inc GROUP BY 1
)
SELECT window_start, 100 * dlq / greatest(main, 1) AS percent,
       CASE WHEN 100 * dlq / greatest(main, 1) < 5 THEN 'green'
            WHEN 100 * dlq / greatest(main, 1) < 10 THEN 'yellow' ELSE 'red' END AS band
FROM rates WHERE pairs > 0
