-- Input consumer lag per 15-second step and partition label.
WITH s AS (
    SELECT DISTINCT list_sort(map_entries(labels)) AS series, labels['partition'] AS "partition", ts, value
    FROM metric_samples
    WHERE metric = 'consumer_lag' AND labels['topic'] = 'page_events' AND NOT isnan(CAST(value AS VARCHAR)::DOUBLE)
), steps AS (
    SELECT series, any_value("partition") AS "partition",
           to_timestamp(floor(epoch_us(ts) / 15000000) * 15) AS step_start,
           arg_max(value, (ts, value)) AS value
    FROM s GROUP BY series, step_start
)
SELECT step_start, "partition", sum(value) AS lag FROM steps GROUP BY ALL
