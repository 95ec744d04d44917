-- Per series: samples, NaN samples, counter resets and missed 15-second scrapes.
WITH s AS (
    SELECT DISTINCT metric, list_sort(map_entries(labels)) AS series, labels, ts, value FROM metric_samples
), gaps AS (
    SELECT metric, series, labels, ts, value,
           (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY metric, series ORDER BY ts))) / 1e6 AS gap
    FROM s
), valid AS MATERIALIZED (
    SELECT metric, series, ts, value FROM s WHERE NOT isnan(CAST(value AS VARCHAR)::DOUBLE)
), steps AS MATERIALIZED (
    SELECT metric, series, value, lag(value) OVER (PARTITION BY metric, series ORDER BY ts, value) AS lag_value FROM valid
), drops AS (
    SELECT metric, series, count(*) FILTER (WHERE NOT isnan(lag_value) AND value < lag_value) AS resets
    FROM steps GROUP BY ALL
)
SELECT g.metric, any_value(g.labels) AS labels, count(*) AS samples,
       count(*) FILTER (WHERE isnan(g.value)) AS nan_samples,
       CAST(CASE WHEN g.metric LIKE '%\_total' ESCAPE '\' OR g.metric = 'log_end_offset'
                 THEN coalesce(any_value(d.resets), 0) ELSE 0 END AS BIGINT) AS resets,
       CAST(coalesce(sum(CASE WHEN g.gap > 22.5 THEN round_even(g.gap / 15, 0) - 1 END), 0) AS BIGINT) AS missed,
       min(g.ts) AS first_ts, max(g.ts) AS last_ts
FROM gaps g LEFT JOIN drops d USING (metric, series)
GROUP BY g.metric, g.series
