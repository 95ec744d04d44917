-- The checkpoint duration gauge over the hour up to just after the last scrape, per 15-second step.
WITH bound AS (
    SELECT max(ts) + INTERVAL 1 MICROSECOND AS now FROM metric_samples
), s AS (
    SELECT DISTINCT list_sort(map_entries(labels)) AS series, labels['instance'] AS instance, ts, value
    FROM metric_samples, bound
    WHERE metric = 'checkpoint_duration_ms' AND NOT isnan(CAST(value AS VARCHAR)::DOUBLE)
      AND ts >= bound.now - INTERVAL 1 HOUR AND ts < bound.now
)
SELECT to_timestamp(floor(epoch_us(ts) / 15000000) * 15) AS step_start, any_value(instance) AS instance,
       arg_max(value, (ts, value)) AS value
FROM s GROUP BY series, step_start
