-- Hourly lag of every committing group on every input partition.
WITH span AS (
    SELECT date_trunc('hour', min(log_time)) + INTERVAL 1 HOUR AS first_end,
           date_trunc('hour', max(log_time)) + INTERVAL 1 HOUR AS last_end
    FROM page_log
), hours AS (
    SELECT unnest(generate_series(first_end, last_end, INTERVAL 1 HOUR)) AS hour_end FROM span
), parts AS (
    SELECT "partition", min("offset") AS low FROM page_log GROUP BY "partition"
), grps AS (
    SELECT DISTINCT group_id FROM consumer_commits WHERE topic = 'page_events'
), grid AS (
    SELECT h.hour_end, g.group_id, p."partition", p.low FROM hours h, grps g, parts p
), highs AS (
    SELECT g.hour_end, g.group_id, g."partition", g.low,
           coalesce((SELECT max(l."offset") + 1 FROM page_log l
                     WHERE l."partition" = g."partition" AND l.log_time < g.hour_end), g.low) AS high,
           (SELECT arg_max(c.committed_offset, (c.commit_time, c.committed_offset)) FROM consumer_commits c
             WHERE c.topic = 'page_events' AND c.group_id = g.group_id AND c."partition" = g."partition"
               AND c.commit_time < g.hour_end) AS committed
    FROM grid g
)
SELECT hour_end, group_id, "partition", CAST(high AS BIGINT) AS high, committed,
       CAST(CASE WHEN committed IS NULL OR committed < 0 THEN high - low ELSE greatest(0, high - committed) END AS BIGINT) AS lag
FROM highs
