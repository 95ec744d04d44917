-- Per topic partition: offset range, records, gaps, repeats, time regressions, tombstones.
WITH distinct_offsets AS (
    SELECT topic, "partition", "offset", min(log_time) AS log_time FROM page_log GROUP BY ALL
), regress AS (
    SELECT topic, "partition", count(*) AS distinct_offsets,
           count(*) FILTER (WHERE log_time < prev_time) AS time_regressions
    FROM (SELECT *, lag(log_time) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev_time FROM distinct_offsets)
    GROUP BY ALL
)
SELECT l.topic, l."partition", min("offset") AS low, max("offset") AS high, count(*) AS records,
       max("offset") - min("offset") + 1 - any_value(r.distinct_offsets) AS gaps,
       count(*) - any_value(r.distinct_offsets) AS repeated_offsets,
       any_value(r.time_regressions) AS time_regressions,
       count(*) FILTER (WHERE value IS NULL) AS tombstones
FROM page_log l JOIN regress r USING (topic, "partition")
GROUP BY l.topic, l."partition"
