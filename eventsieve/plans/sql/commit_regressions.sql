-- Commits that reset a position, move it back, or point past the end of the log.
WITH unique_commits AS (
    SELECT DISTINCT group_id, topic, "partition", committed_offset, commit_time FROM consumer_commits
), ordered AS (
    SELECT *,
           lag(committed_offset) OVER w AS previous_offset,
           last_value(CASE WHEN committed_offset >= 0 THEN committed_offset END IGNORE NULLS)
               OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_valid
    FROM unique_commits
    WINDOW w AS (PARTITION BY group_id, topic, "partition" ORDER BY commit_time, committed_offset)
), ends AS (
    SELECT 'page_events' AS topic, "partition", max("offset") + 1 AS high FROM page_log GROUP BY "partition"
), judged AS (
    SELECT o.*, CASE WHEN o.committed_offset < 0 THEN 'reset'
                     WHEN e.high IS NOT NULL AND o.committed_offset > e.high THEN 'beyond_end'
                     WHEN o.last_valid IS NOT NULL AND o.committed_offset < o.last_valid THEN 'rewind' END AS kind
    FROM ordered o LEFT JOIN ends e USING (topic, "partition")
)
SELECT group_id, topic, "partition", commit_time, committed_offset, previous_offset, kind
FROM judged WHERE kind IS NOT NULL
