-- Each run after a query's first: the run before it, the downtime and the batches run twice.
WITH rows AS (SELECT DISTINCT * FROM run_progress),
runs AS (
    SELECT query_id, run_id, min(reported_at) AS first_at, max(reported_at) AS last_at,
           min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
    FROM rows GROUP BY query_id, run_id
), paired AS (
    SELECT *, lag(run_id) OVER w AS previous_run_id, lag(last_at) OVER w AS previous_last_at,
           lag(last_batch_id) OVER w AS previous_last_batch_id
    FROM runs WINDOW w AS (PARTITION BY query_id ORDER BY first_at, run_id)
), batches AS (SELECT DISTINCT run_id, batch_id FROM rows)
SELECT p.query_id, p.run_id, p.previous_run_id,
       CAST(epoch_ms(p.first_at) - epoch_ms(p.previous_last_at) AS BIGINT) AS downtime_ms,
       (SELECT count(*) FROM batches a JOIN batches b ON a.batch_id = b.batch_id
         WHERE a.run_id = p.run_id AND b.run_id = p.previous_run_id) AS replayed_batches,
       p.first_batch_id, p.previous_last_batch_id
FROM paired p WHERE p.previous_run_id IS NOT NULL
