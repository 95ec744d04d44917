-- Per streaming run: span, batches, records, failures, watermark and the latest batch.
WITH rows AS (SELECT DISTINCT * FROM run_progress)
SELECT run_id, max(query_id) AS query_id, min(reported_at) AS started_at, max(reported_at) AS ended_at,
       count(DISTINCT batch_id) AS batches, CAST(sum(records_in) AS BIGINT) AS records_in,
       CAST(sum(records_out) AS BIGINT) AS records_out,
       count(DISTINCT CASE WHEN status <> 'COMPLETED' THEN batch_id END) AS failed_batches,
       max(watermark_ms) AS max_watermark_ms,
       arg_max(status, (reported_at, batch_id)) AS last_status,
       arg_max(batch_id, (reported_at, batch_id)) AS last_batch_id,
       arg_max(duration_ms, (reported_at, batch_id)) AS last_duration_ms,
       arg_max(state_bytes, (reported_at, batch_id)) AS last_state_bytes
FROM rows GROUP BY run_id
