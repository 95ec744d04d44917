-- Records and payload bytes per arrival minute and partition.
SELECT date_trunc('minute', log_time) AS minute_start, "partition", count(*) AS records,
       CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS bytes,
       CAST(max(coalesce(octet_length(value), 0)) AS BIGINT) AS max_payload_bytes
FROM page_log GROUP BY ALL
