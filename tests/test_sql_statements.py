"""Spark jobs against their DuckDB statements, on the 10k-row tables and the odd-rows copy."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from eventsieve.plans import log_jobs, monitor_jobs, sql, table_jobs

TABLES = ["page_log", "consumer_commits", "window_counts", "table_snapshots", "run_progress", "metric_samples"]

JOBS = {
    "table_scan": table_jobs.table_scan,
    "table_row_count": table_jobs.table_row_count,
    "top_event_types": table_jobs.top_event_types,
    "snapshot_history": table_jobs.snapshot_history,
    "latest_snapshot": table_jobs.latest_snapshot,
    "snapshot_lineage": table_jobs.snapshot_lineage,
    "snapshot_expiry": table_jobs.snapshot_expiry,
    "snapshot_row_delta": table_jobs.snapshot_row_delta,
    "validate_table": table_jobs.validate_table,
    "aggregate_table_audit": table_jobs.aggregate_table_audit,
    "snapshot_record_reconciliation": table_jobs.snapshot_record_reconciliation,
    "consumer_lag": monitor_jobs.consumer_lag,
    "commit_regressions": monitor_jobs.commit_regressions,
    "consumer_lag_history": monitor_jobs.consumer_lag_history,
    "run_metrics": monitor_jobs.run_metrics,
    "run_restarts": monitor_jobs.run_restarts,
    "offset_gap_check": log_jobs.offset_gap_check,
    "ingest_rate_by_minute": log_jobs.ingest_rate_by_minute,
    "throughput_rate": monitor_jobs.throughput_rate,
    "dlq_rate_percent": monitor_jobs.dlq_rate_percent,
    "dlq_reason_rate": monitor_jobs.dlq_reason_rate,
    "lag_by_partition": monitor_jobs.lag_by_partition,
    "checkpoint_duration_series": monitor_jobs.checkpoint_duration_series,
    "counter_resets": monitor_jobs.counter_resets,
}


def normalize(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value)
    if isinstance(value, float):
        return ("f", None if math.isnan(value) else round(value, 6))
    if isinstance(value, dict):
        return ("m", tuple(sorted((k, normalize(v)) for k, v in value.items())))
    if isinstance(value, (list, tuple)):
        return ("l", tuple(normalize(v) for v in value))
    if hasattr(value, "asDict"):
        return normalize(tuple(value))
    return ("v", value)


def duckdb_rows(folder: str, name: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con.execute(sql.statement(name)).fetchall()


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_statement(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    got = sorted((normalize(tuple(r)) for r in JOBS[name](spark, folder).collect()), key=repr)
    want = sorted((normalize(tuple(r)) for r in duckdb_rows(folder, name)), key=repr)
    assert len(got) == len(want)
    assert got == want
