"""The dead-letter monitor and the raw events table, on small logs made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from eventsieve.plans import monitor_jobs
from eventsieve.sources import sinks

START = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
RAW_SCHEMA = (
    "event_id string, user_id string, session_id string, event_type string, page_url string, country_code string, "
    "device_type string, timestamp_ms bigint, duration_ms int, extra map<string,string>, ingested_at timestamp_ntz, "
    "ingested_day date"
)


def scratch(spark, name: str) -> str:
    return tempfile.mkdtemp(prefix=f"{name}-", dir=spark.conf.get("spark.checkpoint.dir"))


def write_log(spark, payloads: list[str | None], committed: int) -> str:
    """A made-up log of one partition, a record a second, and the main group's committed offset."""
    base = scratch(spark, "monitor")
    rows = [
        (0, k, "page_events", START + dt.timedelta(seconds=k), None, p.encode() if p is not None else None)
        for k, p in enumerate(payloads)
    ]
    schema = "partition int, offset bigint, topic string, log_time timestamp, msg_key string, value binary"
    spark.createDataFrame(rows, schema).write.parquet(f"{base}/page_log.parquet")
    commits = [("clickstream-agg", "page_events", 0, committed, START)]
    schema = "group_id string, topic string, partition int, committed_offset bigint, commit_time timestamp"
    spark.createDataFrame(commits, schema).write.parquet(f"{base}/consumer_commits.parquet")
    return base


def event(k: int, **changes) -> str:
    fields = {
        "event_id": f"made-up-{k}", "user_id": f"reader-{k}", "session_id": "visit", "event_type": "click",
        "page_url": "/start", "country_code": "PT", "device_type": "mobile",
        "timestamp_ms": int(START.timestamp() * 1000),
    }
    return json.dumps(fields | changes)


def test_breach_is_reported_and_recorded(spark):
    bad = [event(k, event_type="nod") for k in range(3)] + ["not json"]
    base = write_log(spark, [event(9)] * 6 + bad, committed=4)
    alerts = f"{scratch(spark, 'alerts')}/records"
    row = monitor_jobs.dlq_monitor_hourly(spark, base, alerts_dir=alerts).first()
    assert (row.main_lag, row.dlq_lag, row.dlq_rate, row.exceeded, row.sample_size) == (6, 4, 0.4, True, 4)
    assert [r["count"] for r in row.top_reasons] == [3, 1]
    monitor_jobs.dlq_monitor_hourly(spark, base, alerts_dir=alerts)
    assert [r.dlq_lag for r in spark.read.parquet(alerts).collect()] == [4, 4]
    ranked = monitor_jobs.top_dlq_reasons(spark, base).collect()
    assert [(r["rank"], r["count"], r["dlq_rate"]) for r in ranked] == [(1, 3, 0.4), (2, 1, 0.4)]


def test_rate_at_the_threshold_raises_nothing(spark):
    base = write_log(spark, [event(k) for k in range(19)] + ["not json"], committed=1)
    alerts = Path(scratch(spark, "alerts")) / "records"
    row = monitor_jobs.dlq_monitor_hourly(spark, base, alerts_dir=str(alerts)).first()
    assert (row.main_lag, row.dlq_lag, row.dlq_rate, row.exceeded, row.top_reasons) == (19, 1, 0.05, False, [])
    assert not alerts.exists()
    assert monitor_jobs.top_dlq_reasons(spark, base).count() == 0


def test_sample_keeps_order_time_and_limit(spark):
    letters = [
        (0, k, START + dt.timedelta(seconds=k), value)
        for k, value in enumerate(['{"reason":"a: 1","event":"x"}', "broken", "[1]", '{"event":"y"}', '{"reason":"b"}'])
    ]
    dlq = spark.createDataFrame(letters, "partition int, offset bigint, timestamp timestamp, value string")
    rows = monitor_jobs.sample_dead_letters(dlq, START, timeout_seconds=4).collect()
    assert [(r.offset, r.reason, r.event) for r in rows] == [(0, "a: 1", "x"), (3, None, "y")]
    assert monitor_jobs.sample_dead_letters(dlq, START, max_messages=1).count() == 1


def test_raw_table_has_required_columns_and_one_copy_after_a_rerun(spark):
    day = START.replace(tzinfo=None)
    rows = [("e1", None, "s", "click", "/", "PT", "mobile", 5, None, None, day, day.date())]
    out = f"{scratch(spark, 'raw')}/events"
    for _ in range(2):
        table = sinks.write_raw_events(spark.createDataFrame(rows, RAW_SCHEMA), out)
    assert [tuple(r) for r in table.collect()] == rows
    schema = pq.ParquetFile(next(Path(out).rglob("*.parquet"))).schema_arrow
    assert {f.name for f in schema if f.nullable} == {"user_id", "duration_ms", "extra"}
    incomplete = [(*rows[0][:2], None, *rows[0][3:])]
    with pytest.raises(PySparkException, match="raw event without session_id"):
        sinks.write_raw_events(spark.createDataFrame(incomplete, RAW_SCHEMA), out)
