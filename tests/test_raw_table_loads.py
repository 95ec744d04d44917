"""Loads into the raw events table: each record once, through growth and broken loads."""

from __future__ import annotations

import json
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from eventsieve.plans import log_jobs, raw_table_jobs
from eventsieve.sources import raw_table
from eventsieve.sources.sinks import RAW_EVENT_COLUMNS
from eventsieve.sources.tables import page_log


@pytest.fixture
def name():
    return f"made_up.events_{uuid.uuid4().hex[:8]}"


def rows(table) -> list[str]:
    return sorted(str(r) for r in table.select(*RAW_EVENT_COLUMNS).collect())


def test_backfill_of_a_grown_log_adds_exactly_its_new_rows(spark, data_root, name):
    source = str(data_root / "sf0.001")
    folder = tempfile.mkdtemp(prefix="grown-", dir=spark.conf.get("spark.checkpoint.dir"))
    log = page_log(spark, source)
    spark.read.parquet(f"{source}/event_backlog.parquet").write.parquet(f"{folder}/event_backlog.parquet")
    for part in (log.where("offset < 100"), log.where("offset >= 100")):
        part.write.mode("append").parquet(f"{folder}/page_log.parquet")
        found = raw_table_jobs.raw_table_backfill(spark, folder, name)
        assert found.agg(F.sum("loaded")).first()[0] == spark.table(name).count()
    assert spark.table(name).count() == raw_table_jobs.raw_table_backfill(spark, source, f"{name}_whole").agg(F.sum("loaded")).first()[0]
    assert rows(spark.table(name)) == rows(spark.table(f"{name}_whole"))


def test_daily_loads_equal_one_landing_and_a_broken_load_is_completed(spark, data_root, name):
    source = str(data_root / "sf0.001")
    log = page_log(spark, source)
    raw_table.create(spark, name, f"{tempfile.mkdtemp(dir=spark.conf.get('spark.checkpoint.dir'))}/events")
    first = log.agg(F.min(F.to_date("log_time"))).first()[0]
    # The first load breaks off: its offsets are noted and a part of its events is stored.
    load = raw_table.plan_load(log.where(F.to_date("log_time") == F.lit(first)), name, str(first))
    raw_table.store(raw_table_jobs.log_events(raw_table.records_of(log, load)).where("event_type = 'page_view'"), name, str(first))
    assert 0 < spark.table(name).count()

    expected = rows(log_jobs.raw_event_landing(spark, source))
    seen = []
    for _ in range(2):
        loads = raw_table_jobs.raw_table_daily_load(spark, source, name)
        seen.append(sorted(map(tuple, loads.collect())))
        assert rows(spark.table(name)) == expected
    assert seen[0] == seen[1] and len({r[0] for r in seen[0]}) == log.select(F.to_date("log_time")).distinct().count()
    assert sum(r[5] for r in seen[0]) == log.count() and sum(r[6] for r in seen[0]) == len(expected)


def test_a_load_that_takes_no_accepted_event_is_finished(spark, name):
    raw_table.create(spark, name, f"{tempfile.mkdtemp(dir=spark.conf.get('spark.checkpoint.dir'))}/events")
    log = spark.createDataFrame([("t", 0, 7)], "topic string, partition int, offset long").select(
        "*", F.current_timestamp().alias("log_time"), F.lit(None).cast("string").alias("msg_key"), F.lit(b"no event").alias("value")
    )
    log = spark.createDataFrame(log.collect(), log.schema)
    done = raw_table.load_new(log, name, "a", raw_table_jobs.log_events).collect()
    assert [(r.first_offset, r.last_offset, r.records, r.finished, r.contents) for r in done] == [(7, 7, 1, True, None)]
    assert raw_table.load_new(log.where("offset > 7"), name, "b", raw_table_jobs.log_events).count() == 0


def made_up_log(spark, payloads: list[str]):
    """A log of one partition with the given payloads, made up for the test, arriving at the time of their events."""
    rows = [("page_events", 0, k, p.encode()) for k, p in enumerate(payloads)]
    arrived = F.timestamp_seconds(F.lit(1_700_000_000)).alias("log_time")
    return spark.createDataFrame(rows, "topic string, partition int, offset long, value binary").select(
        "partition", "offset", "topic", arrived, F.lit(None).cast("string").alias("msg_key"), "value"
    )


def event(**fields) -> str:
    whole = {"event_id": "e", "user_id": "u", "session_id": "s", "event_type": "play", "page_url": "/", "country_code": "DE",
             "device_type": "mobile", "timestamp_ms": 1_700_000_000_000}
    return json.dumps(whole | fields)


def test_a_replay_without_rejects_leaves_no_dead_letters(spark):
    folder = tempfile.mkdtemp(prefix="replay-", dir=spark.conf.get("spark.checkpoint.dir"))
    bad, good = event(event_type="Play"), event()
    for payloads, letters, recovered in (([bad, good, "no event"], 2, 1), ([good], 0, 0)):
        made_up_log(spark, payloads).write.mode("overwrite").parquet(f"{folder}/page_log.parquet")
        assert log_jobs.quality_route(spark, folder).count() == len(payloads)
        assert spark.read.parquet(f"{log_jobs._own_dir(spark, folder, 'quality-route')}/dead_letters").count() == letters
        assert log_jobs.dlq_redrive(spark, folder).count() == letters
        own = log_jobs._own_dir(spark, folder, "dlq-redrive")
        assert spark.read.parquet(f"{own}/parked").count() == letters - recovered
        assert spark.read.schema("event_id string").parquet(f"{own}/raw_events").count() == recovered


def test_durations_beyond_64_bits_are_counted(spark):
    folder = tempfile.mkdtemp(prefix="durations-", dir=spark.conf.get("spark.checkpoint.dir"))
    made_up_log(spark, [event(duration_ms=5), event(duration_ms=10**20)]).write.parquet(f"{folder}/page_log.parquet")
    row = log_jobs.duration_quantiles(spark, folder).first()
    assert (row.n, row.p50, row.p99) == (2, 5, 2**63 - 1)
