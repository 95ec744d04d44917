"""The streaming jobs over a finished log agree with the batch jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventsieve.plans import log_jobs, stream_jobs
from eventsieve.sources.tables import PAGE_LOG_SCHEMA

KEY = ["window_start", "event_type", "country_code"]


def test_stream_windows_within_batch_bounds(spark, data_root):
    base = str(data_root / "sf0.001")
    rows = stream_jobs.stream_quality_aggregation(spark, base)
    assert rows.groupBy(*KEY).count().where("count > 1").count() == 0
    late = log_jobs.late_events(spark, base)
    parsed = log_jobs.parse_events(spark, base).select("partition", "offset", "event_type", "country_code", "timestamp_ms")
    bounds = (
        late.join(parsed, ["partition", "offset"])
        .groupBy(
            F.timestamp_millis(F.col("timestamp_ms") - F.pmod("timestamp_ms", F.lit(300000))).cast("timestamp_ntz").alias("window_start"),
            "event_type",
            "country_code",
        )
        .agg(F.count(F.lit(1)).alias("all_events"), F.count_if(~F.col("is_late")).alias("on_time"))
    )
    for r in bounds.join(rows, KEY, "full_outer").collect():
        if r.on_time:
            assert r.event_count is not None
        if r.event_count is not None:
            assert (r.on_time or 0) <= r.event_count <= r.all_events
            assert r.unique_users <= r.event_count


def test_stream_dead_letters_equal_batch_rejects(spark, data_root):
    base = str(data_root / "sf0.001")
    letters = stream_jobs.dlq_stream_sink(spark, base).select("partition", "offset")
    rejected = log_jobs.quality_route(spark, base).where(~F.col("passed")).select("partition", "offset")
    assert letters.exceptAll(rejected).count() == 0
    assert rejected.exceptAll(letters).count() == 0


def test_stream_gate_totals_and_raw_landing(spark, data_root):
    base = str(data_root / "sf0.001")
    totals = stream_jobs.streaming_gate_totals(spark, base).collect()
    log_rows = spark.read.parquet(f"{base}/page_log.parquet").count()
    assert sum(r.records for r in totals) == log_rows
    landed = stream_jobs.streaming_raw_landing(spark, base).count()
    assert landed == log_jobs.quality_route(spark, base).where("passed").count()


@pytest.fixture(scope="module")
def log_in_parts(spark, data_root, tmp_path_factory) -> str:
    """A base folder whose log is a folder of several files."""
    base = str(tmp_path_factory.mktemp("parts"))
    spark.read.parquet(str(data_root / "sf0.001/page_log.parquet")).repartition(3).write.parquet(f"{base}/page_log.parquet")
    return base


@pytest.fixture(scope="module")
def empty_log(spark, tmp_path_factory) -> str:
    base = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], PAGE_LOG_SCHEMA).write.parquet(f"{base}/page_log.parquet")
    return base


def test_dead_letters_of_a_log_in_parts(spark, log_in_parts, empty_log):
    rejected = log_jobs.dlq_records(spark, log_in_parts).select("partition", "offset")
    letters = stream_jobs.dlq_stream_sink(spark, log_in_parts).select("partition", "offset")
    assert letters.count() > 0 and letters.exceptAll(rejected).count() == rejected.exceptAll(letters).count() == 0
    assert stream_jobs.dlq_stream_sink(spark, empty_log).count() == 0
    assert stream_jobs.read_log_stream(spark, log_in_parts).count() == spark.read.parquet(f"{log_in_parts}/page_log.parquet").count()


def test_gate_totals_of_a_log_in_parts(spark, log_in_parts, empty_log):
    totals = stream_jobs.streaming_gate_totals(spark, log_in_parts).collect()
    assert sum(r.records for r in totals) == spark.read.parquet(f"{log_in_parts}/page_log.parquet").count()
    assert stream_jobs.streaming_gate_totals(spark, empty_log).count() == 0


def test_raw_landing_of_a_log_in_parts(spark, log_in_parts, empty_log):
    landed = stream_jobs.streaming_raw_landing(spark, log_in_parts)
    accepted = log_jobs.serialize_events(spark, log_in_parts)
    assert landed.count() == accepted.count() > 0
    assert landed.where("event_type is null or ingested_day is null").count() == 0
    assert stream_jobs.streaming_raw_landing(spark, empty_log).count() == 0
