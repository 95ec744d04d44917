"""Streams that stop and restart: start positions, progress figures and the dead-letter topic."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from eventsieve.operators.runs import run_metrics
from eventsieve.plans import log_jobs
from eventsieve.sources.tables import page_log
from eventsieve.streaming import pipeline
from eventsieve.streaming.progress import ProgressLog, read_progress


@pytest.fixture
def arriving(spark, data_root):
    """The outputs of a new deployment, and a function that lets a part of the log arrive in its folder."""
    base = str(data_root / "sf0.001")
    root = tempfile.mkdtemp(prefix="stream-", dir=spark.conf.get("spark.checkpoint.dir"))
    log = page_log(spark, base)

    def arrive(part: int) -> None:
        # The log has offsets per partition; a third of each arrives at a time.
        ends = log.groupBy("partition").agg((F.max("offset") + 1).alias("end"))
        third = F.floor(F.col("offset") * 3 / F.col("end")) == part
        log.join(ends, "partition").where(third).select(*log.columns).coalesce(1).write.mode("append").parquet(f"{root}/log")

    return base, pipeline.StreamOutputs(root), arrive


def keys(rows) -> set[tuple]:
    return {tuple(r) for r in rows.select("partition", "offset").collect()}


@pytest.mark.parametrize("starting", ["latest", "earliest", {0: 5}])
def test_start_position_counts_at_the_first_start_only(spark, arriving, starting):
    base, out, arrive = arriving
    folder = f"{out.root}/log"
    arrive(0)
    before = spark.read.parquet(folder)
    known = keys(before)
    for part in (1, 2):
        stored = spark.read.parquet(folder)
        # After the restart another position is asked for; the stored one holds.
        asked = starting if part == 1 else "latest"
        pipeline.start_routing(pipeline.from_position(pipeline.log_stream(spark, folder), out, asked, stored), out).awaitTermination()
        arrive(part)
    last = pipeline.from_position(pipeline.log_stream(spark, folder), out, "latest", spark.read.parquet(folder))
    pipeline.start_routing(last, out).awaitTermination()
    handled = spark.read.schema(pipeline.ROUTED_SCHEMA).parquet(out.routed)
    everything = keys(page_log(spark, base))
    skipped = {"latest": known, "earliest": set()}.get(starting) if isinstance(starting, str) else {k for k in everything if k[0] == 0 and k[1] < 5}
    assert handled.count() == len(keys(handled)) and keys(handled) == everything - skipped


def test_progress_rows_tell_each_batch_of_each_run(spark, arriving):
    base, out, arrive = arriving
    with ProgressLog(spark, out.progress) as progress:
        for part in range(3):
            arrive(part)
            query = pipeline.start_routing(pipeline.log_stream(spark, f"{out.root}/log"), out)
            query.awaitTermination()
            progress.wait_for(query)
    rows = read_progress(spark, out.progress)
    found = rows.orderBy("batch_id").collect()
    verdicts = log_jobs.quality_route(spark, base)
    assert [r.batch_id for r in found] == [0, 1, 2] and len({r.run_id for r in found}) == 3 and len({r.query_id for r in found}) == 1
    assert sum(r.records_in for r in found) == verdicts.count()
    assert sum(r.records_out for r in found) == verdicts.where("passed").count()
    assert all(r.records_in == r.records_out + r.rejected and r.duration_ms > 0 for r in found)
    assert run_metrics(rows.drop("rejected", "last_log_time")).count() == 3


def test_a_batch_that_breaks_off_is_failed_until_it_is_run_again(spark, arriving):
    _, out, arrive = arriving
    arrive(0)
    stream = pipeline.log_stream(spark, f"{out.root}/log")
    # Made up for the test: a column that ends the stream's first batch.
    broken = stream.withColumn("topic", F.when(F.col("offset") >= 0, F.raise_error(F.lit("made up"))).otherwise(F.col("topic")))
    with ProgressLog(spark, out.progress) as progress:
        query = pipeline.start_routing(broken, out)
        with pytest.raises(Exception, match="made up"):
            query.awaitTermination()
        progress.wait_for(query)
        assert [(r.batch_id, r.status) for r in read_progress(spark, out.progress).collect()] == [(0, "FAILED")]
        query = pipeline.start_routing(stream, out)
        query.awaitTermination()
        progress.wait_for(query)
    assert [(r.batch_id, r.status) for r in read_progress(spark, out.progress).collect()] == [(0, "COMPLETED")]


def test_dead_letter_topic_holds_each_reject_once(spark, arriving):
    base, out, arrive = arriving
    for part in range(3):
        arrive(part)
        pipeline.start_routing(pipeline.log_stream(spark, f"{out.root}/log"), out).awaitTermination()
        pipeline.start_dead_letters_to_topic(pipeline.routed_stream(spark, out), out).awaitTermination()
    sent = spark.read.parquet(out.topics).where("topic = 'dlq_events'")
    expected = log_jobs.dlq_records(spark, base)
    event = F.get_json_object("value", "$.event"), F.get_json_object("value", "$.reason")
    assert sorted(map(str, sent.select(*event).collect())) == sorted(map(str, expected.select(*event).collect()))
