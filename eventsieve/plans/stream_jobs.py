"""Streaming jobs run over a finished log: each stream runs until the input is used up.

The log's files are read as a file stream (``availableNow``), outputs and
checkpoints go to a fresh folder under the shared checkpoint folder, and the
result is read back from what the stream wrote.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve import session
from eventsieve.functions.payload import decode_payload
from eventsieve.settings import MAIN_TOPIC
from eventsieve.sources.sinks import RAW_EVENT_COLUMNS, read_raw_events
from eventsieve.sources.tables import page_log, table_path
from eventsieve.streaming import pipeline


def _source(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored log as a stream, be it one file or a folder of files."""
    session.prepare(spark)
    # A plain path has to be a folder; a pattern finds both.
    return pipeline.log_stream(spark, table_path(base_dir, "{page_log}"))


def _outputs(spark: SparkSession, name: str) -> pipeline.StreamOutputs:
    return pipeline.StreamOutputs(session.run_dir(spark, name))


def read_log_stream(spark: SparkSession, base_dir: str, starting: str | dict[int, int] = "earliest") -> DataFrame:
    """The input topic as UTF-8 payload strings with their log coordinates.

    ``starting='latest'`` reads only records appended after the stream
    starts, which over a finished log is none.
    """
    out = _outputs(spark, "log-source")
    log = pipeline.from_position(_source(spark, base_dir), out, starting, page_log(spark, base_dir))
    rows = log.select(
        "topic", "partition", "offset", "log_time", decode_payload(F.col("value")).alias("payload")
    )
    query = (
        rows.writeStream.format("parquet")
        .option("path", f"{out.root}/payloads")
        .option("checkpointLocation", out.checkpoint("payloads"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(rows.schema).parquet(f"{out.root}/payloads")


def stream_quality_aggregation(
    spark: SparkSession, base_dir: str, starting: str | dict[int, int] = "earliest"
) -> DataFrame:
    """Run the streaming job over the log from a starting position; the aggregate table it leaves behind.

    Routing (the only parse) writes the routed table; dead letters and
    window counts stream from it, and the end of input closes open windows.
    """
    out = _outputs(spark, "stream-aggregation")
    log = pipeline.from_position(_source(spark, base_dir), out, starting, page_log(spark, base_dir))
    pipeline.run_available(log, out)
    return pipeline.finish(spark, out).drop("commit_id")


def stream_quality_aggregation_on_topics(
    spark: SparkSession,
    base_dir: str,
    starting: str | dict[int, int] = "earliest",
    bootstrap_servers: str | None = None,
    topic: str = MAIN_TOPIC,
) -> DataFrame:
    """The streaming job from topic to topic: records from one, dead letters to another, windows to the table.

    With ``bootstrap_servers`` both topics are Kafka's (the connector must be on the
    classpath). Without, the stored log stands for the input topic and the
    dead-letter topic is a folder. The job reads up to the topic's present end and
    closes all windows.
    """
    out = _outputs(spark, "stream-topics")
    if bootstrap_servers:
        session.prepare(spark)
        # Kafka's checkpoint keeps 'latest' itself; other positions are kept by the job.
        log = pipeline.kafka_log_stream(spark, bootstrap_servers, topic, "latest" if starting == "latest" else "earliest")
        if isinstance(starting, dict):
            log = pipeline.from_position(log, out, starting, log)
    else:
        log = _source(spark, base_dir).where(F.col("topic") == topic)
        log = pipeline.from_position(log, out, starting, page_log(spark, base_dir))
    pipeline.run_available(log, out, partial(pipeline.start_dead_letters_to_topic, bootstrap_servers=bootstrap_servers))
    return pipeline.finish(spark, out).drop("commit_id")


def dlq_stream_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dead letters written by the stream, one per rejected record."""
    out = _outputs(spark, "stream-dead-letters")
    pipeline.start_dead_letters(_source(spark, base_dir), out).awaitTermination()
    return spark.read.schema("partition int, offset long, value string").parquet(out.dead_letters)


def streaming_raw_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted events landed by the stream in the raw events table."""
    out = _outputs(spark, "stream-raw-events")
    pipeline.start_raw_landing(_source(spark, base_dir), out).awaitTermination()
    return read_raw_events(spark, out.raw_events).select(*RAW_EVENT_COLUMNS)


def streaming_gate_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gate outcome totals kept by the stream."""
    out = _outputs(spark, "stream-gate-totals")
    pipeline.start_gate_totals(_source(spark, base_dir), out).awaitTermination()
    return pipeline.read_gate_totals(spark, out)
