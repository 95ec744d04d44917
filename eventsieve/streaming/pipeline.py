"""The streaming pipeline: read the log, gate each record, side-output dead letters, count windows.

Two queries share one source definition, each with its own checkpoint:

* a stateless query writes dead letters, raw events and gate metrics with
  Spark's file sink (exactly-once through the sink's commit log, so a
  retried trigger replaces its own files);
* a stateful query counts accepted events and exact distinct users per
  5-minute event-time window and key, behind a 2-minute watermark, and
  appends each closed window once to the aggregate table as one commit per
  trigger (``foreachBatch`` keyed by the batch id, so a retried trigger
  rewrites its own commit).

Distinct users are counted in two stateful aggregations, first by
(window, key, user), then by (window, key): state is spread by user, so a
window and key with very many users never becomes one huge state row.

``availableNow`` leaves windows ending after the final watermark open;
``close_open_windows`` appends them from the input when the input is known
to be complete.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventsieve.functions.columns import iso_utc, utc_wall_time, window_start_ms
from eventsieve.operators.routing import dead_letter, gate_metrics, raw_event_rows, route
from eventsieve.operators.windows import user_key
from eventsieve.settings import DLQ_TOPIC, WATERMARK_DELAY_MS, WINDOW_MS
from eventsieve.sources.aggregate_table import AggregateTable, path_exists
from eventsieve.sources.tables import PAGE_LOG_SCHEMA
from eventsieve.streaming.progress import counted

# Batch number of the commit that closes the remaining windows at end of input.
END_OF_INPUT_BATCH = 1 << 40


def log_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The input log as a stream of files landing in ``folder`` (Kafka's column names); a pattern may name a single file."""
    reader = spark.readStream.schema(PAGE_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def kafka_log_stream(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "latest") -> DataFrame:
    """The input log read from Kafka, in the same shape as ``log_stream``.

    Needs the Kafka connector on the classpath; not exercised in tests.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        "partition",
        "offset",
        "topic",
        F.col("timestamp").alias("log_time"),
        F.col("key").cast("string").alias("msg_key"),
        "value",
    )


POSITION_SCHEMA = "topic string, partition int, from_offset bigint"


def from_position(log: DataFrame, out: StreamOutputs, starting: str | dict[int, int], stored_log: DataFrame) -> DataFrame:
    """The records of a stream from a starting position on, which counts at the first start only.

    ``starting`` is 'earliest', 'latest' (the end of ``stored_log``, the log as it
    stands now) or an offset per partition. The position is kept next to the
    stream's checkpoints: a restarted stream goes on from there and reads all that
    arrived since its first start, whatever ``starting`` then says. Partitions
    without a position are read from their first record.
    """
    spark = log.sparkSession
    path = out.checkpoint("start_position")
    if not path_exists(spark, f"{path}/_SUCCESS"):
        if starting == "latest":
            ends = stored_log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("from_offset"))
        elif starting == "earliest":
            ends = spark.createDataFrame([], POSITION_SCHEMA)
        else:
            ends = spark.createDataFrame([(None, *item) for item in starting.items()], POSITION_SCHEMA)
        ends.coalesce(1).write.mode("append").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(path)
    start = spark.read.schema(POSITION_SCHEMA).parquet(path)
    start = start.groupBy(F.col("topic").alias("_topic"), F.col("partition").alias("_partition")).agg(
        F.min("from_offset").alias("from_offset")  # a first start that broke off may have left positions of its own
    )
    same = (F.col("partition") == F.col("_partition")) & F.coalesce(F.col("topic") == F.col("_topic"), F.lit(True))
    started = F.col("from_offset").isNull() | (F.col("offset") >= F.col("from_offset"))
    return log.join(start, same, "left").where(started).select(*log.columns)


@dataclass
class StreamOutputs:
    """Where one deployment of the pipeline keeps its outputs and checkpoints."""

    root: str

    @property
    def dead_letters(self) -> str:
        return f"{self.root}/dead_letters"

    @property
    def raw_events(self) -> str:
        return f"{self.root}/raw_events"

    @property
    def topics(self) -> str:
        return f"{self.root}/topics"

    @property
    def progress(self) -> str:
        return f"{self.root}/progress"

    @property
    def gate_totals(self) -> str:
        return f"{self.root}/gate_totals"

    @property
    def table(self) -> str:
        return f"{self.root}/aggregate_table"

    @property
    def routed(self) -> str:
        return f"{self.root}/routed"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


ROUTED_SCHEMA = (
    "topic string, partition int, offset bigint, log_time timestamp, passed boolean, gate string, reason string, text string, "
    "event_time timestamp, event_type string, country_code string, user string"
)


def routed_records(log: DataFrame) -> DataFrame:
    """Each record's verdict, with the payload text of rejects and the window fields of accepted events."""
    routed = route(log)
    passed = F.col("v.passed")
    return routed.select(
        "topic",
        "partition",
        "offset",
        "log_time",
        passed.alias("passed"),
        F.col("v.gate").alias("gate"),
        F.col("v.reason").alias("reason"),
        F.when(~passed, F.col("text")).alias("text"),
        F.when(passed, F.timestamp_millis(F.col("p.timestamp_ms"))).alias("event_time"),
        F.when(passed, F.col("p.event_type")).alias("event_type"),
        F.when(passed, F.col("p.country_code")).alias("country_code"),
        F.when(passed, user_key()).alias("user"),
    )


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_dead_letters(log: DataFrame, out: StreamOutputs, available_now: bool = True, interval: str = "60 seconds") -> StreamingQuery:
    """Every rejected record as one dead-letter JSON string (file sink, exactly once)."""
    routed = route(log)
    letters = routed.where(~F.col("v.passed")).select(
        "partition",
        "offset",
        dead_letter(F.col("text"), F.col("v.reason"), iso_utc(F.current_timestamp())).alias("value"),
    )
    writer = letters.writeStream.format("parquet").option("path", out.dead_letters).option(
        "checkpointLocation", out.checkpoint("dead_letters")
    )
    return _trigger(writer, available_now, interval).start()


def start_routing(log: DataFrame, out: StreamOutputs, available_now: bool = True, interval: str = "60 seconds") -> StreamingQuery:
    """Parse and gate every record once, into the routed table (file sink, exactly once).

    The dead-letter and window queries read the routed table as streams, so
    the Python parse runs once per record for the whole pipeline. Its progress
    events carry the counts of each batch (see ``progress``).
    """
    writer = (
        counted(routed_records(log))
        .writeStream.format("parquet")
        .option("path", out.routed)
        .option("checkpointLocation", out.checkpoint("routing"))
    )
    return _trigger(writer, available_now, interval).start()


def routed_stream(spark: SparkSession, out: StreamOutputs, max_files_per_trigger: int | None = None) -> DataFrame:
    """The routed table as a stream (only files the routing query has committed)."""
    reader = spark.readStream.schema(ROUTED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(out.routed)


def start_dead_letters_from_routed(
    routed: DataFrame, out: StreamOutputs, available_now: bool = True, interval: str = "60 seconds"
) -> StreamingQuery:
    """Dead letters from the routed stream, one JSON string per rejected record (file sink)."""
    letters = routed.where(~F.col("passed")).select(
        "partition",
        "offset",
        dead_letter(F.col("text"), F.col("reason"), iso_utc(F.current_timestamp())).alias("value"),
    )
    writer = letters.writeStream.format("parquet").option("path", out.dead_letters).option(
        "checkpointLocation", out.checkpoint("dead_letters")
    )
    return _trigger(writer, available_now, interval).start()


def start_dead_letters_to_topic(
    routed: DataFrame,
    out: StreamOutputs,
    bootstrap_servers: str | None = None,
    topic: str = DLQ_TOPIC,
    available_now: bool = True,
    interval: str = "60 seconds",
) -> StreamingQuery:
    """Dead letters from the routed stream to a topic, one JSON string per rejected record.

    With ``bootstrap_servers`` the topic is Kafka's; that needs the Kafka connector on
    the classpath, and a retried trigger can send a letter again. Without, the topic
    is a folder of ``value`` rows under the outputs, written exactly once.
    """
    letters = routed.where(~F.col("passed")).select(
        F.lit(topic).alias("topic"), dead_letter(F.col("text"), F.col("reason"), iso_utc(F.current_timestamp())).alias("value")
    )
    if bootstrap_servers:
        writer = letters.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    else:
        writer = letters.writeStream.format("parquet").partitionBy("topic").option("path", out.topics)
    writer = writer.option("checkpointLocation", out.checkpoint("dead_letters_topic"))
    return _trigger(writer, available_now, interval).start()


def start_raw_landing(log: DataFrame, out: StreamOutputs, available_now: bool = True, interval: str = "60 seconds") -> StreamingQuery:
    """Accepted events into the raw table, partitioned by ingestion day and type (file sink)."""
    rows = raw_event_rows(route(log))
    writer = (
        rows.writeStream.format("parquet")
        .partitionBy("ingested_day", "event_type")
        .option("path", out.raw_events)
        .option("checkpointLocation", out.checkpoint("raw_events"))
    )
    return _trigger(writer, available_now, interval).start()


def start_gate_totals(log: DataFrame, out: StreamOutputs, available_now: bool = True, interval: str = "60 seconds") -> StreamingQuery:
    """Running totals of gate outcomes; each trigger rewrites the totals table from state."""
    metrics = gate_metrics(route(log))
    totals = metrics.groupBy(
        "gate_result",
        F.when(F.col("gate_result") == "pass", F.lit("all"))
        .otherwise(F.substring_index("reason", ":", 1))
        .alias("reason_group"),
    ).agg(F.count(F.lit(1)).alias("records"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(out.gate_totals)

    writer = totals.writeStream.outputMode("complete").foreachBatch(write).option(
        "checkpointLocation", out.checkpoint("gate_totals")
    )
    return _trigger(writer, available_now, interval).start()


def read_gate_totals(spark: SparkSession, out: StreamOutputs) -> DataFrame:
    """The totals of the latest completed trigger."""
    stored = spark.read.schema("gate_result string, reason_group string, records long, batch_id long").parquet(out.gate_totals)
    last = stored.agg(F.max("batch_id").alias("batch_id"))
    return stored.join(last, "batch_id", "left_semi").select("gate_result", "reason_group", "records")


def accepted_event_times(log: DataFrame) -> DataFrame:
    """Accepted events with event time, window start, key and user identity."""
    acc = route(log).where(F.col("v.passed"))
    return acc.select(
        F.timestamp_millis(F.col("p.timestamp_ms")).alias("event_time"),
        F.col("p.event_type").alias("event_type"),
        F.col("p.country_code").alias("country_code"),
        user_key().alias("user"),
    )


def window_counts_stream(log: DataFrame, delay_ms: int = WATERMARK_DELAY_MS, size_ms: int = WINDOW_MS) -> DataFrame:
    """Closed window rows of the stream (append mode), two-stage exact distinct users."""
    return window_counts_of(accepted_event_times(log), delay_ms, size_ms)


def window_counts_of(accepted: DataFrame, delay_ms: int = WATERMARK_DELAY_MS, size_ms: int = WINDOW_MS) -> DataFrame:
    """Closed window rows over a stream of accepted (event_time, event_type, country_code, user)."""
    events = accepted.withWatermark("event_time", f"{delay_ms // 1000} seconds")
    window = F.window("event_time", f"{size_ms // 1000} seconds")
    per_user = events.groupBy(window.alias("w"), "event_type", "country_code", "user").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_key = per_user.groupBy("w", "event_type", "country_code").agg(
        F.sum("n").alias("event_count"), F.count("user").alias("unique_users")
    )
    return per_key.select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "event_type",
        "country_code",
        "event_count",
        "unique_users",
    )


def stream_commit_id(run_key: str, batch_id: int) -> int:
    """Deterministic 64-bit commit id of one trigger of one stream deployment."""
    digest = hashlib.sha256(f"stream:{run_key}:{batch_id}".encode()).digest()
    return int.from_bytes(digest[:8], "big", signed=True)


def commit_window_batch(table: AggregateTable, rows: DataFrame, batch_id: int, run_key: str) -> None:
    """Append one trigger's closed windows as one commit and snapshot.

    Idempotent per batch: a batch whose snapshot is listed is left as it is,
    compacted or not. The rows of one that broke off before that are replaced in
    the batch's own commit group.
    """
    spark = rows.sparkSession
    commit = stream_commit_id(run_key, batch_id)
    if table.snapshots().where(F.col("snapshot_id") == commit).take(1):
        return
    group = f"{run_key}-{batch_id}"
    stamped = rows.select(
        "window_start",
        "window_end",
        "event_type",
        "country_code",
        "event_count",
        "unique_users",
        F.current_timestamp().alias("processed_at"),
        F.to_date("window_start").alias("event_date"),
        F.lit(commit).cast("bigint").alias("commit_id"),
        F.lit(group).alias("commit_group"),
    )
    stamped = stamped.persist()
    added = stamped.count()
    table.write_rows(stamped)
    stamped.unpersist()
    parent = None
    parent_total = 0
    if table.has_snapshots():
        last = (
            table.snapshots()
            .orderBy(F.desc("timestamp_ms"), F.desc("snapshot_id"))
            .select("snapshot_id", F.expr("try_cast(summary['total-records'] as bigint)").alias("total"))
            .first()
        )
        if last is not None:
            parent, parent_total = int(last.snapshot_id), int(last.total or 0)
    snap = spark.createDataFrame(
        [
            (
                commit,
                parent,
                int(time.time() * 1000),
                "append",
                {"added-records": str(added), "total-records": str(parent_total + added)},
                f"{table.path}/snapshots/commit_group={group}",
            )
        ],
        "snapshot_id bigint, parent_id bigint, timestamp_ms bigint, operation string, "
        "summary map<string,string>, manifest_list string",
    )
    table.write_snapshots(snap, group)


def start_window_counts(
    log: DataFrame,
    out: StreamOutputs,
    run_key: str = "windows",
    available_now: bool = True,
    interval: str = "60 seconds",
    from_routed: bool = False,
) -> StreamingQuery:
    """Append closed windows to the aggregate table, one commit per trigger.

    ``log`` is the raw log stream, or with ``from_routed`` the routed stream.
    """
    table = AggregateTable(log.sparkSession, out.table)

    def write(batch: DataFrame, batch_id: int) -> None:
        commit_window_batch(table, batch, batch_id, run_key)

    if from_routed:
        rows = window_counts_of(
            log.where(F.col("passed")).select("event_time", "event_type", "country_code", "user")
        )
    else:
        rows = window_counts_stream(log)
    writer = rows.writeStream.outputMode("append").foreachBatch(write).option(
        "checkpointLocation", out.checkpoint("window_counts")
    )
    return _trigger(writer, available_now, interval).start()


def close_open_windows(
    table: AggregateTable,
    accepted: DataFrame,
    run_key: str = "windows",
    delay_ms: int = WATERMARK_DELAY_MS,
    size_ms: int = WINDOW_MS,
) -> None:
    """End of input: append, as one final commit, the windows the watermark never closed.

    ``accepted`` holds every accepted event (event_time, event_type,
    country_code, user), for example the routed table read in batch. The
    stream's final watermark is the highest accepted event time minus the
    delay; windows ending after it were never emitted, and none of their rows
    can have been dropped as late, so they are counted from the input.
    """
    highest = accepted.agg(F.unix_millis(F.max("event_time"))).first()[0] or 0
    # The first window still open holds the final watermark; a plain bound reaches the file scan.
    mark = highest - delay_ms
    still_open = accepted.where(F.col("event_time") >= F.timestamp_millis(F.lit(mark - mark % size_ms))).withColumn(
        "ws_ms", window_start_ms(F.unix_millis("event_time"), size_ms)
    )
    rows = still_open.groupBy("ws_ms", "event_type", "country_code").agg(
        F.count(F.lit(1)).alias("event_count"), F.count_distinct("user").alias("unique_users")
    ).select(
        utc_wall_time(F.col("ws_ms")).alias("window_start"),
        utc_wall_time(F.col("ws_ms") + size_ms).alias("window_end"),
        "event_type",
        "country_code",
        "event_count",
        "unique_users",
    )
    commit_window_batch(table, rows, END_OF_INPUT_BATCH, run_key)


def run_available(
    log: DataFrame,
    out: StreamOutputs,
    start_letters: Callable[[DataFrame, StreamOutputs], StreamingQuery] = start_dead_letters_from_routed,
) -> None:
    """Run the job over what has arrived since its checkpoint: route, then dead letters and window counts.

    ``start_letters`` starts the sink of the dead letters over the routed stream.
    """
    start_routing(log, out).awaitTermination()
    routed = routed_stream(log.sparkSession, out)
    letters = start_letters(routed, out)
    windows = start_window_counts(routed, out, from_routed=True)
    letters.awaitTermination()
    windows.awaitTermination()


def finish(spark: SparkSession, out: StreamOutputs) -> DataFrame:
    """End of input: close the open windows and return the aggregate table."""
    table = AggregateTable(spark, out.table)
    close_open_windows(table, accepted_from_routed(spark, out))
    return table.current()


def accepted_from_log(log: DataFrame) -> DataFrame:
    """Accepted events of a finished log, in the shape ``close_open_windows`` takes."""
    return routed_records(log).where(F.col("passed")).select("event_time", "event_type", "country_code", "user")


def accepted_from_routed(spark: SparkSession, out: StreamOutputs) -> DataFrame:
    """Accepted events of the routed table, read in batch through its commit log."""
    return (
        spark.read.schema(ROUTED_SCHEMA)
        .parquet(out.routed)
        .where(F.col("passed"))
        .select("event_time", "event_type", "country_code", "user")
    )


_MARKS_SCHEMA = "max_ts bigint, batch_id int"
_DROPS_SCHEMA = "ws_ms bigint, event_type string, country_code string, dropped bigint, batch_id int"


def start_late_drops(
    log: DataFrame,
    out: StreamOutputs,
    delay_ms: int = WATERMARK_DELAY_MS,
    size_ms: int = WINDOW_MS,
    available_now: bool = True,
    interval: str = "60 seconds",
) -> StreamingQuery:
    """Count, per window and key, the accepted events a windowed stream drops as late.

    Each trigger judges its rows against the watermark in force for it: the
    highest accepted event time of all earlier triggers minus the delay, as
    Spark's own windowed query does. Every trigger writes its drop counts and
    its highest event time under its batch id, so a retried trigger replaces
    its own output.
    """
    spark = log.sparkSession
    marks_path = f"{out.root}/late_drops_marks"
    drops_path = f"{out.root}/late_drops"
    events = route(log).where(F.col("v.passed")).select(
        window_start_ms(F.col("p.timestamp_ms"), size_ms).alias("ws_ms"),
        F.col("p.timestamp_ms").alias("ts"),
        F.col("p.event_type").alias("event_type"),
        F.col("p.country_code").alias("country_code"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        earlier = None
        if path_exists(spark, marks_path):
            earlier = (
                spark.read.schema(_MARKS_SCHEMA).parquet(marks_path).where(F.col("batch_id") < batch_id).agg(F.max("max_ts")).first()[0]
            )
        mark = None if earlier is None else int(earlier) - delay_ms
        dropped = batch.where(F.lit(mark).isNotNull() & (F.col("ws_ms") + size_ms <= F.lit(mark)))
        counts = dropped.groupBy("ws_ms", "event_type", "country_code").agg(F.count(F.lit(1)).alias("dropped"))
        counts.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(drops_path)
        batch.agg(F.max("ts").alias("max_ts")).withColumn("batch_id", F.lit(batch_id)).write.mode(
            "overwrite"
        ).option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(marks_path)
        batch.unpersist()

    writer = events.writeStream.foreachBatch(write).option("checkpointLocation", out.checkpoint("late_drops"))
    return _trigger(writer, available_now, interval).start()


def read_late_drops(spark: SparkSession, out: StreamOutputs, size_ms: int = WINDOW_MS) -> DataFrame:
    """Dropped events per window and key, summed over triggers."""
    path = f"{out.root}/late_drops"
    if not path_exists(spark, path):
        return spark.createDataFrame(
            [],
            "window_start timestamp_ntz, window_end timestamp_ntz, event_type string, country_code string, "
            "dropped_events bigint",
        )
    return (
        spark.read.schema(_DROPS_SCHEMA).parquet(path)
        .groupBy("ws_ms", "event_type", "country_code")
        .agg(F.sum("dropped").alias("dropped_events"))
        .select(
            utc_wall_time(F.col("ws_ms")).alias("window_start"),
            utc_wall_time(F.col("ws_ms") + size_ms).alias("window_end"),
            "event_type",
            "country_code",
            "dropped_events",
        )
    )
