"""Jobs that fill and change the raw events table."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve import session
from eventsieve.operators.routing import raw_event_rows, route
from eventsieve.sources import raw_table
from eventsieve.sources.sinks import RAW_EVENT_COLUMNS
from eventsieve.sources.tables import page_log, read_table


def log_events(records: DataFrame) -> DataFrame:
    """Accepted events of log records, with the records' topic and partition."""
    return raw_event_rows(route(records), *raw_table.PLACE)


def _backlog_log(backlog: DataFrame) -> DataFrame:
    """The backlog as a log of one partition: its rows come with rising row ids."""
    return backlog.select(
        "*",
        F.lit("event_backlog").alias("topic"),
        F.lit(0).alias("partition"),
        F.col("row_id").alias("offset"),
        F.coalesce(F.col("ingested_at").cast("timestamp"), F.timestamp_seconds(F.lit(0))).alias("log_time"),
    )


def _backlog_events(records: DataFrame) -> DataFrame:
    narrow = records.withColumn("duration_ms", F.col("duration_ms").try_cast("int"))
    return raw_table.backlog_rows(narrow, *raw_table.PLACE)


def raw_table_backfill(spark: SparkSession, base_dir: str, name: str | None = None) -> DataFrame:
    """Load all of the log and the backlog that the raw events table doesn't have yet; it is created if absent.

    Rows without a required value are refused and set aside in ``<name>_refused``. The
    table's ledger knows what was loaded: a second run adds nothing, and a run after
    the log has grown adds the new records. Returns the rows loaded and refused so far
    per ingestion day and event type. The default table belongs to the log at ``base_dir``.
    """
    session.prepare(spark)
    name = name or f"clickstream.raw_events_{hashlib.sha256(base_dir.rstrip('/').encode()).hexdigest()[:12]}"
    raw_table.create(spark, name, f"{session.run_dir(spark, 'raw-table')}/events")
    backlog = _backlog_log(read_table(spark, base_dir, "event_backlog"))
    for source, log, events in (("log", page_log(spark, base_dir), log_events), ("backlog", backlog, _backlog_events)):
        load = raw_table.next_load(spark, name, source)
        raw_table.load_new(log, name, load, events)
    contents = raw_table.loads(spark, name).select(F.inline("contents"))
    return contents.groupBy("ingested_day", "event_type").agg(F.sum("loaded").alias("loaded"), F.sum("refused").alias("refused"))


def raw_table_daily_load(spark: SparkSession, base_dir: str, name: str | None = None) -> DataFrame:
    """One load into the raw events table for each UTC date of the log, oldest first.

    Each takes the records up to the end of its date that no earlier load took. Run
    again, it adds only what is missing: a load that broke off is completed, later
    dates are added. Returns each load's offsets, records and events per partition.
    """
    session.prepare(spark)
    name = name or f"clickstream.raw_events_{uuid.uuid4().hex[:12]}"
    raw_table.create(spark, name, f"{session.run_dir(spark, 'raw-daily')}/events")
    log = page_log(spark, base_dir)
    for row in log.select(F.to_date("log_time").alias("day")).distinct().orderBy("day").collect():
        raw_table.load_new(log.where(F.col("log_time") < F.date_add(F.lit(row["day"]), 1)), name, str(row["day"]), log_events)
    loaded = F.coalesce(F.aggregate("contents", F.lit(0).cast("bigint"), lambda n, c: n + c["loaded"]), F.lit(0))
    return raw_table.loads(spark, name).select(
        F.to_date("load_id").alias("load_date"), *raw_table.PLACE, "first_offset", "last_offset", "records", loaded.alias("loaded")
    )


def table_schema_widening(spark: SparkSession, base_dir: str, namespace: str = "clickstream") -> DataFrame:
    """Widen the raw table's duration to 64 bits between two loads, and read all its files as one table.

    The log is stored with 32-bit durations, the backlog after the change with
    its own. Backlog rows without a required value are refused.
    """
    session.prepare(spark)
    location = f"{session.run_dir(spark, 'raw-widening')}/events"
    name = f"{namespace}.raw_events_{uuid.uuid4().hex[:12]}"
    raw_table.create(spark, name, location)
    raw_table.store(raw_event_rows(route(page_log(spark, base_dir))), name, "log")
    raw_table.widen_duration(spark, name, location)
    backlog = raw_table.backlog_rows(read_table(spark, base_dir, "event_backlog"))
    raw_table.store(backlog.where(raw_table.complete()), name, "backlog")
    return spark.table(name).select(*RAW_EVENT_COLUMNS)
