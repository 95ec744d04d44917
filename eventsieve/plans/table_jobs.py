"""Jobs over the versioned aggregate table and its snapshot history.

Defaults for ``now``: the time of the latest snapshot, i.e. the table's own
present. Every job accepts an explicit value.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve import session
from eventsieve.operators import history, traffic
from eventsieve.operators.lag import hour_ends
from eventsieve.operators.routing import route
from eventsieve.operators.watermark import late_events
from eventsieve.operators.windows import aggregate_windows, windowed_events
from eventsieve.sources import aggregate_table
from eventsieve.sources.tables import page_log, table_snapshots, window_counts


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    session.prepare(spark)
    return window_counts(spark, base_dir), table_snapshots(spark, base_dir)


def _latest_ms(snapshots: DataFrame) -> int | None:
    value = snapshots.agg(F.max("timestamp_ms")).first()[0]
    return int(value) if value is not None else None


def table_scan(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The current table: rows of the latest snapshot's chain, optionally some columns."""
    rows, snaps = _inputs(spark, base_dir)
    current = history.current_table(rows, snaps)
    return current.select(*columns) if columns else current


def time_travel_scan(spark: SparkSession, base_dir: str, snapshot_id: int | None = None) -> DataFrame:
    """The table as of ``snapshot_id`` (default: the snapshot before the latest)."""
    rows, snaps = _inputs(spark, base_dir)
    if snapshot_id is None:
        second = snaps.orderBy(*history.newest_first()).limit(2).orderBy("timestamp_ms", "snapshot_id").first()
        snapshot_id = int(second.snapshot_id) if second is not None else -1
    return history.time_travel(rows, snaps, snapshot_id)


def table_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.row_count(table_scan(spark, base_dir))


def top_event_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.top_event_types(table_scan(spark, base_dir))


def snapshot_history(spark: SparkSession, base_dir: str) -> DataFrame:
    _, snaps = _inputs(spark, base_dir)
    return history.snapshot_history(snaps)


def latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    _, snaps = _inputs(spark, base_dir)
    return history.latest_snapshot_info(snaps)


def snapshot_row_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    rows, snaps = _inputs(spark, base_dir)
    return history.snapshot_row_delta(rows, snaps)


def snapshot_expiry(spark: SparkSession, base_dir: str, now_ms: int | None = None, older_than_days: int = 7) -> DataFrame:
    _, snaps = _inputs(spark, base_dir)
    now_ms = now_ms if now_ms is not None else (_latest_ms(snaps) or 0)
    return history.snapshot_expiry(snaps, now_ms, older_than_days)


def validate_table(spark: SparkSession, base_dir: str, now_ms: int | None = None) -> DataFrame:
    rows, snaps = _inputs(spark, base_dir)
    now_ms = now_ms if now_ms is not None else (_latest_ms(snaps) or 0)
    return history.validate_table(history.current_table(rows, snaps), snaps, now_ms)


def snapshot_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    _, snaps = _inputs(spark, base_dir)
    return history.snapshot_lineage(snaps)


def snapshot_record_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    rows, snaps = _inputs(spark, base_dir)
    return history.snapshot_record_reconciliation(rows, snaps)


def aggregate_table_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.table_audit(table_scan(spark, base_dir))


def time_travel_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last five snapshots, row counts now and at the previous snapshot, and top event types."""
    rows, snaps = _inputs(spark, base_dir)
    snap_rows = history.snapshot_history(snaps).select(
        F.lit("snapshot").alias("section"),
        F.col("position").alias("item"),
        F.col("snapshot_id").cast("string").alias("label"),
        F.unix_millis("committed_at").alias("value"),
        F.col("operation").alias("note"),
    )
    delta = history.snapshot_row_delta(rows, snaps)
    count_rows = delta.select(
        F.lit("rows").alias("section"),
        F.lit(1).alias("item"),
        F.lit("current").alias("label"),
        F.col("current_rows").alias("value"),
        F.lit(None).cast("string").alias("note"),
    ).unionByName(
        delta.select(
            F.lit("rows").alias("section"),
            F.lit(2).alias("item"),
            F.lit("previous").alias("label"),
            F.col("previous_rows").alias("value"),
            F.lit(None).cast("string").alias("note"),
        )
    )
    top = history.top_event_types(history.current_table(rows, snaps)).select(
        F.lit("top_type").alias("section"),
        F.col("rank").alias("item"),
        F.col("event_type").alias("label"),
        F.col("total").alias("value"),
        F.lit(None).cast("string").alias("note"),
    )
    return snap_rows.unionByName(count_rows).unionByName(top).select(
        "section", F.col("item").cast("int"), "label", F.col("value").cast("bigint"), "note"
    )


def _fresh_copy(spark: SparkSession, base_dir: str, name: str) -> aggregate_table.AggregateTable:
    rows, snaps = _inputs(spark, base_dir)
    return aggregate_table.bootstrap(spark, session.run_dir(spark, name), rows, snaps)


def _log_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    routed = route(page_log(spark, base_dir))
    return aggregate_windows(windowed_events(routed))


def _hourly_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log's window rows, each with the hour of its window end as ``batch``."""
    hour = F.date_trunc("hour", F.col("window_end").cast("timestamp"))
    return _log_windows(spark, base_dir).withColumn("batch", F.unix_seconds(hour).cast("bigint"))


def _commit(table: aggregate_table.AggregateTable, batches: DataFrame) -> DataFrame:
    now_ms = (_latest_ms(table.snapshots()) or 0) + 1
    return aggregate_table.commit_batches(table, batches, run_key="log-windows", now_ms=now_ms)


def aggregate_table_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the log's window rows to a copy of the table, one commit per window-end hour."""
    table = _fresh_copy(spark, base_dir, "aggregate-sink")
    return _commit(table, _hourly_batches(spark, base_dir)).drop("processed_at")


def compact_while_streaming(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact a copy of the table between its hourly commits, and commit a part of them twice.

    The first third of the log's hours is committed before the rewrite, the
    second before readers switch to it; then the first is committed again, as
    after a lost acknowledgement. No row is lost or repeated.
    """
    table = _fresh_copy(spark, base_dir, "compact-streaming")
    batches = session.cut_lineage(_hourly_batches(spark, base_dir))
    first, last = batches.agg(F.min("batch"), F.max("batch")).first()
    if first is not None:
        third = F.floor((F.col("batch") - first) * 3 / (last - first + 1))
        _commit(table, batches.where(third == 0))
        layout = aggregate_table.rewrite(table)
        _commit(table, batches.where(third == 1))
        aggregate_table.switch_layout(table, layout)
        _commit(table, batches.where(third == 0))
        _commit(table, batches.where(third == 2))
    return table.current().drop("processed_at")


def aggregate_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the log's window rows into a copy of the table, as one new snapshot: one row per key, new values win."""
    table = _fresh_copy(spark, base_dir, "aggregate-upsert")
    snaps = table.snapshots()
    commit = uuid.uuid4().int >> 65
    merged = history.upsert(table.current(), snaps, _log_windows(spark, base_dir), F.lit(commit))
    table.replace(merged, commit, (_latest_ms(snaps) or 0) + 1)
    return table.current().drop("processed_at")


def hourly_traffic_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per hour and type over the log's span, against the same hour of the four weeks before."""
    rows, snaps = _inputs(spark, base_dir)
    merged = history.upsert(history.current_table(rows, snaps), snaps, _log_windows(spark, base_dir), F.lit(0))
    hours = hour_ends(page_log(spark, base_dir)).select((F.col("hour_end") - F.expr("INTERVAL 1 HOUR")).alias("hour_start"))
    return traffic.hourly_baseline(merged, hours)


def compact_table(spark: SparkSession, base_dir: str, target_file_bytes: int = aggregate_table.TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite the current table toward ``target_file_bytes`` files at a new layout."""
    table = _fresh_copy(spark, base_dir, "compaction")
    aggregate_table.compact(table, target_file_bytes)
    return table.current()


def table_maintenance_nightly(spark: SparkSession, base_dir: str, now_ms: int | None = None) -> DataFrame:
    """Compact, list expirable snapshots and validate, as one report row."""
    table = _fresh_copy(spark, base_dir, "maintenance")
    snaps = table.snapshots()
    now_ms = now_ms if now_ms is not None else (_latest_ms(snaps) or 0)
    rows_before = table.rows().count()
    files_before, files_after = aggregate_table.compact(table)
    rows_after = table.rows().count()
    expire = history.snapshot_expiry(snaps, now_ms).agg(F.count(F.lit(1)).alias("expire_candidates"))
    check = history.validate_table(table.current(), snaps, now_ms)
    head = spark.createDataFrame(
        [(rows_before, rows_after, files_before, files_after)],
        "rows_before bigint, rows_after bigint, files_before bigint, files_after bigint",
    )
    return head.crossJoin(expire).crossJoin(check)



def table_schema_evolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add a nullable ``late_events`` column to the aggregate table without rewriting it.

    A copy of the table gets one new commit: the log's window rows with the
    count of accepted events that arrived after their window had closed.
    Older files have no such column and read it as null, so every earlier
    snapshot reads as before. Returns the current table with the new column.
    """
    table = _fresh_copy(spark, base_dir, "schema-evolution")
    flagged = late_events(route(page_log(spark, base_dir)))
    windows = (
        flagged.groupBy("window_end", "event_type", "country_code")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count_distinct("user").alias("unique_users"),
            F.count_if("is_late").alias("late_events"),
        )
        .select(
            (F.col("window_end") - F.expr("INTERVAL 5 MINUTES")).alias("window_start"),
            "window_end",
            "event_type",
            "country_code",
            "event_count",
            "unique_users",
            F.current_timestamp().alias("processed_at"),
            F.to_date(F.col("window_end") - F.expr("INTERVAL 5 MINUTES")).alias("event_date"),
            "late_events",
            F.lit(0).alias("batch"),
        )
    )
    now_ms = (_latest_ms(table.snapshots()) or 0) + 1
    aggregate_table.commit_batches(table, windows, run_key="late-events-column", now_ms=now_ms, extra_columns=True)
    return history.current_table_with(table.evolved_rows(), table.snapshots())


def table_bootstrap(
    spark: SparkSession, base_dir: str, namespace: str = "clickstream", table: str = "page_events_aggregated"
) -> DataFrame:
    """Create the namespace and the partitioned aggregate table if absent, and report what was created.

    The table is registered in the session catalog at a location under the
    shared folder and loaded with the stored window rows when it is new.
    Returns one row: namespace_created, table_created, rows.
    """
    session.prepare(spark)
    root = session.run_dir(spark, "catalog")
    namespace_created = not spark.catalog.databaseExists(namespace)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{root}/{namespace}.db'")
    name = f"{namespace}.{table}"
    table_created = not spark.catalog.tableExists(name)
    spark.sql(aggregate_table.TABLE_DDL.format(name=name) + f" LOCATION '{root}/{table}'")
    if table_created:
        window_counts(spark, base_dir).select(*history.TABLE_COLUMNS).select(
            "window_start", "window_end", "country_code", "event_count", "unique_users", "processed_at",
            "commit_id", "event_type", "event_date",
        ).write.insertInto(name)
    rows = spark.table(name).count()
    return spark.createDataFrame(
        [(namespace_created, table_created, rows)], "namespace_created boolean, table_created boolean, rows bigint"
    )
