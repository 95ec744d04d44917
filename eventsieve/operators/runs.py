"""Streaming-run progress: per-run metrics and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def run_metrics(progress: DataFrame) -> DataFrame:
    """Per run: time span, batches, records, failures, watermark and the latest batch's figures."""
    rows = progress.dropDuplicates()
    latest = F.max_by(
        F.struct("status", "batch_id", "duration_ms", "state_bytes"), F.struct("reported_at", "batch_id")
    )
    return rows.groupBy("run_id").agg(
        F.max("query_id").alias("query_id"),
        F.min("reported_at").alias("started_at"),
        F.max("reported_at").alias("ended_at"),
        F.count_distinct("batch_id").alias("batches"),
        F.sum("records_in").alias("records_in"),
        F.sum("records_out").alias("records_out"),
        F.count_distinct(F.when(F.col("status") != "COMPLETED", F.col("batch_id"))).alias("failed_batches"),
        F.max("watermark_ms").alias("max_watermark_ms"),
        latest.alias("_last"),
    ).select(
        "run_id",
        "query_id",
        "started_at",
        "ended_at",
        "batches",
        "records_in",
        "records_out",
        "failed_batches",
        "max_watermark_ms",
        F.col("_last.status").alias("last_status"),
        F.col("_last.batch_id").alias("last_batch_id"),
        F.col("_last.duration_ms").alias("last_duration_ms"),
        F.col("_last.state_bytes").alias("last_state_bytes"),
    )


def run_restarts(progress: DataFrame) -> DataFrame:
    """One row per run after a query's first: previous run, downtime and replayed batches."""
    rows = progress.dropDuplicates()
    runs = rows.groupBy("query_id", "run_id").agg(
        F.min("reported_at").alias("first_at"),
        F.max("reported_at").alias("last_at"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
    )
    order = Window.partitionBy("query_id").orderBy("first_at", "run_id")
    paired = runs.select(
        "query_id",
        "run_id",
        "first_at",
        "first_batch_id",
        F.lag("run_id").over(order).alias("previous_run_id"),
        F.lag("last_at").over(order).alias("previous_last_at"),
        F.lag("last_batch_id").over(order).alias("previous_last_batch_id"),
    ).where(F.col("previous_run_id").isNotNull())
    batches = rows.select("run_id", "batch_id").distinct()
    replayed = (
        paired.select("run_id", "previous_run_id")
        .join(batches, "run_id")
        .join(batches.select(F.col("run_id").alias("previous_run_id"), "batch_id"), ["previous_run_id", "batch_id"])
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("replayed_batches"))
    )
    return paired.join(replayed, "run_id", "left").select(
        "query_id",
        "run_id",
        "previous_run_id",
        (F.unix_millis("first_at") - F.unix_millis("previous_last_at")).alias("downtime_ms"),
        F.coalesce("replayed_batches", F.lit(0)).cast("bigint").alias("replayed_batches"),
        "first_batch_id",
        "previous_last_batch_id",
    )
