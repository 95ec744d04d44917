"""Reports over the routed log: reject rates, gate breakdowns, lateness, delays, deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventsieve.functions.columns import reason_group
from eventsieve.operators.routing import accepted
from eventsieve.operators.sequence import previous_in_group


def reject_rate(routed: DataFrame) -> DataFrame:
    """Records, rejects and reject rate per UTC arrival hour, plus an overall row (hour null)."""
    return (
        routed.select(F.date_trunc("hour", "log_time").alias("hour_start"), F.col("v.passed").alias("passed"))
        .rollup("hour_start")
        .agg(F.count(F.lit(1)).alias("records"), F.count_if(~F.col("passed")).alias("rejected"))
        .withColumn("reject_rate", F.col("rejected") / F.col("records"))
    )


def hourly_gate_breakdown(routed: DataFrame) -> DataFrame:
    """Records per UTC arrival hour and deciding gate ('all' for accepted), with the hour's share."""
    counts = routed.groupBy(F.date_trunc("hour", "log_time").alias("hour_start"), F.col("v.gate").alias("gate")).agg(
        F.count(F.lit(1)).alias("records")
    )
    return counts.withColumn("share", F.col("records") / F.sum("records").over(Window.partitionBy("hour_start")))


def late_rate_by_hour(late: DataFrame) -> DataFrame:
    """Accepted and late records per UTC arrival hour, from ``late_events`` rows."""
    return (
        late.groupBy(F.date_trunc("hour", "log_time").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("accepted"), F.count_if("is_late").alias("late"))
        .withColumn("late_share", F.col("late") / F.col("accepted"))
    )


# Arrival-delay buckets of accepted events: label and inclusive lower bound in ms.
DELAY_BUCKETS = (
    ("future", None),
    ("0-1s", 0),
    ("1-10s", 1_000),
    ("10-60s", 10_000),
    ("1-10min", 60_000),
    ("10-60min", 600_000),
    ("1-24h", 3_600_000),
)


def arrival_lag_histogram(routed: DataFrame) -> DataFrame:
    """Accepted events per arrival-delay bucket; every bucket is listed, empty ones with 0."""
    delay = F.col("now_ms") - F.col("p.timestamp_ms")
    bucket = F.lit(DELAY_BUCKETS[0][0])
    for label, low in DELAY_BUCKETS[1:]:
        bucket = F.when(delay >= low, F.lit(label)).otherwise(bucket)
    counts = accepted(routed).groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("events"))
    labels = routed.sparkSession.createDataFrame([(label,) for label, _ in DELAY_BUCKETS], "bucket string")
    return labels.join(F.broadcast(counts), "bucket", "left").select(
        "bucket", F.coalesce("events", F.lit(0)).cast("bigint").alias("events")
    )


def duplicate_deliveries(routed: DataFrame) -> DataFrame:
    """Event ids delivered two or more times, with delivery count and first position.

    Partial aggregation per event id keeps a heavily repeated id cheap.
    """
    # Digests stand for the payloads, so these never enter the shuffle.
    parsed_ok = routed.where(F.col("p.error").isNull()).withColumn("digest", F.sha2("value", 256))
    return (
        parsed_ok.groupBy(F.col("p.event_id").alias("event_id"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            (F.min("digest") == F.max("digest")).alias("identical_payloads"),
            F.min(F.struct("log_time", "partition", "offset")).alias("_first"),
            F.count_if(F.col("v.passed")).alias("accepted"),
            F.count_if(F.col("value").isNull()).alias("_nulls"),
        )
        .where(F.col("deliveries") >= 2)
        .select(
            "event_id",
            "deliveries",
            F.coalesce(F.col("identical_payloads"), F.lit(True)).alias("identical_payloads"),
            F.col("_first.partition").alias("first_partition"),
            F.col("_first.offset").alias("first_offset"),
            "accepted",
        )
    )


def ingest_rate_by_minute(log: DataFrame) -> DataFrame:
    """Records and payload bytes per UTC arrival minute and partition."""
    size = F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint")
    return log.groupBy(F.date_trunc("minute", "log_time").alias("minute_start"), "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(size).alias("bytes"),
        F.max(size).alias("max_payload_bytes"),
    )


def offset_gap_check(log: DataFrame) -> DataFrame:
    """Per topic partition: offset range, record count, gaps, repeats, time regressions, tombstones.

    The previous offset's log time is found block-wise, so a large log
    partition is not sorted in one task.
    """
    distinct_offsets = log.select("topic", "partition", "offset", "log_time").groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_copies"), F.min("log_time").alias("log_time")
    )
    with_prev = previous_in_group(distinct_offsets, ["topic", "partition"], "offset", ["log_time"])
    regressions = with_prev.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(F.col("log_time") < F.col("prev_log_time")).alias("time_regressions"),
    )
    totals = log.groupBy("topic", "partition").agg(
        F.min("offset").alias("low"),
        F.max("offset").alias("high"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").isNull()).alias("tombstones"),
    )
    return totals.join(regressions, ["topic", "partition"]).select(
        "topic",
        "partition",
        "low",
        "high",
        "records",
        (F.col("high") - F.col("low") + 1 - F.col("_distinct")).alias("gaps"),
        (F.col("records") - F.col("_distinct")).alias("repeated_offsets"),
        "time_regressions",
        "tombstones",
    )


def violation_summary(violations: DataFrame, log: DataFrame) -> DataFrame:
    """Contract violations per UTC log date and kind, with their share of that date's records."""
    per_kind = violations.groupBy(F.to_date("log_time").alias("log_date"), "violation").agg(
        F.count(F.lit(1)).alias("records")
    )
    per_day = log.groupBy(F.to_date("log_time").alias("log_date")).agg(F.count(F.lit(1)).alias("_day_records"))
    return per_kind.join(per_day, "log_date").select(
        "log_date", "violation", "records", (F.col("records") / F.col("_day_records")).alias("share")
    )


def dlq_reason_counts(letters: DataFrame, reason_col: str = "reason") -> DataFrame:
    """Dead letters per reason group (text before the first ':'; null reasons are 'unknown')."""
    return letters.groupBy(reason_group(F.col(reason_col)).alias("reason_group")).agg(
        F.count(F.lit(1)).alias("count")
    )
