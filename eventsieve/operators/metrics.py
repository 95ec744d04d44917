"""Metric time series: counter increases and rates, gauge steps, scrape health.

A series is (metric, labels). Label maps are not comparable in Spark, so a
series is keyed by its sorted label entries, which compares maps exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

STEP_S = 15


def series_key() -> Column:
    return F.array_sort(F.map_entries("labels"))


def keyed(samples: DataFrame) -> DataFrame:
    """Samples with a comparable series key and exact repeats dropped."""
    return samples.withColumn("_series", series_key()).dropDuplicates(["metric", "_series", "ts", "value"])


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def counter_increases(samples: DataFrame, metric: str, window_s: int) -> DataFrame:
    """Per series pair of consecutive non-NaN samples: the increase (the new value after a reset).

    Each increase belongs to the window of its later sample.
    """
    s = keyed(samples.where((F.col("metric") == metric) & ~F.isnan("value")))
    # Samples scraped at the same instant are taken in value order.
    order = Window.partitionBy("_series").orderBy("ts", "value")
    prev = F.lag("value").over(order)
    return (
        s.select("labels", "_series", "ts", "value", prev.alias("_prev"))
        .where(F.col("_prev").isNotNull())
        .select(
            "labels",
            "_series",
            bucket_start(F.col("ts"), window_s).alias("window_start"),
            F.when(F.col("value") < F.col("_prev"), F.col("value")).otherwise(F.col("value") - F.col("_prev")).alias(
                "increase"
            ),
        )
    )


def throughput_rate(samples: DataFrame, metric: str = "task_records_out_total", window_s: int = 60) -> DataFrame:
    """Records per second summed over tasks, per window."""
    inc = counter_increases(samples, metric, window_s)
    return inc.groupBy("window_start").agg((F.sum("increase") / window_s).alias("records_per_sec"))


def dlq_rate_percent(samples: DataFrame, window_s: int = 300) -> DataFrame:
    """Dead-letter log growth as a percentage of input log growth, with colour bands."""
    inc = counter_increases(samples, "log_end_offset", window_s)
    topic = F.col("labels").getItem("topic")
    rates = inc.groupBy("window_start").agg(
        (F.sum(F.when(topic == "dlq_events", F.col("increase")).otherwise(F.lit(0.0))) / window_s).alias("dlq"),
        (F.sum(F.when(topic == "page_events", F.col("increase")).otherwise(F.lit(0.0))) / window_s).alias("main"),
        F.count_if(topic.isin("dlq_events", "page_events")).alias("_pairs"),
    )
    percent = F.lit(100.0) * F.col("dlq") / F.greatest(F.col("main"), F.lit(1.0))
    return rates.where(F.col("_pairs") > 0).select(
        "window_start",
        percent.alias("percent"),
        F.when(percent < 5, F.lit("green")).when(percent < 10, F.lit("yellow")).otherwise(F.lit("red")).alias("band"),
    )


def dlq_reason_rate(samples: DataFrame, window_s: int = 3600) -> DataFrame:
    """Dead letters per second per reason label and window."""
    inc = counter_increases(samples, "dlq_messages_total", window_s)
    return inc.groupBy("window_start", F.col("labels").getItem("reason").alias("reason")).agg(
        (F.sum("increase") / window_s).alias("per_sec")
    )


def gauge_steps(samples: DataFrame, metric: str, step_s: int = STEP_S) -> DataFrame:
    """Per series and step: the value of the latest non-NaN sample (ties: the larger value)."""
    s = keyed(samples.where((F.col("metric") == metric) & ~F.isnan("value")))
    return s.groupBy("_series", bucket_start(F.col("ts"), step_s).alias("step_start")).agg(
        F.max_by("value", F.struct("ts", "value")).alias("value"), F.first("labels").alias("labels")
    )


def lag_by_partition(samples: DataFrame, topic: str = "page_events") -> DataFrame:
    """Input consumer lag per step and partition label, summed over series."""
    lagged = samples.where(F.col("labels").getItem("topic") == topic)
    steps = gauge_steps(lagged, "consumer_lag")
    return steps.groupBy("step_start", F.col("labels").getItem("partition").alias("partition")).agg(
        F.sum("value").alias("lag")
    )


def checkpoint_duration_series(samples: DataFrame, now: Column, range_s: int = 3600) -> DataFrame:
    """The checkpoint duration gauge over ``[now - range, now)``, one value per series and step."""
    recent = samples.where((F.col("ts") >= now - F.make_dt_interval(secs=F.lit(range_s))) & (F.col("ts") < now))
    steps = gauge_steps(recent, "checkpoint_duration_ms")
    return steps.select("step_start", F.col("labels").getItem("instance").alias("instance"), "value")


def counter_resets(samples: DataFrame) -> DataFrame:
    """Per series: samples, NaN samples, counter resets and missed scrapes."""
    s = keyed(samples)
    order = Window.partitionBy("metric", "_series").orderBy("ts")
    is_counter = F.col("metric").endswith("_total") | (F.col("metric") == "log_end_offset")
    gap_s = (F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(order))) / 1_000_000.0
    valid_order = Window.partitionBy("metric", "_series").orderBy("ts", "value")
    valid = s.where(~F.isnan("value")).select(
        "metric", "_series", (F.col("value") < F.lag("value").over(valid_order)).alias("_drop")
    )
    resets = valid.groupBy("metric", "_series").agg(F.count_if("_drop").alias("_resets"))
    missed = s.select("metric", "_series", "labels", "ts", "value", gap_s.alias("_gap")).groupBy("metric", "_series").agg(
        F.first("labels").alias("labels"),
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.isnan("value")).alias("nan_samples"),
        F.coalesce(
            F.sum(F.when(F.col("_gap") > 22.5, F.bround(F.col("_gap") / STEP_S).cast("bigint") - 1)), F.lit(0)
        ).cast("bigint").alias("missed"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return missed.join(resets, ["metric", "_series"], "left").select(
        "metric",
        "labels",
        "samples",
        "nan_samples",
        F.when(is_counter, F.coalesce("_resets", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("resets"),
        "missed",
        "first_ts",
        "last_ts",
    )
