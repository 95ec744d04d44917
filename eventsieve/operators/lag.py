"""Consumer positions: log bounds, committed offsets, lag now and over time, commit anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def log_bounds(log: DataFrame) -> DataFrame:
    """Per partition: ``low`` (smallest offset) and ``high`` (largest offset + 1)."""
    return log.groupBy("partition").agg(F.min("offset").alias("low"), (F.max("offset") + 1).alias("high"))


def latest_commits(commits: DataFrame, group_id: str, topic: str) -> DataFrame:
    """The group's current position per partition: its latest commit (ties by larger offset)."""
    return (
        commits.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
        .groupBy("partition")
        .agg(
            F.max_by("committed_offset", F.struct("commit_time", "committed_offset")).alias("committed")
        )
    )


def lag_value(high, low, committed):
    """Lag from log bounds and a commit: the whole log without a usable commit, else never below 0."""
    return F.when(committed.isNull() | (committed < 0), high - low).otherwise(F.greatest(F.lit(0), high - committed))


def consumer_lag(log: DataFrame, commits: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Lag per log partition plus a total row (partition null); an empty log gives total 0."""
    return lag_within(log_bounds(log), commits, group_id, topic)


def lag_within(bounds: DataFrame, commits: DataFrame, group_id: str, topic: str) -> DataFrame:
    """``consumer_lag`` of a log that is known by its bounds (partition, low, high) alone."""
    per_partition = (
        bounds
        .join(latest_commits(commits, group_id, topic), "partition", "left")
        .select(
            "partition",
            "low",
            "high",
            "committed",
            lag_value(F.col("high"), F.col("low"), F.col("committed")).cast("bigint").alias("lag"),
        )
    )
    total = per_partition.agg(F.coalesce(F.sum("lag"), F.lit(0)).cast("bigint").alias("lag")).select(
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("low"),
        F.lit(None).cast("bigint").alias("high"),
        F.lit(None).cast("bigint").alias("committed"),
        "lag",
    )
    return per_partition.unionByName(total)


def total_lag(lag: DataFrame, name: str) -> DataFrame:
    return lag.where(F.col("partition").isNull()).select(F.col("lag").alias(name))


def commit_regressions(commits: DataFrame, log: DataFrame, main_topic: str = "page_events") -> DataFrame:
    """Commits that reset a position, rewind it, or point past the end of the log."""
    key = ["group_id", "topic", "partition"]
    unique = commits.dropDuplicates(["group_id", "topic", "partition", "committed_offset", "commit_time"])
    order = Window.partitionBy(*key).orderBy("commit_time", "committed_offset")
    offset = F.col("committed_offset")
    with_prev = unique.select(
        *key,
        "commit_time",
        "committed_offset",
        F.lag(offset).over(order).alias("previous_offset"),
        F.last(F.when(offset >= 0, offset), ignorenulls=True)
        .over(order.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_last_valid"),
    )
    ends = log_bounds(log).select("partition", "high").withColumn("topic", F.lit(main_topic))
    judged = with_prev.join(ends, ["topic", "partition"], "left").withColumn(
        "kind",
        F.when(offset < 0, F.lit("reset"))
        .when(F.col("high").isNotNull() & (offset > F.col("high")), F.lit("beyond_end"))
        .when(F.col("_last_valid").isNotNull() & (offset < F.col("_last_valid")), F.lit("rewind")),
    )
    return judged.where(F.col("kind").isNotNull()).select(
        *key, "commit_time", "committed_offset", "previous_offset", "kind"
    )


def hour_ends(log: DataFrame) -> DataFrame:
    """``hour_end``: the end of every UTC hour from the log's first record to its last."""
    hour = F.date_trunc("hour", "log_time") + F.expr("INTERVAL 1 HOUR")
    span = log.agg(F.min(hour).alias("first"), F.max(hour).alias("last"))
    return span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("hour_end"))


def lag_history(
    log: DataFrame,
    commits: DataFrame,
    topic: str = "page_events",
    group_id: str | None = None,
    hours: DataFrame | None = None,
) -> DataFrame:
    """Hourly lag of every committing group on every partition, replayed from the log and commits.

    Positions are carried forward through a per-hour table (hours x groups x
    partitions), never through pairs of commits and hours. With ``group_id`` only
    that group is followed, whether it ever committed or not; ``hours`` replaces the log's own.
    """
    hour = F.date_trunc("hour", "log_time")
    hours = hours if hours is not None else hour_ends(log)
    partitions = log.groupBy("partition").agg(F.min("offset").alias("low"))
    topic_commits = commits.where(F.col("topic") == topic)
    groups = topic_commits.select("group_id").distinct()
    if group_id is not None:
        topic_commits = topic_commits.where(F.col("group_id") == group_id)
        groups = log.sparkSession.createDataFrame([(group_id,)], "group_id string")

    # Highest offset appended before each hour end, per partition.
    per_hour_high = log.groupBy("partition", (hour + F.expr("INTERVAL 1 HOUR")).alias("t")).agg(
        (F.max("offset") + 1).alias("_high")
    )
    grid_p = hours.crossJoin(partitions)
    high_series = (
        grid_p.select("partition", F.col("hour_end").alias("t"), F.lit(None).cast("bigint").alias("_high"), F.lit(1).alias("_k"))
        .unionByName(per_hour_high.withColumn("_k", F.lit(0)))
    )
    w = Window.partitionBy("partition").orderBy("t", "_k").rowsBetween(Window.unboundedPreceding, 0)
    highs = (
        high_series.withColumn("_run_high", F.max("_high").over(w))
        .where(F.col("_k") == 1)
        .select("partition", F.col("t").alias("hour_end"), "_run_high")
    )

    # Latest commit before each hour end, per group and partition.
    bucket_end = F.date_trunc("hour", "commit_time") + F.expr("INTERVAL 1 HOUR")
    per_hour_commit = topic_commits.groupBy("group_id", "partition", bucket_end.alias("t")).agg(
        F.max_by("committed_offset", F.struct("commit_time", "committed_offset")).alias("_c")
    )
    grid_gp = hours.crossJoin(groups).crossJoin(partitions.select("partition"))
    commit_series = grid_gp.select(
        "group_id", "partition", F.col("hour_end").alias("t"), F.lit(None).cast("bigint").alias("_c"), F.lit(1).alias("_k")
    ).unionByName(per_hour_commit.withColumn("_k", F.lit(0)))
    wc = Window.partitionBy("group_id", "partition").orderBy("t", "_k").rowsBetween(Window.unboundedPreceding, 0)
    committed = (
        commit_series.withColumn("committed", F.last("_c", ignorenulls=True).over(wc))
        .where(F.col("_k") == 1)
        .select("group_id", "partition", F.col("t").alias("hour_end"), "committed")
    )
    joined = committed.join(highs, ["partition", "hour_end"]).join(partitions, "partition")
    high = F.coalesce("_run_high", "low")
    return joined.select(
        "hour_end",
        "group_id",
        "partition",
        high.alias("high"),
        "committed",
        lag_value(high, F.col("low"), F.col("committed")).cast("bigint").alias("lag"),
    )
