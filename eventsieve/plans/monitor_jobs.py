"""Monitoring jobs: consumer lag, the dead-letter monitor, run health and metric panels.

Lags and reason counts of the dead-letter log need no payloads: a job writes once
where, when and why records were rejected, and reads that narrow table. Dead
letters are built for the sampled time range only.

Defaults for ``now``: the last arrival in the input log (or the last metric
scrape for metric panels). Every job accepts an explicit value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventsieve import session
from eventsieve.functions.columns import reason_group
from eventsieve.operators import history, lag, log_reports, metrics, routing, runs
from eventsieve.operators.sequence import number_in_group
from eventsieve.settings import (
    DLQ_GROUP,
    DLQ_RATE_THRESHOLD,
    DLQ_SAMPLE_MAX,
    DLQ_SAMPLE_TIMEOUT_S,
    DLQ_TOPIC,
    MAIN_GROUP,
    MAIN_TOPIC,
)
from eventsieve.sources.tables import (
    consumer_commits,
    metric_samples,
    page_log,
    run_progress,
    table_snapshots,
    window_counts,
)


def _materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = session.run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, arrival (``timestamp``) and reason of every rejected record."""
    session.prepare(spark)
    rejected = routing.rejected(routing.route(page_log(spark, base_dir)))
    narrow = rejected.select("partition", "offset", F.col("log_time").alias("timestamp"), F.col("v.reason").alias("reason"))
    return _materialize(spark, narrow, "rejects")


def _dlq_lag(rejects: DataFrame, commits: DataFrame, group_id: str = DLQ_GROUP) -> DataFrame:
    """A group's lag on the dead-letter log, whose offsets count a partition's rejects from 0."""
    bounds = rejects.groupBy("partition").agg(F.lit(0).cast("bigint").alias("low"), F.count(F.lit(1)).alias("high"))
    return lag.lag_within(bounds, commits, group_id, DLQ_TOPIC)


def consumer_lag(spark: SparkSession, base_dir: str, group_id: str = MAIN_GROUP, topic: str = MAIN_TOPIC) -> DataFrame:
    """Lag of one group on one topic, per partition and in total."""
    session.prepare(spark)
    commits = consumer_commits(spark, base_dir)
    if topic == DLQ_TOPIC:
        return _dlq_lag(_rejects(spark, base_dir), commits, group_id)
    return lag.consumer_lag(page_log(spark, base_dir).where(F.col("topic") == topic), commits, group_id, topic)


def _rate_row(spark: SparkSession, base_dir: str, rejects: DataFrame) -> DataFrame:
    commits = consumer_commits(spark, base_dir)
    main = lag.total_lag(lag.consumer_lag(page_log(spark, base_dir), commits, MAIN_GROUP, MAIN_TOPIC), "main_lag")
    dead = lag.total_lag(_dlq_lag(rejects, commits), "dlq_lag")
    both = F.col("dlq_lag") + F.col("main_lag")
    rate = F.when(both == 0, F.lit(0.0)).otherwise(F.col("dlq_lag") / both)
    return main.crossJoin(dead).select(
        "main_lag", "dlq_lag", rate.alias("dlq_rate"), (rate > DLQ_RATE_THRESHOLD).alias("exceeded")
    )


def dlq_rate_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dead-letter rate from the two topics' lags, with a breach flag."""
    return _rate_row(spark, base_dir, _rejects(spark, base_dir))


def _since_default(rejects: DataFrame) -> dt.datetime:
    first = rejects.agg(F.min("timestamp")).first()[0]
    return first if first is not None else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _within(column: str, since: dt.datetime, timeout_seconds: int = DLQ_SAMPLE_TIMEOUT_S) -> Column:
    return (F.col(column) >= F.lit(since)) & (F.col(column) < F.lit(since + dt.timedelta(seconds=timeout_seconds)))


def _recent(rejects: DataFrame, since: dt.datetime) -> DataFrame:
    """The rejects behind the dead-letter sample; each is a well-formed dead letter."""
    return rejects.where(_within("timestamp", since)).orderBy("timestamp", "partition", "offset").limit(DLQ_SAMPLE_MAX)


def sample_dead_letters(
    dlq: DataFrame, since: dt.datetime, timeout_seconds: int = DLQ_SAMPLE_TIMEOUT_S, max_messages: int = DLQ_SAMPLE_MAX
) -> DataFrame:
    """Up to ``max_messages`` well-formed dead letters arriving in ``[since, since + timeout)``."""
    parsed = dlq.where(_within("timestamp", since, timeout_seconds)).withColumn("_v", F.try_parse_json("value"))
    return (
        parsed.where(F.schema_of_variant("_v").startswith("OBJECT"))
        .orderBy("timestamp", "partition", "offset")
        .limit(max_messages)
        .select(
            "partition",
            "offset",
            "timestamp",
            F.try_variant_get("_v", "$.reason", "string").alias("reason"),
            F.try_variant_get("_v", "$.event", "string").alias("event"),
        )
    )


def dlq_sample(spark: SparkSession, base_dir: str, since: dt.datetime | None = None) -> DataFrame:
    """Recent dead letters (default start: the first dead letter's arrival)."""
    rejects = _rejects(spark, base_dir)
    since = since or _since_default(rejects)
    places = number_in_group(rejects, "partition", "offset").select("partition", "offset", "timestamp", "rank0")
    arrived = page_log(spark, base_dir).where(_within("log_time", since))
    letters = routing.dlq_records(routing.route(arrived)).select("partition", "offset", "value")
    dlq = letters.join(places, ["partition", "offset"]).select("partition", F.col("rank0").alias("offset"), "timestamp", "value")
    return sample_dead_letters(dlq, since)


def _ranked_reasons(sample: DataFrame) -> DataFrame:
    counts = log_reports.dlq_reason_counts(sample)
    return counts.orderBy(F.desc("count"), F.asc("reason_group")).limit(3).select(
        F.row_number().over(Window.orderBy(F.desc("count"), F.asc("reason_group"))).cast("int").alias("rank"),
        "reason_group",
        "count",
    )


def top_dlq_reasons(spark: SparkSession, base_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """The three commonest reasons in the recent sample, only when the rate is breached."""
    rejects = _rejects(spark, base_dir)
    alert = _rate_row(spark, base_dir, rejects)
    sample = _recent(rejects, now or _since_default(rejects))
    return (
        _ranked_reasons(sample)
        .crossJoin(alert.where("exceeded").select("dlq_rate"))
        .select("rank", "reason_group", "count", "dlq_rate")
    )


def dlq_monitor_hourly(
    spark: SparkSession, base_dir: str, now: dt.datetime | None = None, alerts_dir: str | None = None
) -> DataFrame:
    """One monitor row: both lags, rate, breach flag, sample size and top reasons when breached.

    A breach also adds the row to the alert records in ``alerts_dir``, with the
    time it was raised (default: a fresh folder under the shared folder).
    """
    rejects = _rejects(spark, base_dir)
    alert = _rate_row(spark, base_dir, rejects)
    sample = _recent(rejects, now or _since_default(rejects))
    size = sample.agg(F.count(F.lit(1)).alias("sample_size"))
    top = _ranked_reasons(sample).agg(
        F.sort_array(
            F.collect_list(F.struct("rank", F.col("reason_group").alias("reason"), F.col("count")))
        ).alias("_top")
    )
    reasons = F.transform(F.coalesce("_top", F.array()), lambda s: F.struct(s["reason"].alias("reason"), s["count"].alias("count")))
    report = alert.crossJoin(size).crossJoin(top).select(
        "main_lag",
        "dlq_lag",
        "dlq_rate",
        "exceeded",
        "sample_size",
        F.when(F.col("exceeded"), reasons)
        .otherwise(F.array().cast("array<struct<reason:string,count:bigint>>"))
        .alias("top_reasons"),
    )
    report = _materialize(spark, report, "dlq-monitor")
    if report.where("exceeded").take(1):
        raised = report.withColumn("raised_at", F.current_timestamp())
        raised.write.mode("append").parquet(alerts_dir or session.run_dir(spark, "dlq-alerts"))
    return report


def dlq_breach_alerts(spark: SparkSession, base_dir: str, alerts_dir: str | None = None) -> DataFrame:
    """Replay the hourly monitor over the whole log: one alert record per hour in breach, with its main reasons.

    The records are written to ``alerts_dir`` (default: a fresh folder under the shared folder) and read back.
    """
    rejects = number_in_group(_rejects(spark, base_dir), "partition", "offset")
    dlq = rejects.select("partition", F.col("rank0").alias("offset"), F.col("timestamp").alias("log_time"), "reason")
    log, commits = page_log(spark, base_dir), consumer_commits(spark, base_dir)
    hours = lag.hour_ends(log)

    def hourly_lag(of_log: DataFrame, topic: str, group_id: str, name: str) -> DataFrame:
        history_of = lag.lag_history(of_log, commits, topic, group_id, hours)
        return history_of.groupBy("hour_end").agg(F.sum("lag").alias(name))

    main = hourly_lag(log, MAIN_TOPIC, MAIN_GROUP, "main_lag")
    dead = hourly_lag(dlq, DLQ_TOPIC, DLQ_GROUP, "dlq_lag")
    counts = dlq.groupBy(
        (F.date_trunc("hour", "log_time") + F.expr("INTERVAL 1 HOUR")).alias("hour_end"), reason_group(F.col("reason")).alias("reason")
    ).agg(F.count(F.lit(1)).alias("count"))
    place = F.row_number().over(Window.partitionBy("hour_end").orderBy(F.desc("count"), "reason"))
    top = (
        counts.withColumn("place", place)
        .where(F.col("place") <= 3)
        .groupBy("hour_end")
        .agg(F.sort_array(F.collect_list(F.struct("place", "reason", "count"))).alias("placed"))
    )
    reasons = F.transform("placed", lambda r: F.struct(r["reason"].alias("reason"), r["count"].alias("count")))
    both = F.col("dlq_lag") + F.col("main_lag")
    breaches = (
        main.join(dead, "hour_end", "left")
        .withColumn("dlq_lag", F.coalesce("dlq_lag", F.lit(0)))
        .withColumn("dlq_rate", F.when(both == 0, F.lit(0.0)).otherwise(F.col("dlq_lag") / both))
        .where(F.col("dlq_rate") > DLQ_RATE_THRESHOLD)
        .join(top, "hour_end", "left")
        .select(
            "hour_end",
            "main_lag",
            "dlq_lag",
            "dlq_rate",
            F.coalesce(reasons, F.array().cast("array<struct<reason:string,count:bigint>>")).alias("top_reasons"),
        )
    )
    alerts_dir = alerts_dir or session.run_dir(spark, "dlq-breach-alerts")
    breaches.write.parquet(alerts_dir)
    return spark.read.schema(breaches.schema).parquet(alerts_dir)


def run_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    session.prepare(spark)
    return runs.run_metrics(run_progress(spark, base_dir))


def run_restarts(spark: SparkSession, base_dir: str) -> DataFrame:
    session.prepare(spark)
    return runs.run_restarts(run_progress(spark, base_dir))


def health_report(
    spark: SparkSession, base_dir: str, now: dt.datetime | None = None, query_id: str | None = None
) -> DataFrame:
    """One dated row: latest run's figures, both lags, table rows and latest snapshot age."""
    session.prepare(spark)
    log = page_log(spark, base_dir)
    now_col = F.lit(now).cast("timestamp") if now is not None else None
    per_run = runs.run_metrics(run_progress(spark, base_dir))
    if query_id is None:
        latest_query = per_run.orderBy(F.desc("ended_at"), F.desc("run_id")).limit(1).select("query_id")
    else:
        latest_query = spark.createDataFrame([(query_id,)], "query_id string")
    latest_run = (
        per_run.join(latest_query, "query_id", "left_semi")
        .agg(F.max_by(F.struct("last_status", "records_in", "records_out", "failed_batches", "last_duration_ms"), F.struct("ended_at", "run_id")).alias("r"))
        .select(
            F.col("r.last_status").alias("status"),
            F.col("r.records_in").alias("records_in"),
            F.col("r.records_out").alias("records_out"),
            F.col("r.failed_batches").alias("failed_batches"),
            F.col("r.last_duration_ms").alias("last_duration_ms"),
        )
    )
    commits = consumer_commits(spark, base_dir)
    main = lag.total_lag(lag.consumer_lag(log, commits, MAIN_GROUP, MAIN_TOPIC), "page_events_lag")
    dead = lag.total_lag(_dlq_lag(_rejects(spark, base_dir), commits), "dlq_events_lag")
    snaps = table_snapshots(spark, base_dir)
    rows = history.row_count(history.current_table(window_counts(spark, base_dir), snaps))
    latest = history.latest_snapshot(snaps).select("snapshot_id", F.col("timestamp_ms").alias("_snap_ms"))
    clock = log.agg(F.max("log_time").alias("_now")) if now_col is None else spark.range(1).select(now_col.alias("_now"))
    age_hours = F.round((F.unix_millis("_now") - F.col("_snap_ms")).cast("decimal(38,6)") / F.lit(3_600_000), 2)
    return (
        clock.crossJoin(latest_run)
        .crossJoin(main)
        .crossJoin(dead)
        .crossJoin(rows)
        .crossJoin(latest)
        .select(
            F.to_date("_now").alias("report_date"),
            "status",
            "records_in",
            "records_out",
            "failed_batches",
            "last_duration_ms",
            "page_events_lag",
            "dlq_events_lag",
            "row_count",
            "snapshot_id",
            age_hours.cast("double").alias("snapshot_age_hours"),
        )
    )


def commit_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    session.prepare(spark)
    return lag.commit_regressions(consumer_commits(spark, base_dir), page_log(spark, base_dir))


def consumer_lag_history(spark: SparkSession, base_dir: str) -> DataFrame:
    session.prepare(spark)
    return lag.lag_history(page_log(spark, base_dir), consumer_commits(spark, base_dir))


def _samples(spark: SparkSession, base_dir: str) -> DataFrame:
    session.prepare(spark)
    return metric_samples(spark, base_dir)


def throughput_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.throughput_rate(_samples(spark, base_dir))


def dlq_rate_percent(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.dlq_rate_percent(_samples(spark, base_dir))


def dlq_reason_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.dlq_reason_rate(_samples(spark, base_dir))


def lag_by_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.lag_by_partition(_samples(spark, base_dir))


def checkpoint_duration_series(spark: SparkSession, base_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """The checkpoint gauge over the hour before ``now`` (default: just after the last scrape)."""
    samples = _samples(spark, base_dir)
    if now is None:
        last = samples.agg(F.max("ts")).first()[0]
        now = (last or dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) + dt.timedelta(microseconds=1)
    return metrics.checkpoint_duration_series(samples, F.lit(now).cast("timestamp"))


def counter_resets(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.counter_resets(_samples(spark, base_dir))
