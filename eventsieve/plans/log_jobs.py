"""Jobs over the input log: parsing, gating, routing, windows and log-quality reports.

Each function takes the session and the folder holding the tables and
returns a DataFrame; the replay and landing jobs also write their outputs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve import session
from eventsieve.functions.payload import payload_user
from eventsieve.operators import gates, log_reports, navigation, parsing, recovery, routing, watermark, windows
from eventsieve.operators.defects import inject_defects as inject
from eventsieve.sources import sinks
from eventsieve.sources.erasure import ERASURE_COUNTS, erase_users
from eventsieve.sources.tables import page_log
from eventsieve.sources.window_versions import WindowVersions


def _routed(spark: SparkSession, base_dir: str) -> DataFrame:
    session.prepare(spark)
    return routing.route(page_log(spark, base_dir))


def _own_dir(spark: SparkSession, base_dir: str, name: str) -> str:
    """A folder that belongs to one job over the log at ``base_dir``, the same on every run."""
    log_key = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{session.shared_dir(spark)}/{name}-{log_key}"


def parse_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record as a typed page event, or the first of the four parse errors."""
    return parsing.parsed_events(_routed(spark, base_dir))


def quality_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the whole log through parsing and the gates.

    Writes clean events, dead letters and gate metrics under a folder that
    belongs to the log at ``base_dir``, so a rerun replaces its own output, and
    returns the per-record verdicts read back from what was written.
    """
    return sinks.write_replay(_routed(spark, base_dir), _own_dir(spark, base_dir, "quality-route"), replay_id=0)


def dlq_redrive(spark: SparkSession, base_dir: str, raw_dir: str | None = None) -> DataFrame:
    """Mend rejected records whose fault is one of form, and route them again.

    Recovered events land in the raw events table at ``raw_dir`` (default: one
    that belongs to the log at ``base_dir``) as a load of their own, the others
    are parked as dead letters with their new reason. A rerun replaces both.
    """
    out_dir = _own_dir(spark, base_dir, "dlq-redrive")
    sinks.replace_partition(routing.repaired(_routed(spark, base_dir)), f"{out_dir}/records", "replay_id", 0)
    again = spark.read.parquet(f"{out_dir}/records")
    sinks.write_raw_events(routing.raw_event_rows(again), raw_dir or f"{out_dir}/raw_events", load="redrive", whole=True)
    sinks.replace_partition(routing.dlq_records(again).select("partition", "offset", "value"), f"{out_dir}/parked", "replay_id", 0)
    return again.select(
        "partition", "offset", "old_reason", F.col("v.reason").alias("new_reason"), F.col("v.passed").alias("recovered")
    )


def dlq_user_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find the missing user of rejected records among the accepted events of their session, and route them again.

    Recovered events land in the raw events table as a load of their own, the others are
    parked as dead letters with their new reason. A rerun replaces both.
    """
    out_dir = _own_dir(spark, base_dir, "dlq-users")
    sinks.replace_partition(recovery.users_recovered(_routed(spark, base_dir)), f"{out_dir}/records", "replay_id", 0)
    again = spark.read.parquet(f"{out_dir}/records")
    sinks.write_raw_events(routing.raw_event_rows(again), f"{out_dir}/raw_events", load="recovered-users", whole=True)
    sinks.replace_partition(routing.dlq_records(again).select("partition", "offset", "value"), f"{out_dir}/parked", "replay_id", 0)
    return again.select(
        "partition",
        "offset",
        "candidates",
        "user_json",
        F.col("v.reason").alias("new_reason"),
        F.col("v.passed").alias("recovered"),
    )


def user_erasure(spark: SparkSession, base_dir: str, users: Sequence[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Store the log's events and dead letters, then remove all entries of ``users`` from both stores.

    By default these are the heaviest users. Returns what was removed and kept per store
    and day of arrival. Dead letters that are no JSON object name nobody: they are kept,
    and counted as unreadable for a check by hand. The log is parsed once: until both stores
    are written, executors keep its records on their own disks. No working copy outlives that,
    as it would hold the erased entries.
    """
    routed = routing.stored_fields(_routed(spark, base_dir)).persist(StorageLevel.DISK_ONLY)
    try:
        if users is None:
            users = [row["user_id"] for row in windows.top_users(routed).collect()]
        out_dir = out_dir or session.run_dir(spark, "user-erasure")
        events_dir, letters_dir = f"{out_dir}/raw_events", f"{out_dir}/dead_letters"
        sinks.write_raw_events(routing.raw_event_rows(routed), events_dir)
        sinks.write_daily_dead_letters(routed, letters_dir)
    finally:
        routed.unpersist(blocking=True)
    return erase_stored_users(spark, events_dir, letters_dir, users)


def erase_stored_users(spark: SparkSession, events_dir: str, letters_dir: str, users: Sequence[str]) -> DataFrame:
    """Remove all entries of ``users`` from a raw events table and from daily dead letters; counts per store and day."""
    events = sinks.read_raw_events(spark, events_dir)
    by_event = erase_users(events, events_dir, ["load", "ingested_day", "event_type"], F.col("user_id"), users)
    letters = sinks.read_daily_dead_letters(spark, letters_dir)
    owner = payload_user(F.from_json("value", "event string").event)
    by_letter = erase_users(letters, letters_dir, ["log_date"], owner.user, users, ~owner.readable)
    stores = by_event.select(F.lit("raw_events").alias("store"), F.col("ingested_day").alias("log_date"), *ERASURE_COUNTS).union(
        by_letter.select(F.lit("dead_letters"), "log_date", *ERASURE_COUNTS)
    )
    return stores.groupBy("store", "log_date").agg(*[F.sum(name).alias(name) for name in ERASURE_COUNTS])


def serialize_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted events written back as compact JSON in declared field order."""
    return routing.clean_events(_routed(spark, base_dir))


def contract_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each violation of the declared event contract, per record."""
    return parsing.contract_violations(_routed(spark, base_dir)).drop("log_time")


def event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event time of every record: payload timestamp, else the arrival clock."""
    return parsing.event_time(_routed(spark, base_dir))


def group_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window grouping key (event type, country) of every record."""
    return parsing.group_key(_routed(spark, base_dir))


def dlq_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dead letter of every rejected record."""
    return routing.dlq_records(_routed(spark, base_dir))


def dlq_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dead letters as a repeatable partitioned log topic."""
    return routing.dlq_log(_routed(spark, base_dir))


def gate_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """One pass/fail metric per record."""
    return routing.gate_metrics(_routed(spark, base_dir))


def gate_null_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return gates.single_gate(_routed(spark, base_dir), gates.null_fields_reason())


def gate_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    return gates.single_gate(_routed(spark, base_dir), gates.schema_reason())


def gate_event_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return gates.single_gate(_routed(spark, base_dir), gates.event_type_reason())


def gate_device_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return gates.single_gate(_routed(spark, base_dir), gates.device_type_reason())


def gate_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    return gates.single_gate(_routed(spark, base_dir), gates.freshness_reason())


def gate_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five gates in order; the first failure is the verdict."""
    routed = _routed(spark, base_dir).where(F.col("p.error").isNull())
    return routed.select(
        "partition",
        "offset",
        F.col("v.passed").alias("passed"),
        F.col("v.gate").alias("gate"),
        F.col("v.reason").alias("reason"),
    )


def watermark_by_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event-time watermark at each record's arrival."""
    return watermark.watermarks(_routed(spark, base_dir)).drop("log_time")


def window_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and exact distinct users per 5-minute window, event type and country."""
    return windows.window_aggregate(_routed(spark, base_dir))


def window_late_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window counts corrected day by day as the log arrives; every version of each window and key."""
    session.prepare(spark)
    log = page_log(spark, base_dir)
    stored = WindowVersions(spark, session.run_dir(spark, "window-versions"))
    days = [row[0] for row in log.select(F.to_date("log_time").alias("day")).distinct().orderBy("day").collect()]
    for day in days:
        start = F.lit(day).cast("timestamp")
        delivery = log.where((F.col("log_time") >= start) & (F.col("log_time") < F.date_add(start, 1)))
        stored.apply(windows.windowed_events(routing.route(delivery)), str(day))
    return stored.versions()


def late_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted events whose window had closed when they arrived."""
    return watermark.late_events(_routed(spark, base_dir)).drop("log_time", "event_type", "country_code", "user")


def late_rate_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_reports.late_rate_by_hour(watermark.late_events(_routed(spark, base_dir)))


def reject_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_reports.reject_rate(_routed(spark, base_dir))


def hourly_gate_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_reports.hourly_gate_breakdown(_routed(spark, base_dir))


def top_users_by_events(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return windows.top_users(_routed(spark, base_dir), k)


def arrival_lag_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_reports.arrival_lag_histogram(_routed(spark, base_dir))


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_reports.duplicate_deliveries(_routed(spark, base_dir))


def dedup_window_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.dedup_window_aggregate(_routed(spark, base_dir))


def session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Span, size, event mix, and entry and exit page of every visitor session."""
    return windows.session_summary(_routed(spark, base_dir))


def page_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each page view is followed by which next page of the same session."""
    return navigation.page_transitions(_routed(spark, base_dir))


def approx_unique_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.approx_window_users(_routed(spark, base_dir))


def approx_daily_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.approx_daily_users(_routed(spark, base_dir))


def daily_unique_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.daily_unique_users(_routed(spark, base_dir))


def duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.duration_quantiles(_routed(spark, base_dir))


def unknown_field_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return parsing.unknown_fields(_routed(spark, base_dir))


def violation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    routed = _routed(spark, base_dir)
    return log_reports.violation_summary(parsing.contract_violations(routed), page_log(spark, base_dir))


def ingest_rate_by_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    session.prepare(spark)
    return log_reports.ingest_rate_by_minute(page_log(spark, base_dir))


def offset_gap_check(spark: SparkSession, base_dir: str) -> DataFrame:
    session.prepare(spark)
    return log_reports.offset_gap_check(page_log(spark, base_dir))


def dlq_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dead letters of the whole log per reason group."""
    return log_reports.dlq_reason_counts(routing.dlq_records(_routed(spark, base_dir)))


def raw_event_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land accepted events in the raw events table; returns the table as written."""
    out_dir = session.run_dir(spark, "raw-events")
    return sinks.write_raw_events(routing.raw_event_rows(_routed(spark, base_dir)), out_dir)


def inject_defects(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    """Corrupt accepted events at the default defect rates, repeatably."""
    return inject(_routed(spark, base_dir), seed=seed)
