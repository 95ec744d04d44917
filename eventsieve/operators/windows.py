"""Event-time window counts over accepted events, and the per-day and per-user views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventsieve.functions.columns import utc_wall_time, window_start_ms
from eventsieve.operators.routing import accepted
from eventsieve.session import cut_lineage
from eventsieve.settings import ALLOWED_EVENT_TYPES, WINDOW_MS

WINDOW_KEY = ["window_start", "event_type", "country_code"]


def user_key() -> Column:
    """Identity of a user for distinct counts: null unless the user is a truthy scalar.

    The compact JSON text keeps a string and a number apart (``"12"`` vs ``12``);
    case and white space matter; arrays and objects are events, not users.
    """
    p = F.col("p")
    return F.when(p.user_truthy & ~p.user_kind.isin("list", "dict"), p.user_json)


def windowed_events(routed: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Accepted events with their window start (epoch ms), key columns and user identity."""
    return accepted(routed).select(
        "partition",
        "offset",
        "log_time",
        F.col("p.event_id").alias("event_id"),
        window_start_ms(F.col("p.timestamp_ms"), size_ms).alias("ws_ms"),
        F.col("p.event_type").alias("event_type"),
        F.col("p.country_code").alias("country_code"),
        user_key().alias("user"),
    )


def _window_columns(size_ms: int) -> list[Column]:
    start = utc_wall_time(F.col("ws_ms"))
    return [
        start.alias("window_start"),
        utc_wall_time(F.col("ws_ms") + size_ms).alias("window_end"),
        "event_type",
        "country_code",
    ]


def aggregate_windows(events: DataFrame, size_ms: int = WINDOW_MS, with_processed_at: bool = True) -> DataFrame:
    """Count events and exact distinct users per window and (event_type, country_code).

    The distinct count is planned by Spark as two aggregations: first by
    (window, key, user), which also collapses a hot user map-side, then by
    (window, key); neither collects a group into one task.
    """
    agg = events.groupBy("ws_ms", "event_type", "country_code").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("user").alias("unique_users"),
    )
    cols = _window_columns(size_ms) + ["event_count", "unique_users"]
    if with_processed_at:
        cols.append(F.current_timestamp().alias("processed_at"))
    out = agg.select(*cols)
    return out.withColumn("event_date", F.to_date("window_start"))


def window_aggregate(routed: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Window rows over every accepted record, repeats and late arrivals included."""
    return aggregate_windows(windowed_events(routed, size_ms), size_ms)


def first_delivery_only(events: DataFrame) -> DataFrame:
    """Keep, per event_id, only the earliest delivery by (log_time, partition, offset).

    An aggregation, not a window: each task keeps one candidate per id before
    the shuffle, so an id delivered very many times costs no more than once.
    """
    cols = [c for c in events.columns if c != "event_id"]
    first = F.min_by(F.struct(*cols), F.struct("log_time", "partition", "offset"))
    return events.groupBy("event_id").agg(first.alias("_first")).select("event_id", "_first.*")


def dedup_window_aggregate(routed: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Window rows counting each event id once (its earliest accepted delivery)."""
    events = first_delivery_only(windowed_events(routed, size_ms))
    return aggregate_windows(events, size_ms, with_processed_at=False)


def session_summary(routed: DataFrame) -> DataFrame:
    """Span, size, event mix, and entry and exit page of every session, each event id counted once.

    One aggregation with partial results, so a session with very many events
    is combined before the shuffle.
    """
    p = F.col("p")
    events = first_delivery_only(
        accepted(routed).select(
            "log_time",
            "partition",
            "offset",
            p.event_id.alias("event_id"),
            p.session_id.alias("session_id"),
            p.event_type.alias("event_type"),
            p.page_url.alias("page_url"),
            p.timestamp_ms.alias("ts"),
            user_key().alias("user"),
        )
    )
    place = F.struct("ts", "event_id")
    sessions = events.groupBy("session_id").agg(
        F.timestamp_millis(F.min("ts")).alias("started_at"),
        F.timestamp_millis(F.max("ts")).alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user").alias("users"),
        *[F.count_if(F.col("event_type") == kind).alias(f"n_{kind}") for kind in ALLOWED_EVENT_TYPES],
        F.min_by("page_url", place).alias("entry_url"),
        F.max_by("page_url", place).alias("exit_url"),
    )
    mix = F.create_map(*[c for kind in ALLOWED_EVENT_TYPES for c in (F.lit(kind), F.col(f"n_{kind}"))])
    return sessions.select(
        "session_id",
        "started_at",
        "ended_at",
        "events",
        "users",
        F.map_filter(mix, lambda _, n: n > 0).alias("type_counts"),
        "entry_url",
        "exit_url",
    )


def approx_window_users(routed: DataFrame, size_ms: int = WINDOW_MS, rsd: float = 0.01) -> DataFrame:
    """Window rows with HyperLogLog++ distinct users instead of the exact count."""
    agg = windowed_events(routed, size_ms).groupBy("ws_ms", "event_type", "country_code").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.approx_count_distinct("user", rsd).alias("approx_users"),
    )
    return agg.select(*_window_columns(size_ms), "event_count", "approx_users")


def _event_dates(routed: DataFrame) -> DataFrame:
    return accepted(routed).select(
        F.to_date(utc_wall_time(F.col("p.timestamp_ms"))).alias("event_date"), user_key().alias("user")
    )


def daily_unique_users(routed: DataFrame) -> DataFrame:
    """Events and exact distinct users per UTC day of event time."""
    return _event_dates(routed).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user").alias("unique_users")
    )


def approx_daily_users(routed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Events and HyperLogLog++ distinct users per UTC day of event time."""
    return _event_dates(routed).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"), F.approx_count_distinct("user", rsd).alias("approx_users")
    )


def top_users(routed: DataFrame, k: int = 10) -> DataFrame:
    """The k users with most accepted events (string users, compared exactly), with their share."""
    # One aggregation feeds both the ranking and the total (other users
    # grouped under null). It is materialized first, so the log is parsed once.
    per_user = cut_lineage(
        accepted(routed)
        .groupBy(F.when(F.col("p.user_kind") == "str", F.col("p.user_text")).alias("user_id"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    total = per_user.agg(F.sum("events").alias("_total"))
    ranked = per_user.where(F.col("user_id").isNotNull()).orderBy(F.desc("events"), F.asc("user_id")).limit(k)
    return (
        ranked.crossJoin(total)
        .select(
            F.row_number().over(Window.orderBy(F.desc("events"), F.asc("user_id"))).cast("int").alias("rank"),
            "user_id",
            "events",
            (F.col("events") / F.col("_total")).alias("share"),
        )
    )


def duration_quantiles(routed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Count and approximate median, p90 and p99 of integer durations per event type.

    A duration beyond 64 bits counts as the largest 64-bit number.
    """
    largest = F.lit((1 << 63) - 1)
    durations = accepted(routed).where(F.col("p.duration_kind") == "int").select(
        F.col("p.event_type").alias("event_type"), F.coalesce(F.expr("try_cast(p.duration_json as bigint)"), largest).alias("d")
    )
    return durations.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("d", 0.5, accuracy).alias("p50"),
        F.percentile_approx("d", 0.9, accuracy).alias("p90"),
        F.percentile_approx("d", 0.99, accuracy).alias("p99"),
    )
