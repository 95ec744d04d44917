"""Routing of every record to a clean event or a dead letter, and the records each side gets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsieve.functions.columns import iso_utc, json_text
from eventsieve.functions.payload import parse_payload, repair_payload
from eventsieve.operators.gates import route_verdict
from eventsieve.operators.parsing import parse_log, serialized_event
from eventsieve.operators.sequence import number_in_group
from eventsieve.session import cut_lineage
from eventsieve.settings import DLQ_TOPIC


def route(log: DataFrame) -> DataFrame:
    """Log rows with the parse ``p`` and verdict ``v`` (``passed, gate, reason``)."""
    return parse_log(log).withColumn("v", route_verdict())


def verdicts(routed: DataFrame) -> DataFrame:
    """One row per record: where it went and why."""
    return routed.select(
        "partition",
        "offset",
        F.col("p.event_id").alias("event_id"),
        F.col("v.passed").alias("passed"),
        F.col("v.gate").alias("gate"),
        F.col("v.reason").alias("reason"),
    )


def accepted(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("v.passed"))


def rejected(routed: DataFrame) -> DataFrame:
    return routed.where(~F.col("v.passed"))


def dead_letter(event: Column, reason: Column, failed_at: Column) -> Column:
    """The dead-letter JSON object ``{event, reason, failed_at}``, keys in that order."""
    return F.concat(
        F.lit('{"event":'),
        json_text(event),
        F.lit(',"reason":'),
        json_text(reason),
        F.lit(',"failed_at":'),
        json_text(failed_at),
        F.lit("}"),
    )


def dlq_records(routed: DataFrame, failed_at: Column | None = None) -> DataFrame:
    """Dead letters of rejected records: untouched payload text, reason, failure time."""
    failed_at = failed_at if failed_at is not None else iso_utc(F.current_timestamp())
    return (
        rejected(routed)
        .select("partition", "offset", F.col("text").alias("event"), F.col("v.reason").alias("reason"), failed_at.alias("failed_at"))
        .withColumn("value", dead_letter(F.col("event"), F.col("reason"), F.col("failed_at")))
    )


def dlq_log(routed: DataFrame) -> DataFrame:
    """Dead letters laid out as a repeatable log topic.

    Each dead letter keeps its source partition; offsets number a partition's
    dead letters from 0 in source-offset order, and ``failed_at`` is the
    source log time, so replays give the same log.
    """
    letters = rejected(routed).select(
        "partition",
        "offset",
        "log_time",
        dead_letter(F.col("text"), F.col("v.reason"), iso_utc(F.col("log_time"))).alias("value"),
    )
    numbered = number_in_group(cut_lineage(letters), "partition", "offset")
    return numbered.select(
        F.lit(DLQ_TOPIC).alias("topic"),
        "partition",
        F.col("rank0").alias("offset"),
        F.col("log_time").alias("timestamp"),
        "value",
    )


def repaired(routed: DataFrame) -> DataFrame:
    """Rejected records with faults of form mended and routed again; ``old_reason`` keeps the first verdict."""
    return (
        rejected(routed)
        .select("partition", "offset", "log_time", "now_ms", F.col("v.reason").alias("old_reason"), repair_payload("text").alias("text"))
        .withColumn("p", parse_payload(F.col("text")))
        .withColumn("v", route_verdict())
    )


def gate_metrics(routed: DataFrame) -> DataFrame:
    """One pass/fail metric per record; the reason is 'all' on a pass."""
    return routed.select(
        "partition",
        "offset",
        F.when(F.col("v.passed"), F.lit("pass")).otherwise(F.lit("fail")).alias("gate_result"),
        F.when(F.col("v.passed"), F.lit("all")).otherwise(F.col("v.reason")).alias("reason"),
        F.col("now_ms").alias("ts"),
    )


def clean_events(routed: DataFrame) -> DataFrame:
    """Accepted events as compact JSON in declared field order."""
    return accepted(routed).select("partition", "offset", serialized_event().alias("json"))


def stored_fields(routed: DataFrame) -> DataFrame:
    """Routed records with only what the raw events table, the dead letters and the ranking of users take."""
    passed = F.col("v.passed")
    names = [
        "event_id", "user_text", "user_kind", "session_id", "event_type", "page_url", "country_code", "device_type",
        "timestamp_ms", "duration_kind", "duration_json", "extra",
    ]
    event = F.struct(*[F.col(f"p.{name}") for name in names])
    return routed.select(
        "partition", "offset", "log_time", F.when(~passed, F.col("text")).alias("text"), F.when(passed, event).alias("p"), "v"
    )


def raw_event_rows(routed: DataFrame, *keep: str) -> DataFrame:
    """Accepted events as typed rows of the raw events table, with the columns ``keep`` of the log."""
    p = F.col("p")
    kind = p.duration_kind
    duration = (
        F.when(kind == "int", F.expr("try_cast(p.duration_json as int)"))
        .when(kind == "bool", F.when(p.duration_json == "true", F.lit(1)).otherwise(F.lit(0)))
        .cast("int")
    )
    ingested_at = F.col("log_time").cast("timestamp_ntz")
    return accepted(routed).select(
        *keep,
        p.event_id.alias("event_id"),
        p.user_text.alias("user_id"),
        p.session_id.alias("session_id"),
        p.event_type.alias("event_type"),
        p.page_url.alias("page_url"),
        p.country_code.alias("country_code"),
        p.device_type.alias("device_type"),
        p.timestamp_ms.alias("timestamp_ms"),
        duration.alias("duration_ms"),
        p.extra.alias("extra"),
        ingested_at.alias("ingested_at"),
        F.to_date(ingested_at).alias("ingested_day"),
    )
