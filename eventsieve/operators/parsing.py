"""Payload parsing and the projections built directly on it.

``parse_log`` decodes and parses every log record once; the other functions
here are projections of its result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsieve.functions.columns import json_map_text, json_text
from eventsieve.functions.payload import CODE_ABSENT, decode_payload, parse_payload
from eventsieve.settings import (
    ALLOWED_DEVICE_TYPES,
    ALLOWED_EVENT_TYPES,
    DECLARED_FIELDS,
    REQUIRED_FIELDS,
)

LOG_KEY = ["partition", "offset"]


#: Inputs up to this size are dealt over all cores before the parse; larger ones are never shuffled for it.
SPREAD_BYTES = 256 << 20


def spread_for_parse(log: DataFrame) -> DataFrame:
    """Deal a small log that arrives in fewer splits than cores over all of them: the parse is the costly step."""
    if log.isStreaming or log._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() > SPREAD_BYTES:
        return log
    cores = log.sparkSession.sparkContext.defaultParallelism
    return log if log.rdd.getNumPartitions() >= cores else log.repartition(cores)


def parse_log(log: DataFrame) -> DataFrame:
    """Log rows with ``text`` (decoded payload), ``now_ms`` (arrival clock) and ``p`` (parse).

    ``now_ms`` is the record's log time in epoch milliseconds, truncated; it
    is the clock the freshness gate and the event-time fallback use.
    """
    return (
        spread_for_parse(log)
        .withColumn("text", decode_payload(F.col("value")))
        .withColumn("now_ms", F.unix_millis("log_time"))
        .withColumn("p", parse_payload(F.col("text")))
    )


def parsed_events(parsed: DataFrame) -> DataFrame:
    """One typed row per record: the coerced event, or the first parse error."""
    p = F.col("p")
    return parsed.select(
        "partition",
        "offset",
        p.error.alias("error"),
        p.event_id.alias("event_id"),
        p.user_json.alias("user_json"),
        p.session_id.alias("session_id"),
        p.event_type.alias("event_type"),
        p.page_url.alias("page_url"),
        p.country_code.alias("country_code"),
        p.device_type.alias("device_type"),
        p.timestamp_ms.alias("timestamp_ms"),
        p.duration_json.alias("duration_json"),
        p.extra.alias("extra"),
    )


def event_time(parsed: DataFrame) -> DataFrame:
    """Event time of every record: the coercible payload timestamp, else the arrival clock.

    Only the timestamp has to coerce; a record failing on other fields still
    carries its payload time. No range check is applied.
    """
    payload_ts = F.col("p.payload_ts")
    return parsed.select(
        "partition",
        "offset",
        F.coalesce(payload_ts, F.col("now_ms")).alias("event_time_ms"),
        payload_ts.isNotNull().alias("from_payload"),
    )


def type_code(field: str) -> Column:
    """The one-character JSON type code of a declared field (see ``payload.PARSED_TYPE``)."""
    return F.substring(F.col("p.codes"), DECLARED_FIELDS.index(field) + 1, 1)


def is_object() -> Column:
    return F.col("p.codes").isNotNull()


def group_key(parsed: DataFrame) -> DataFrame:
    """Window grouping key of every record, with placeholders for missing parts."""
    has_type = F.coalesce(type_code("event_type") != CODE_ABSENT, F.lit(False))
    return parsed.select(
        "partition",
        "offset",
        F.when(has_type, F.col("p.raw_event_type")).otherwise(F.lit("unknown")).alias("key_event_type"),
        F.when(has_type & (type_code("country_code") != CODE_ABSENT), F.col("p.raw_country"))
        .otherwise(F.lit("??"))
        .alias("key_country"),
    )


def serialized_event(prefix: str = "p", **overrides) -> Column:
    """Compact JSON of an event in declared field order.

    Text fields are written as escaped JSON strings; ``user_id`` and
    ``duration_ms`` keep their original JSON text; ``extra`` is the parsed map.
    ``overrides`` replace a field's JSON fragment (used by defect injection).
    """
    frag = {
        "event_id": json_text(F.col(f"{prefix}.event_id")),
        "user_id": F.coalesce(F.col(f"{prefix}.user_json"), F.lit("null")),
        "session_id": json_text(F.col(f"{prefix}.session_id")),
        "event_type": json_text(F.col(f"{prefix}.event_type")),
        "page_url": json_text(F.col(f"{prefix}.page_url")),
        "country_code": json_text(F.col(f"{prefix}.country_code")),
        "device_type": json_text(F.col(f"{prefix}.device_type")),
        "timestamp_ms": F.col(f"{prefix}.timestamp_ms").cast("string"),
        "duration_ms": F.coalesce(F.col(f"{prefix}.duration_json"), F.lit("null")),
        "extra": json_map_text(F.col(f"{prefix}.extra")),
    }
    frag.update(overrides)
    parts = []
    for i, name in enumerate(DECLARED_FIELDS):
        parts.append(F.lit(("{" if i == 0 else ",") + f'"{name}":'))
        parts.append(frag[name])
    parts.append(F.lit("}"))
    return F.concat(*parts)


def contract_violations(parsed: DataFrame) -> DataFrame:
    """Every violation of the declared event contract, one row per record and kind.

    Audits object payloads only; routing is unaffected.
    """

    def present(name):
        return type_code(name) != CODE_ABSENT

    def integer(name):
        return type_code(name).isin("i", "I")

    checks = [F.when(~present(name), F.lit(f"required:{name}")) for name in REQUIRED_FIELDS]
    for name in ("event_id", "session_id", "event_type", "page_url", "country_code", "device_type"):
        checks.append(F.when(present(name) & (type_code(name) != "s"), F.lit(f"type:{name}")))
    checks += [
        F.when(present("user_id") & ~type_code("user_id").isin("s", "z"), F.lit("type:user_id")),
        F.when(present("timestamp_ms") & ~integer("timestamp_ms"), F.lit("type:timestamp_ms")),
        F.when(present("duration_ms") & ~integer("duration_ms") & (type_code("duration_ms") != "z"), F.lit("type:duration_ms")),
        F.when(present("extra") & (type_code("extra") != "o"), F.lit("type:extra")),
        F.when(
            (type_code("event_type") == "s") & ~F.col("p.raw_event_type").isin(*ALLOWED_EVENT_TYPES),
            F.lit("enum:event_type"),
        ),
        F.when(
            (type_code("device_type") == "s") & ~F.col("p.raw_device").isin(*ALLOWED_DEVICE_TYPES),
            F.lit("enum:device_type"),
        ),
        F.when((type_code("country_code") == "s") & (F.length(F.col("p.raw_country")) != 2), F.lit("length:country_code")),
        F.when(type_code("timestamp_ms") == "I", F.lit("minimum:timestamp_ms")),
        F.when(type_code("duration_ms") == "I", F.lit("minimum:duration_ms")),
    ]
    return parsed.where(is_object()).select(
        "partition", "offset", "log_time", F.explode(F.array_compact(F.array(*checks))).alias("violation")
    )


def unknown_fields(parsed: DataFrame) -> DataFrame:
    """Top-level payload keys outside the declared schema, with counts and first/last sighting."""
    return (
        parsed.where(is_object() & F.col("p.unknown_keys").isNotNull())
        .select(F.explode(F.col("p.unknown_keys")).alias("field"), "log_time")
        .groupBy("field")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("log_time").alias("first_seen"),
            F.max("log_time").alias("last_seen"),
        )
    )
