"""The five ordered quality gates, as column expressions over a parsed record.

Each gate gives a reason column: ``'ok'`` on a pass, ``'<gate>:<detail>'`` on
a failure. ``gate_chain`` keeps the first failure. Gates read the parse struct
``p`` and the arrival clock ``now_ms`` produced by ``parse_log``; callers can
pass extra gates (name, reason column) to the chain after the built-in ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsieve.settings import (
    ALLOWED_DEVICE_TYPES,
    ALLOWED_EVENT_TYPES,
    GATE_NAMES,
    MAX_FUTURE_MS,
    MAX_LAG_MS,
)

OK = "ok"


def _ok() -> Column:
    return F.lit(OK)


def null_fields_reason() -> Column:
    """Gate 1: user missing or falsy, empty event type, or no timestamp."""
    p = F.col("p")
    return (
        F.when(~F.coalesce(p.user_truthy, F.lit(False)), F.lit("check_null_fields:user_id is null/empty"))
        .when(p.event_type == "", F.lit("check_null_fields:event_type is null/empty"))
        .when(p.timestamp_ms.isNull(), F.lit("check_null_fields:timestamp_ms is null"))
        .otherwise(_ok())
    )


def schema_reason() -> Column:
    """Gate 2: a duration that is not a JSON integer (booleans count), or is negative."""
    kind = F.col("p.duration_kind")
    text = F.col("p.duration_json")
    return (
        F.when(kind.isNull() | (kind == "NoneType"), _ok())
        .when(~kind.isin("int", "bool"), F.concat(F.lit("check_schema:duration_ms must be int, got "), kind))
        .when(
            (kind == "int") & text.startswith("-"),
            F.concat(F.lit("check_schema:duration_ms must be >= 0, got "), text),
        )
        .otherwise(_ok())
    )


def event_type_reason(allowed: Sequence[str] = ALLOWED_EVENT_TYPES) -> Column:
    """Gate 3: event type outside the allowed set, compared exactly."""
    value = F.col("p.event_type")
    return F.when(value.isin(*allowed), _ok()).otherwise(
        F.concat(F.lit("check_event_type:'"), value, F.lit("' not in allowed set"))
    )


def device_type_reason(allowed: Sequence[str] = ALLOWED_DEVICE_TYPES) -> Column:
    """Gate 4: device type outside the allowed set, compared exactly."""
    value = F.col("p.device_type")
    return F.when(value.isin(*allowed), _ok()).otherwise(
        F.concat(F.lit("check_device_type:'"), value, F.lit("' not in allowed set"))
    )


def freshness_reason(max_lag_ms: int = MAX_LAG_MS, max_future_ms: int = MAX_FUTURE_MS) -> Column:
    """Gate 5: more than ``max_lag_ms`` old or ``max_future_ms`` ahead of arrival.

    The lag is computed in 21-digit decimals so that timestamps anywhere in
    the 64-bit range neither overflow nor wrap.
    """
    lag = F.col("now_ms").cast("decimal(20,0)") - F.col("p.timestamp_ms").cast("decimal(20,0)")
    return (
        F.when(lag > max_lag_ms, F.concat(F.lit("check_freshness:lag_ms="), lag.cast("string"), F.lit(f" > {max_lag_ms}")))
        .when(
            lag < -max_future_ms,
            F.concat(F.lit("check_freshness:timestamp in future by "), (-lag).cast("string"), F.lit("ms")),
        )
        .otherwise(_ok())
    )


def builtin_gates() -> list[tuple[str, Column]]:
    reasons = [
        null_fields_reason(),
        schema_reason(),
        event_type_reason(),
        device_type_reason(),
        freshness_reason(),
    ]
    return list(zip(GATE_NAMES, reasons))


def gate_chain(extra_gates: Sequence[tuple[str, Column]] = ()) -> Column:
    """Verdict struct ``(passed, gate, reason)``: the first failing gate, else a pass.

    ``CASE`` evaluation stops at the first failing gate, like the chain.
    """
    gates = builtin_gates() + list(extra_gates)
    verdict = F.struct(F.lit(True).alias("passed"), F.lit("all").alias("gate"), _ok().alias("reason"))
    for name, reason in reversed(gates):
        verdict = F.when(
            reason != "ok",
            F.struct(F.lit(False).alias("passed"), F.lit(name).alias("gate"), reason.alias("reason")),
        ).otherwise(verdict)
    return verdict


def route_verdict(extra_gates: Sequence[tuple[str, Column]] = ()) -> Column:
    """Verdict of a whole record: a parse error first, then the gate chain."""
    error = F.col("p.error")
    return F.when(
        error.isNotNull(),
        F.struct(F.lit(False).alias("passed"), F.lit("deserialize").alias("gate"), error.alias("reason")),
    ).otherwise(gate_chain(extra_gates))


def single_gate(parsed: DataFrame, reason: Column) -> DataFrame:
    """One gate judged alone over every record that parses."""
    return parsed.where(F.col("p.error").isNull()).select(
        "partition", "offset", (reason == "ok").alias("passed"), reason.alias("reason")
    )
