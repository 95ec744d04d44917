"""Repeatable defect injection into clean events, to exercise the quality gates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsieve.functions.columns import json_text
from eventsieve.operators.parsing import serialized_event
from eventsieve.operators.routing import accepted
from eventsieve.settings import DEFECT_RATES

_TWO_POW_64 = 18446744073709551616.0


def draw(seed: int, name: str, event_id: Column) -> Column:
    """A uniform draw in [0, 1) from the first 8 bytes of md5('seed:name:event_id').

    Equal event ids always get equal draws, so replays corrupt the same events.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:{name}:"), event_id))
    return F.conv(F.substring(digest, 1, 16), 16, 10).cast("double") / F.lit(_TWO_POW_64)


def inject_defects(
    routed: DataFrame, seed: int = 0, rates: Sequence[tuple[str, float]] = DEFECT_RATES
) -> DataFrame:
    """Accepted events with defects applied independently at ``rates``.

    Defects: null_user_id (user set to null), schema_drift (duration set to
    text), late_event (timestamp moved 2-26 h back), bad_event_type (type set
    to an unknown value). Returns the corrupted payload and the applied names.
    """
    rate = dict(rates)
    event_id = F.col("p.event_id")
    hit = {name: draw(seed, name, event_id) < F.lit(rate[name]) for name in rate}
    late_ms = F.floor((F.lit(2.0) + F.lit(24.0) * draw(seed, "late_lag", event_id)) * F.lit(3600000.0))
    overrides = {
        "user_id": F.when(hit["null_user_id"], F.lit("null")).otherwise(F.coalesce(F.col("p.user_json"), F.lit("null"))),
        "duration_ms": F.when(hit["schema_drift"], F.lit('"not-a-number"')).otherwise(
            F.coalesce(F.col("p.duration_json"), F.lit("null"))
        ),
        "timestamp_ms": F.when(hit["late_event"], F.col("p.timestamp_ms") - late_ms)
        .otherwise(F.col("p.timestamp_ms"))
        .cast("string"),
        "event_type": F.when(hit["bad_event_type"], F.lit('"unknown_type"')).otherwise(
            json_text(F.col("p.event_type"))
        ),
    }
    defects = F.array_compact(F.array(*[F.when(hit[name], F.lit(name)) for name, _ in rates]))
    return accepted(routed).select(
        "partition", "offset", serialized_event(**overrides).alias("payload"), defects.alias("defects")
    )
