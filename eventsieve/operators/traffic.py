"""Hourly traffic per event type against the same hour of earlier weeks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsieve.settings import ALLOWED_EVENT_TYPES

WEEK_S = 7 * 86_400


def hourly_baseline(
    windows: DataFrame, hours: DataFrame, weeks: int = 4, event_types: Sequence[str] = ALLOWED_EVENT_TYPES
) -> DataFrame:
    """Events per hour and type, the mean of the same hour in the ``weeks`` before, and their ratio.

    ``windows`` are window counts, one row per window and key; ``hours`` lists the
    hours to report (``hour_start``). Every hour is handed on to the later weeks
    that compare with it, so the counts are read once.
    """
    hour = F.unix_seconds(F.date_trunc("hour", F.col("window_start").cast("timestamp")))
    sums = (
        windows.where(F.col("event_type").isin(*event_types))
        .groupBy(hour.alias("hour"), "event_type")
        .agg(F.sum(F.coalesce("event_count", F.lit(0))).alias("n"))
    )
    compared = (
        sums.select("event_type", "n", "hour", F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("later"))
        .groupBy(F.timestamp_seconds(F.col("hour") + F.col("later") * WEEK_S).alias("hour_start"), "event_type")
        .agg(
            F.sum(F.when(F.col("later") == 0, F.col("n"))).alias("events"),
            F.sum(F.when(F.col("later") > 0, F.col("n"))).alias("earlier"),
        )
    )
    kinds = F.explode(F.array(*[F.lit(kind) for kind in event_types])).alias("event_type")
    expected = F.coalesce("earlier", F.lit(0)) / F.lit(float(weeks))
    events = F.coalesce("events", F.lit(0))
    return hours.select("hour_start", kinds).join(compared, ["hour_start", "event_type"], "left").select(
        "hour_start",
        "event_type",
        events.alias("events"),
        expected.alias("expected"),
        F.when(expected > 0, events / expected).alias("ratio"),
    )
