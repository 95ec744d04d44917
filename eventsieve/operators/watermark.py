"""Event-time watermark in arrival order, and the accepted events it makes late.

The watermark of a record is the highest event time among all records that
arrived strictly before it, minus a delay. That is a prefix maximum over the
whole log in arrival order. It is computed as a parallel scan rather than one
ordered window over the whole table:

1. split the log into minutes of arrival;
2. per minute, the highest event time -> a table of one row per minute;
3. the running maximum inside each minute, plus the maximum of all earlier
   minutes from that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsieve.functions.columns import utc_wall_time, window_start_ms
from eventsieve.operators.sequence import prefix_max_before
from eventsieve.session import cut_lineage
from eventsieve.operators.windows import user_key
from eventsieve.settings import WATERMARK_DELAY_MS, WINDOW_MS

ARRIVAL_ORDER = ["log_time", "partition", "offset"]


def _arrival_times(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("event_time_ms", F.coalesce(F.col("p.payload_ts"), F.col("now_ms")))


def watermarks(parsed: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """``watermark_ms`` of every record (null for the first), from all records' event times."""
    times = cut_lineage(_arrival_times(parsed).select("partition", "offset", "log_time", "event_time_ms"))
    scanned = prefix_max_before(times, "event_time_ms", ARRIVAL_ORDER)
    return scanned.select("partition", "offset", "log_time", (F.col("max_before") - delay_ms).alias("watermark_ms"))


def late_events(routed: DataFrame, size_ms: int = WINDOW_MS, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Accepted records with their window end and arrival watermark; late when the window had closed.

    Every record feeds the watermark; only accepted ones are reported. The
    event's key and user identity ride along for per-window summaries.
    """
    times = _arrival_times(routed).select(
        "partition",
        "offset",
        "log_time",
        "event_time_ms",
        F.col("v.passed").alias("_passed"),
        F.col("p.event_id").alias("event_id"),
        (window_start_ms(F.col("p.timestamp_ms"), size_ms) + size_ms).alias("we_ms"),
        F.col("p.event_type").alias("event_type"),
        F.col("p.country_code").alias("country_code"),
        user_key().alias("user"),
    )
    # The parse feeds several branches of the scan; materialize its narrow
    # projection once so it runs once.
    scanned = prefix_max_before(cut_lineage(times), "event_time_ms", ARRIVAL_ORDER).where(F.col("_passed"))
    mark = F.col("max_before") - delay_ms
    return scanned.select(
        "partition",
        "offset",
        "event_id",
        utc_wall_time(F.col("we_ms")).alias("window_end"),
        mark.alias("watermark_ms"),
        F.coalesce(F.col("we_ms") <= mark, F.lit(False)).alias("is_late"),
        "log_time",
        "event_type",
        "country_code",
        "user",
    )
