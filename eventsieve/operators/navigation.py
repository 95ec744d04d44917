"""How visitors move from page to page within their sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventsieve.operators.routing import accepted
from eventsieve.operators.windows import first_delivery_only
from eventsieve.session import cut_lineage

#: Views of a session are put in order in stretches of this length, so that no session has to fit into one task.
STRETCH_MS = 300_000


def page_views(routed: DataFrame) -> DataFrame:
    """Accepted page views, each event id once, with the page's address up to its query or fragment."""
    p = F.col("p")
    events = first_delivery_only(
        accepted(routed).select(
            "log_time",
            "partition",
            "offset",
            p.event_id.alias("event_id"),
            p.session_id.alias("session_id"),
            p.event_type.alias("event_type"),
            F.regexp_extract(p.page_url, "^[^?#]*", 0).alias("page"),
            p.timestamp_ms.alias("ts"),
        )
    )
    return events.where(F.col("event_type") == "page_view").select("session_id", "ts", "event_id", "page")


def page_steps(views: DataFrame) -> DataFrame:
    """Every step of a session from one page view to the next.

    The step into a session has no ``from_page``, the one out of it no ``to_page``.
    Steps within a stretch of time come from a window over that stretch, those
    between stretches from the first and last page of each.
    """
    views = cut_lineage(views.withColumn("stretch", F.floor(F.col("ts") / STRETCH_MS)))
    in_stretch = Window.partitionBy("session_id", "stretch").orderBy("ts", "event_id")
    within = views.select("session_id", F.lag("page").over(in_stretch).alias("from_page"), F.col("page").alias("to_page"))

    place = F.struct("ts", "event_id")
    stretches = views.groupBy("session_id", "stretch").agg(
        F.min_by("page", place).alias("first_page"), F.max_by("page", place).alias("last_page")
    )
    in_session = Window.partitionBy("session_id").orderBy("stretch")
    into = F.struct(F.lag("last_page").over(in_session).alias("from_page"), F.col("first_page").alias("to_page"))
    out = F.struct(F.col("last_page").alias("from_page"), F.lit(None).cast("string").alias("to_page"))
    is_last = F.lead("stretch").over(in_session).isNull()
    between = stretches.select("session_id", F.when(is_last, F.array(into, out)).otherwise(F.array(into)).alias("steps"))
    return within.where(F.col("from_page").isNotNull()).union(between.select("session_id", F.inline("steps")))


def page_transitions(routed: DataFrame) -> DataFrame:
    """Steps and sessions per pair of pages, and the pair's share of all steps from its first page."""
    steps = page_steps(page_views(routed))
    pairs = steps.groupBy("from_page", "to_page").agg(
        F.count(F.lit(1)).alias("steps"), F.count_distinct("session_id").alias("sessions")
    )
    totals = steps.groupBy(F.col("from_page").alias("page")).agg(F.count(F.lit(1)).alias("total"))
    return pairs.join(totals, F.col("from_page").eqNullSafe(F.col("page"))).select(
        "from_page", "to_page", "steps", "sessions", (F.col("steps") / F.col("total")).alias("share")
    )
