"""Stored window counts that late events correct, with every version kept.

Events arrive in deliveries. The store keeps, per delivery, how many events each user
had in each window and key. A delivery corrects only the windows it has events for:
their distinct users are counted anew from these small counts, never from the events.
Both folders hold one partition per delivery, which is replaced when the delivery is
applied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve.functions.columns import utc_wall_time
from eventsieve.settings import WINDOW_MS
from eventsieve.sources.sinks import overwrite_partitions

KEY = ["ws_ms", "event_type", "country_code"]
_USERS_SCHEMA = "ws_ms bigint, event_type string, country_code string, user string, events bigint, window_date date, delivered_on date"
_VERSIONS_SCHEMA = "ws_ms bigint, event_type string, country_code string, version int, event_count bigint, unique_users bigint, delivered_on date"


class WindowVersions:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.users_path = f"{path}/users"
        self.versions_path = f"{path}/versions"

    def apply(self, events: DataFrame, delivered_on: str) -> None:
        """Correct the stored counts by one delivery of windowed events (``ws_ms``, keys, ``user``).

        Deliveries are applied in the order of their dates; null keys are keys, a null
        user is an event without a user. A delivery without events changes nothing.
        """
        per_user = events.groupBy(*KEY, "user").agg(F.count(F.lit(1)).alias("events"))
        day = F.to_date(utc_wall_time(F.col("ws_ms")))
        dated = per_user.select("*", day.alias("window_date"), F.lit(delivered_on).cast("date").alias("delivered_on"))
        # Clustered by day, so that a delivery writes few files for the days it reaches back to.
        overwrite_partitions(dated.hint("rebalance", "window_date"), self.users_path, "delivered_on", "window_date")

        stored = self.spark.read.schema(_USERS_SCHEMA).parquet(self.users_path).where(F.col("delivered_on") <= F.lit(delivered_on).cast("date"))
        new = stored.where(F.col("delivered_on") == F.lit(delivered_on).cast("date"))
        # The days of the corrected windows prune the folders that the join reads.
        touched = new.select("window_date", *KEY).distinct().withColumnsRenamed({k: f"_{k}" for k in ["window_date", *KEY]})
        same = F.col("window_date") == F.col("_window_date")
        for k in KEY:
            same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
        affected = stored.join(touched, same, "left_semi")
        # Two steps, so that one user or window with very many events is combined before each shuffle.
        by_delivery = F.collect_set("delivered_on")
        users = affected.groupBy(*KEY, "user").agg(F.sum("events").alias("events"), by_delivery.alias("seen"))
        counts = users.groupBy(*KEY).agg(
            F.size(F.array_distinct(F.flatten(F.collect_set("seen")))).alias("version"),
            F.sum("events").alias("event_count"),
            F.count("user").alias("unique_users"),
        )
        versions = counts.withColumn("delivered_on", F.lit(delivered_on).cast("date"))
        overwrite_partitions(versions, self.versions_path, "delivered_on")

    def versions(self) -> DataFrame:
        """Every version of every window and key, numbered from 1, with the delivery that brought it."""
        stored = self.spark.read.schema(_VERSIONS_SCHEMA).parquet(self.versions_path)
        return stored.select(
            utc_wall_time(F.col("ws_ms")).alias("window_start"),
            utc_wall_time(F.col("ws_ms") + WINDOW_MS).alias("window_end"),
            "event_type",
            "country_code",
            "version",
            "delivered_on",
            "event_count",
            "unique_users",
        )

    def current(self) -> DataFrame:
        """The latest version of each window and key."""
        latest = F.max_by(F.struct("window_end", "version", "delivered_on", "event_count", "unique_users"), "version")
        rows = self.versions().groupBy("window_start", "event_type", "country_code").agg(latest.alias("row"))
        return rows.select("window_start", "event_type", "country_code", "row.*")
