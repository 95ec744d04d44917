"""Recovery of events that were rejected because their user is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventsieve.functions.payload import parse_payload, with_user
from eventsieve.operators.gates import route_verdict
from eventsieve.operators.parsing import type_code
from eventsieve.operators.windows import user_key
from eventsieve.session import cut_lineage

MISSING_USER = "check_null_fields:user_id is null/empty"


def users_recovered(routed: DataFrame) -> DataFrame:
    """Records rejected for a missing user, with the user of their session filled in and routed again.

    ``candidates`` counts the distinct users of the session's accepted events. Only a
    single candidate is filled in (``user_json``); otherwise the payload stays as it
    is, and so does its verdict. Events without a session neither give nor find users.
    """
    session_id = F.when((type_code("session_id") != "z") & (F.col("p.session_id") != ""), F.col("p.session_id"))
    rejected = F.col("v.reason") == MISSING_USER
    # One narrow copy feeds both sides of the join, so the log is parsed once.
    records = cut_lineage(
        routed.where(F.col("v.passed") | rejected).select(
            "partition",
            "offset",
            "log_time",
            "now_ms",
            session_id.alias("session"),
            F.when(F.col("v.passed"), user_key()).alias("user"),
            rejected.alias("rejected"),
            F.when(rejected, F.col("text")).alias("text"),
        )
    )
    users = (
        records.where("user is not null and session is not null")
        .groupBy("session")
        .agg(F.count_distinct("user").alias("found"), F.min("user").alias("one"))
    )
    return (
        records.where("rejected")
        .join(users, "session", "left")
        .select(
            "partition",
            "offset",
            "log_time",
            "now_ms",
            F.coalesce("found", F.lit(0)).alias("candidates"),
            F.when(F.col("found") == 1, F.col("one")).alias("user_json"),
            "text",
        )
        .withColumn("text", with_user("text", "user_json"))
        .withColumn("p", parse_payload(F.col("text")))
        .withColumn("v", route_verdict())
    )
