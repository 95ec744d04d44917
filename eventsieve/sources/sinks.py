"""Writers for the replay outputs and the raw events table.

Writes are idempotent per unit of work: each unit lands in its own partition
and is written with dynamic partition overwrite, so a retried unit replaces
its own files and leaves every other unit untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve.functions.columns import iso_utc
from eventsieve.operators.parsing import serialized_event
from eventsieve.operators.routing import dead_letter, rejected


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Write ``df`` replacing only the partitions it contains."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def replace_partition(df: DataFrame, path: str, column: str, value: object) -> None:
    """Write ``df`` as one partition of the table at ``path``, in place of all it held, also when ``df`` is empty."""
    df.drop(column).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def write_replay(routed: DataFrame, out_dir: str, replay_id: int) -> DataFrame:
    """Write one replay of the log and return its verdicts.

    The routed records are written once (parse and gates run once), then the
    clean events, dead letters and gate metrics are projected from that copy.
    Outputs live under ``out_dir`` in ``records``, ``clean``, ``dead_letters``
    and ``metrics``, each partitioned by ``replay_id``.
    """
    records = routed.select(
        F.lit(replay_id).alias("replay_id"),
        "partition",
        "offset",
        F.col("p.event_id").alias("event_id"),
        F.col("v.passed").alias("passed"),
        F.col("v.gate").alias("gate"),
        F.col("v.reason").alias("reason"),
        "now_ms",
        F.when(~F.col("v.passed"), F.col("text")).alias("text"),
        F.when(F.col("v.passed"), serialized_event()).alias("json"),
    )
    replace_partition(records, f"{out_dir}/records", "replay_id", replay_id)
    spark = routed.sparkSession
    stored = spark.read.parquet(f"{out_dir}/records").where(F.col("replay_id") == replay_id)

    clean = stored.where("passed").select("replay_id", "partition", "offset", "json")
    replace_partition(clean, f"{out_dir}/clean", "replay_id", replay_id)

    failed_at = iso_utc(F.current_timestamp())
    letters = stored.where(~F.col("passed")).select(
        "replay_id",
        "partition",
        "offset",
        dead_letter(F.col("text"), F.col("reason"), failed_at).alias("value"),
    )
    replace_partition(letters, f"{out_dir}/dead_letters", "replay_id", replay_id)

    metrics = stored.select(
        "replay_id",
        "partition",
        "offset",
        F.when(F.col("passed"), F.lit("pass")).otherwise(F.lit("fail")).alias("gate_result"),
        F.when(F.col("passed"), F.lit("all")).otherwise(F.col("reason")).alias("reason"),
        F.col("now_ms").alias("ts"),
    )
    replace_partition(metrics, f"{out_dir}/metrics", "replay_id", replay_id)

    return stored.select("partition", "offset", "event_id", "passed", "gate", "reason")


RAW_EVENT_COLUMNS = [
    "event_id",
    "user_id",
    "session_id",
    "event_type",
    "page_url",
    "country_code",
    "device_type",
    "timestamp_ms",
    "duration_ms",
    "extra",
    "ingested_at",
    "ingested_day",
]

#: Columns of the raw table that an accepted event may leave out; all others are required in its files.
OPTIONAL_COLUMNS = {"user_id", "duration_ms", "extra"}


def with_required_columns(rows: DataFrame) -> DataFrame:
    """Raw events whose required columns are declared without nulls; a row that lacks one ends the write."""
    columns = []
    for field in rows.schema:
        column = F.col(field.name)
        if field.name in RAW_EVENT_COLUMNS and field.name not in OPTIONAL_COLUMNS:
            missing = F.raise_error(F.lit(f"raw event without {field.name}")).cast(field.dataType)
            # The last branch is never reached; it tells Spark that the column has no nulls.
            column = F.coalesce(column, missing, F.lit(0 if field.name == "timestamp_ms" else "1970-01-01").cast(field.dataType))
        columns.append(column.alias(field.name))
    return rows.select(*columns)


def write_raw_events(rows: DataFrame, out_dir: str, load: str = "log", whole: bool = False) -> DataFrame:
    """Write typed accepted events to the raw table, partitioned by ingestion day and type.

    Every ``load`` has a folder of its own in the table. ``rows`` holds its whole
    ingestion days: the days and types it has are replaced, so a rerun leaves one
    copy of every event, and all other partitions and loads stay. With ``whole`` they
    are all the load has, and replace all it had. A row without a required value ends
    the write.
    """
    (
        with_required_columns(rows.select(*RAW_EVENT_COLUMNS))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if whole else "dynamic")
        .partitionBy("ingested_day", "event_type")
        .parquet(f"{out_dir}/load={load}")
    )
    return rows.sparkSession.read.schema(rows.select(*RAW_EVENT_COLUMNS).schema).parquet(out_dir).select(*RAW_EVENT_COLUMNS)


def read_raw_events(spark: SparkSession, path: str) -> DataFrame:
    """The raw events that ``write_raw_events`` keeps at ``path``, with their ``load``."""
    columns = {"timestamp_ms": "long", "duration_ms": "int", "extra": "map<string,string>", "ingested_at": "timestamp_ntz", "ingested_day": "date"}
    schema = ", ".join(f"{name} {columns.get(name, 'string')}" for name in [*RAW_EVENT_COLUMNS, "load"])
    return spark.read.schema(schema).parquet(path)


def write_daily_dead_letters(routed: DataFrame, path: str) -> None:
    """Write the dead letters of rejected records, partitioned by the day they arrived; a rerun replaces whole days."""
    letters = rejected(routed).select(
        F.to_date("log_time").alias("log_date"),
        "partition",
        "offset",
        dead_letter(F.col("text"), F.col("v.reason"), iso_utc(F.current_timestamp())).alias("value"),
    )
    overwrite_partitions(letters, path, "log_date")


def read_daily_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("partition int, offset long, value string, log_date date").parquet(path)
