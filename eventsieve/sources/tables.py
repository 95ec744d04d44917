"""Readers for the pipeline's input tables.

Each table is one Parquet dataset under a base folder. Readers only declare
the scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAGE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("log_time", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def page_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The input topic as a consumer receives it: one row per log record."""
    return read_table(spark, base_dir, "page_log")


def consumer_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "consumer_commits")


def window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "window_counts")


def table_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "table_snapshots")


def run_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "run_progress")


def metric_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "metric_samples")
