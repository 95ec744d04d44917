"""The raw events table in the session catalog, with its required columns declared and a ledger of its loads.

Three tables belong together: ``name`` holds the events, ``name_refused`` the rows that
lack a required value, ``name_loads`` the offset ranges of every load. A load first notes
which new offsets it takes, then stores their events in partitions of its own, then notes
that it is finished. One that broke off is run again over the same offsets and replaces
what it had stored, so no record is lost or repeated however often a load starts anew.
One load runs at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve.session import cut_lineage
from eventsieve.sources.sinks import OPTIONAL_COLUMNS, RAW_EVENT_COLUMNS

_COLUMNS = """(
    event_id STRING{required},
    user_id STRING,
    session_id STRING{required},
    page_url STRING{required},
    country_code STRING{required},
    device_type STRING{required},
    timestamp_ms BIGINT{required},
    duration_ms {duration},
    extra MAP<STRING, STRING>,
    ingested_at TIMESTAMP_NTZ{required},
    ingested_day DATE{required},
    event_type STRING{required},
    load_id STRING
) USING parquet
"""

_EVENTS_DDL = "CREATE TABLE IF NOT EXISTS {name} " + _COLUMNS + "PARTITIONED BY (ingested_day, event_type, load_id) LOCATION '{location}'"
_REFUSED_DDL = "CREATE TABLE IF NOT EXISTS {name}_refused " + _COLUMNS + "PARTITIONED BY (load_id) LOCATION '{location}_refused'"
_LOADS_DDL = """
CREATE TABLE IF NOT EXISTS {name}_loads (
    load_id STRING,
    topic STRING,
    partition INT,
    first_offset BIGINT,
    last_offset BIGINT,
    first_time TIMESTAMP,
    last_time TIMESTAMP,
    records BIGINT,
    finished BOOLEAN,
    contents ARRAY<STRUCT<ingested_day: DATE, event_type: STRING, loaded: BIGINT, refused: BIGINT>>
) USING parquet
LOCATION '{location}_loads'
"""

PLACE = ["topic", "partition"]


def create(spark: SparkSession, name: str, location: str, duration: str = "INT") -> None:
    """Create the table ``namespace.table`` at ``location`` unless it exists, its companions and its namespace."""
    namespace = name.split(".")[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location}.db'")
    spark.sql(_EVENTS_DDL.format(name=name, location=location, duration=duration, required=" NOT NULL"))
    spark.sql(_REFUSED_DDL.format(name=name, location=location, duration="BIGINT", required=""))
    spark.sql(_LOADS_DDL.format(name=name, location=location))


def widen_duration(spark: SparkSession, name: str, location: str) -> None:
    """Declare ``duration_ms`` as a 64-bit integer.

    The catalog can't alter the type of a file table's column, so the table is
    declared anew over its files, which stay as they are. Spark reads their 32-bit
    values under the wider type.
    """
    spark.sql(f"DROP TABLE {name}")  # a table with a location of its own keeps its files
    create(spark, name, location, "BIGINT")
    spark.catalog.recoverPartitions(name)


def store(rows: DataFrame, name: str, load_id: str) -> None:
    """Store the events of one load, in place of what it stored before; a large day and type is spread over several files."""
    spark = rows.sparkSession
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    columns = spark.table(name).columns
    own = rows.withColumn("load_id", F.lit(load_id)).select(*columns).hint("rebalance", "ingested_day", "event_type")
    spark.conf.set(setting, "dynamic")  # only the partitions of this load are replaced
    try:
        own.write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(setting, before)


def backlog_rows(backlog: DataFrame, *keep: str) -> DataFrame:
    """Gated events of another producer in the columns of the raw table, and the columns ``keep``."""
    return backlog.withColumn("ingested_day", F.to_date("ingested_at")).select(*keep, *RAW_EVENT_COLUMNS)


def complete() -> Column:
    """Whether a row has a value in every required column."""
    return reduce(and_, [F.col(c).isNotNull() for c in RAW_EVENT_COLUMNS if c not in OPTIONAL_COLUMNS])


def loads(spark: SparkSession, name: str) -> DataFrame:
    """One row per load, topic and partition: its offsets, records and, once finished, its events per day and type.

    Shows what is noted when it is called.
    """
    noted = spark.table(f"{name}_loads")
    others = [c for c in noted.columns if c not in ("load_id", *PLACE)]
    last = F.max_by(F.struct(*others), "finished")
    return noted.groupBy("load_id", *PLACE).agg(last.alias("row")).select("load_id", *PLACE, "row.*")


def next_load(spark: SparkSession, name: str, source: str) -> str:
    """The id of the source's load that broke off, or else of a new one."""
    own = loads(spark, name).where(F.col("load_id").startswith(f"{source}-"))
    unfinished, known = own.agg(F.min(F.when(~F.col("finished"), F.col("load_id"))), F.count_distinct("load_id")).first()
    return unfinished or f"{source}-{known + 1:09d}"


def _note(rows: DataFrame, name: str) -> None:
    rows.select(*rows.sparkSession.table(f"{name}_loads").columns).coalesce(1).write.insertInto(f"{name}_loads")


def plan_load(log: DataFrame, name: str, load_id: str) -> DataFrame:
    """Note which offsets a load takes: those of ``log`` after all noted ones. A load noted before keeps its own."""
    spark = log.sparkSession
    own = F.col("load_id") == load_id
    if not loads(spark, name).where(own).take(1):
        taken = loads(spark, name).groupBy(*PLACE).agg(F.max("last_offset").alias("taken"))
        new = log.select(*PLACE, "offset", "log_time").join(taken, PLACE, "left").where("taken is null or offset > taken")
        ranges = new.groupBy(*PLACE).agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.min("log_time").alias("first_time"),
            F.max("log_time").alias("last_time"),
            F.count(F.lit(1)).alias("records"),
        )
        empty = F.lit(None).cast(spark.table(f"{name}_loads").schema["contents"].dataType)
        _note(ranges.select(F.lit(load_id).alias("load_id"), "*", F.lit(False).alias("finished"), empty.alias("contents")), name)
    return loads(spark, name).where(own)


def records_of(log: DataFrame, load: DataFrame) -> DataFrame:
    """The records that a noted load takes; its time span reaches the scan, so older files stay unread."""
    since, until = load.agg(F.min("first_time"), F.max("last_time")).first()
    ranges = load.select(*PLACE, "first_offset", "last_offset")
    inside = log.where(F.col("log_time").between(F.lit(since), F.lit(until))).join(ranges, PLACE)
    return inside.where(F.col("offset").between(F.col("first_offset"), F.col("last_offset"))).select(*log.columns)


def load_new(log: DataFrame, name: str, load_id: str, to_events: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add the records of ``log`` that no other load has taken, and return the load's ledger rows.

    ``to_events`` turns records into raw events, with their topic and partition. A
    finished load adds nothing when run again; one that broke off is completed.
    """
    load = plan_load(log, name, load_id)
    if load.where(~F.col("finished")).take(1):
        # The events feed two tables and the ledger; they are made once.
        events = cut_lineage(to_events(records_of(log, load)).withColumn("complete", complete()))
        store(events.where("complete"), name, load_id)
        store(events.where(~F.col("complete")), f"{name}_refused", load_id)
        counts = events.groupBy(*PLACE, "ingested_day", "event_type").agg(
            F.count_if("complete").alias("loaded"), F.count_if(~F.col("complete")).alias("refused")
        )
        contents = counts.groupBy(*PLACE).agg(F.collect_list(F.struct("ingested_day", "event_type", "loaded", "refused")).alias("contents"))
        finished = load.drop("contents", "finished").join(contents, PLACE, "left").withColumn("finished", F.lit(True))
        _note(cut_lineage(finished), name)
    return loads(log.sparkSession, name).where(F.col("load_id") == load_id)
