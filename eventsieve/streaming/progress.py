"""The running streams' own figures, landed as a table that outlives them.

A routing stream counts its records while it writes them (``observe`` adds no second
pass). ``ProgressLog`` listens to the session's streams and stores one row per batch in
the columns of the run-progress table, so run metrics and the health report rest on
what the streams really did.
"""

from __future__ import annotations

import threading
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

#: Name of the counts that a stream takes for its progress rows.
COUNTS = "routed"

PROGRESS_SCHEMA = (
    "run_id string, query_id string, batch_id bigint, status string, reported_at timestamp, records_in bigint, "
    "records_out bigint, rejected bigint, watermark_ms bigint, duration_ms bigint, state_bytes bigint, "
    "last_log_time timestamp"
)


def counted(routed: DataFrame) -> DataFrame:
    """Routed records, counted per batch as they pass by: all, accepted and rejected ones, and the latest arrival."""
    return routed.observe(
        COUNTS,
        F.count(F.lit(1)).alias("records_in"),
        F.count_if("passed").alias("records_out"),
        F.count_if(~F.col("passed")).alias("rejected"),
        F.unix_micros(F.max("log_time")).alias("last_log_us"),
    )


def _utc(text: str) -> datetime:
    return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(UTC)


class ProgressLog(StreamingQueryListener):
    """Stores a row for every batch of the session's counted streams under ``path``.

    Use it as a context: it listens from the start of the block to its end. A batch that
    breaks off is stored as failed; run again, it replaces that row when read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.last: dict[str, tuple[str, int]] = {}  # run: its query and latest batch
        self.ended: set[str] = set()
        self.news = threading.Condition()

    def __enter__(self) -> ProgressLog:
        self.spark.streams.addListener(self)
        return self

    def __exit__(self, *_: object) -> None:
        self.spark.streams.removeListener(self)

    def _store(self, *row: object) -> None:
        self.spark.createDataFrame([row], PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def onQueryStarted(self, event) -> None:
        self.last[str(event.runId)] = (str(event.id), -1)

    def onQueryIdle(self, event) -> None:
        """A stream without new records has no batch to report."""

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        run, query = str(progress.runId), str(progress.id)
        counts = progress.observedMetrics.get(COUNTS)
        if counts is None or not counts["records_in"]:
            return
        self.last[run] = (query, progress.batchId)
        watermark = progress.eventTime.get("watermark")
        arrived = counts["last_log_us"]
        self._store(
            run,
            query,
            progress.batchId,
            "COMPLETED",
            _utc(progress.timestamp) + timedelta(milliseconds=progress.batchDuration),
            counts["records_in"],
            counts["records_out"],
            counts["rejected"],
            None if watermark is None else int(_utc(watermark).timestamp() * 1000),
            progress.batchDuration,
            sum(s.memoryUsedBytes for s in progress.stateOperators) if progress.stateOperators else None,
            None if arrived is None else datetime.fromtimestamp(0, UTC) + timedelta(microseconds=arrived),
        )

    def onQueryTerminated(self, event) -> None:
        run = str(event.runId)
        query, batch = self.last.pop(run, (str(event.id), -1))
        if event.exception is not None:
            self._store(run, query, batch + 1, "FAILED", datetime.now(UTC), 0, 0, 0, None, 0, None, None)
        with self.news:
            self.ended.add(run)
            self.news.notify_all()

    def wait_for(self, query: StreamingQuery, seconds: float = 60) -> None:
        """Wait until everything about a query that has ended is stored."""
        run = str(query.runId)
        with self.news:
            if not self.news.wait_for(lambda: run in self.ended, seconds):
                raise TimeoutError(f"no end reported for the stream run {run}")


def read_progress(spark: SparkSession, path: str) -> DataFrame:
    """One row per query and batch: the latest report of each."""
    reports = spark.read.schema(PROGRESS_SCHEMA).parquet(path)
    latest = F.max_by(F.struct(*[c for c in reports.columns if c not in ("query_id", "batch_id")]), "reported_at")
    return reports.groupBy("query_id", "batch_id").agg(latest.alias("row")).select("query_id", "batch_id", "row.*").select(*reports.columns)
