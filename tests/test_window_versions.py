"""Corrected window counts equal the batch counts, and each version those of the log so far."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from eventsieve.operators.routing import route
from eventsieve.plans import log_jobs
from eventsieve.sources.tables import page_log
from eventsieve.sources.window_versions import WindowVersions

COLUMNS = ["window_start", "window_end", "event_type", "country_code", "event_count", "unique_users"]


def rows(table) -> list[tuple]:
    return sorted(tuple(r) for r in table.select(*COLUMNS).collect())


def test_versions_follow_the_deliveries(spark, sf001):
    found = log_jobs.window_late_corrections(spark, sf001).collect()
    log = page_log(spark, sf001)
    for (day,) in log.select(F.to_date("log_time")).distinct().collect():
        so_far = log_jobs.windows.window_aggregate(route(log.where(F.to_date("log_time") <= F.lit(day))))
        latest = {}
        for r in sorted((r for r in found if r.delivered_on <= day), key=lambda r: r.version):
            latest[r.window_start, r.event_type, r.country_code] = tuple(r[c] for c in COLUMNS)
        assert sorted(latest.values()) == rows(so_far)
    numbers = {}
    for r in sorted(found, key=lambda r: r.delivered_on):
        numbers.setdefault((r.window_start, r.event_type, r.country_code), []).append(r.version)
    assert all(n == list(range(1, len(n) + 1)) for n in numbers.values()) and max(map(len, numbers.values())) > 1


def test_a_delivery_applied_twice_changes_nothing(spark):
    path = tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir"))
    stored = WindowVersions(spark, path)
    schema = "ws_ms long, event_type string, country_code string, user string"
    # Made up for the test: a null country is a key, a null user an event without a user.
    first = spark.createDataFrame([(0, "play", None, "a"), (0, "play", None, "a"), (0, "play", "DE", None)], schema)
    second = spark.createDataFrame([(0, "play", None, "a"), (0, "play", None, "b"), (300_000, "play", "DE", "a")], schema)
    for events, day in ((first, "2026-01-01"), (second, "2026-01-02"), (second, "2026-01-02"), (first, "2026-01-01"), (first.limit(0), "2026-01-03")):
        stored.apply(events, day)
    found = {(r.window_start.minute, r.country_code, r.version): (r.event_count, r.unique_users) for r in stored.versions().collect()}
    assert found == {(0, None, 1): (2, 1), (0, "DE", 1): (1, 0), (0, None, 2): (4, 2), (5, "DE", 1): (1, 1)}
    assert {(r.country_code, r.version) for r in stored.current().collect()} == {(None, 2), ("DE", 1)}
    assert stored.current().count() == 3
