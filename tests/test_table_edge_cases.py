"""Snapshot, validation, lag and compaction behaviour on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import tempfile

from eventsieve.operators import history, lag

DAY_MS = 86_400_000
NOW_MS = 1_772_409_600_000  # 2026-03-02 00:00 UTC

SNAPSHOT_SCHEMA = (
    "snapshot_id bigint, parent_id bigint, timestamp_ms bigint, operation string, "
    "summary map<string,string>, manifest_list string"
)
ROW_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, event_type string, country_code string, "
    "event_count bigint, unique_users bigint, processed_at timestamp, event_date date, commit_id bigint"
)


def snapshots(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def window_row(commit_id, minute=0, event_type="click"):
    start = dt.datetime(2026, 3, 1, 12, minute)
    return (start, start + dt.timedelta(minutes=5), event_type, "US", 3, 2,
            dt.datetime(2026, 3, 1, 13, 0, tzinfo=dt.timezone.utc), start.date(), commit_id)


def test_single_old_snapshot_is_kept_but_fails_validation(spark):
    snaps = snapshots(spark, [(1, None, NOW_MS - 30 * DAY_MS, "append", {}, "m1")])
    rows = spark.createDataFrame([window_row(1)], ROW_SCHEMA)
    assert history.snapshot_expiry(snaps, NOW_MS).count() == 0
    check = history.validate_table(history.current_table(rows, snaps), snaps, NOW_MS).first()
    assert (check.row_count, check.snapshot_id, check.status) == (1, 1, "fail")


def test_no_snapshots(spark):
    snaps = snapshots(spark, [])
    rows = spark.createDataFrame([window_row(7)], ROW_SCHEMA)
    info = history.latest_snapshot_info(snaps).collect()
    assert len(info) == 1 and all(v is None for v in info[0])
    check = history.validate_table(history.current_table(rows, snaps), snaps, NOW_MS).first()
    assert (check.row_count, check.snapshot_id, check.status) == (0, None, "pass")


def test_freshness_boundary(spark):
    snaps = snapshots(spark, [(1, None, NOW_MS - 2 * 3_600_000, "append", {}, "m1")])
    rows = spark.createDataFrame([window_row(1)], ROW_SCHEMA)
    assert history.validate_table(rows, snaps, NOW_MS).first().status == "pass"
    assert history.validate_table(rows, snaps, NOW_MS + 1).first().status == "fail"


def test_time_travel_follows_ancestry_and_skips_unlisted_commits(spark):
    snaps = snapshots(
        spark,
        [
            (10, 99, NOW_MS - 3000, "append", {"added-records": "1"}, "a"),
            (11, 10, NOW_MS - 2000, "append", {"added-records": "1"}, "b"),
            (12, 10, NOW_MS - 1500, "append", {}, "side branch"),
            (13, 11, NOW_MS - 1000, "replace", {}, "c"),
        ],
    )
    rows = spark.createDataFrame(
        [window_row(10, 0), window_row(11, 5), window_row(12, 10), window_row(13, 15), window_row(404, 20)], ROW_SCHEMA
    )
    assert sorted(r.commit_id for r in history.current_table(rows, snaps).collect()) == [10, 11, 13]
    assert sorted(r.commit_id for r in history.time_travel(rows, snaps, 12).collect()) == [10, 12]
    assert history.time_travel(rows, snaps, 404).count() == 0
    lineage = {r.snapshot_id: (r.depth, r.root) for r in history.snapshot_lineage(snaps).collect()}
    assert lineage == {13: (0, False), 11: (1, False), 10: (2, True), 12: (None, False)}


def test_cycle_stops_at_first_repeat(spark):
    snaps = snapshots(
        spark,
        [(1, 3, NOW_MS - 3000, "append", {}, "a"), (2, 1, NOW_MS - 2000, "append", {}, "b"), (3, 2, NOW_MS, "append", {}, "c")],
    )
    depths = {r.snapshot_id: r.depth for r in history.snapshot_lineage(snaps).collect()}
    assert depths == {3: 0, 2: 1, 1: 2}


def test_consumer_lag_edge_cases(spark):
    log = spark.createDataFrame([(0, o) for o in range(5, 10)] + [(1, o) for o in range(0, 4)], "partition int, offset bigint")
    commits = spark.createDataFrame(
        [("g", "t", 0, 50, dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc))],
        "group_id string, topic string, partition int, committed_offset bigint, commit_time timestamp",
    )
    rows = {r.partition: r for r in lag.consumer_lag(log, commits, "g", "t").collect()}
    assert (rows[0].low, rows[0].high, rows[0].committed, rows[0].lag) == (5, 10, 50, 0)
    assert (rows[1].committed, rows[1].lag) == (None, 4)
    assert rows[None].lag == 4
    empty = lag.consumer_lag(log.where("false"), commits, "g", "t").collect()
    assert [(r.partition, r.lag) for r in empty] == [(None, 0)]


def batch_rows(spark, *numbers):
    schema = ROW_SCHEMA.replace(", commit_id bigint", ", batch int")
    return spark.createDataFrame([(*window_row(0, 5 * n)[:-1], n) for n in numbers], schema)


def visible(table) -> int:
    return history.current_table(table.rows(), table.snapshots()).count()
