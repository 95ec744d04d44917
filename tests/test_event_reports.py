"""Sessions, repairs, raw table loads, alerts and baselines against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import model
from eventsieve.operators import history
from eventsieve.plans import log_jobs, monitor_jobs, raw_table_jobs, table_jobs

HOUR = dt.timedelta(hours=1)
REQUIRED = ["event_id", "session_id", "event_type", "page_url", "country_code", "device_type", "timestamp_ms", "ingested_at"]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, model.route(model.load_log(folder))


def utc(value: dt.datetime) -> dt.datetime:
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_session_summary(spark, case):
    folder, routed = case
    first = {}
    for r in sorted((r for r in routed if r["passed"]), key=lambda r: (r["log_time"], r["partition"], r["offset"])):
        first.setdefault(r["event_id"], r["ev"])
    sessions = defaultdict(list)
    for event_id, ev in first.items():
        sessions[ev["session_id"]].append((ev["timestamp_ms"], event_id.encode(), ev))
    rows = {r.session_id: r for r in log_jobs.session_summary(spark, folder).collect()}
    assert set(rows) == set(sessions)
    for session, events in sessions.items():
        events.sort(key=lambda e: e[:2])
        r = rows[session]
        users = {model.user_identity(e["user"]) for *_, e in events} - {None}
        assert (r.events, r.users, r.type_counts) == (len(events), len(users), Counter(e["event_type"] for *_, e in events))
        assert (r.entry_url, r.exit_url) == (events[0][2]["page_url"], events[-1][2]["page_url"])
        assert (r.ended_at - r.started_at) == dt.timedelta(milliseconds=events[-1][0] - events[0][0])


def mended(value: bytes | None) -> bytes | None:
    ev = model.parse(value)
    if ev["obj"] is None:
        return value
    obj = dict(ev["obj"])
    for k in ("event_type", "device_type"):
        if isinstance(obj.get(k), str):
            obj[k] = re.sub("[A-Z]", lambda m: m[0].lower(), obj[k].strip(" "))
    d = obj.get("duration_ms")
    if isinstance(d, str) and re.fullmatch("[0-9]+", d) or isinstance(d, float) and d.is_integer() and abs(d) < 1e15:
        obj["duration_ms"] = int(d)
    return json.dumps(obj).encode()


def test_redrive_repairs_form_only(spark, case):
    folder, routed = case
    source = {(r["partition"], r["offset"]): r for r in model.load_log(folder)}
    failed = {(r["partition"], r["offset"]): r["reason"] for r in routed if not r["passed"]}
    again = {(r["partition"], r["offset"]): r for r in model.route([source[k] | {"value": mended(source[k]["value"])} for k in failed])}
    for _ in range(2):
        rows = log_jobs.dlq_redrive(spark, folder).collect()
        assert {(r.partition, r.offset): (r.old_reason, r.new_reason, r.recovered) for r in rows} == {
            k: (failed[k], again[k]["reason"], again[k]["passed"]) for k in failed
        }
    root = log_jobs._own_dir(spark, folder, "dlq-redrive")
    recovered = sum(r["passed"] for r in again.values())
    assert recovered > 0 and spark.read.parquet(f"{root}/raw_events").count() == recovered
    assert spark.read.parquet(f"{root}/parked").count() == len(failed) - recovered


def backlog(folder: str) -> list[dict]:
    return pq.read_table(f"{folder}/event_backlog.parquet").to_pylist()


def test_backfill_loads_once_and_refuses_incomplete_rows(spark, case):
    folder, routed = case
    loaded, refused = Counter(), Counter()
    for r in routed:
        if r["passed"]:
            loaded[utc(r["log_time"]).date(), r["ev"]["event_type"]] += 1
    for r in backlog(folder):
        whole = all(r[c] is not None for c in REQUIRED)
        (loaded if whole else refused)[r["ingested_at"] and r["ingested_at"].date(), r["event_type"]] += 1
    name = f"made_up_{len(routed)}_{len(folder)}.raw_events"
    for _ in range(2):
        rows = raw_table_jobs.raw_table_backfill(spark, folder, name).collect()
        assert {(r.ingested_day, r.event_type): (r.loaded, r.refused) for r in rows} == {
            k: (loaded[k], refused[k]) for k in loaded | refused
        }
        assert spark.table(name).count() == sum(loaded.values())


def test_widened_table_keeps_old_rows_and_long_durations(spark, case):
    folder, routed = case
    table = raw_table_jobs.table_schema_widening(spark, folder)
    whole = [r for r in backlog(folder) if all(r[c] is not None for c in REQUIRED)]
    passed = [r for r in routed if r["passed"]]
    assert dict(table.dtypes)["duration_ms"] == "bigint" and table.count() == len(passed) + len(whole)
    small = lambda d: int(d) if d is not None and -(2**31) <= d < 2**31 else None
    want = Counter((r["event_id"], small(r["ev"]["duration"])) for r in passed) + Counter((r["event_id"], r["duration_ms"]) for r in whole)
    assert Counter(map(tuple, table.select("event_id", "duration_ms").collect())) == want
    assert any(d is not None and d >= 2**31 for _, d in want)


def test_breach_alerts(spark, case):
    folder, routed = case
    commits = pq.read_table(f"{folder}/consumer_commits.parquet").to_pylist()
    logs = {"page_events": [(r["partition"], r["offset"], r["log_time"]) for r in routed], "dlq_events": []}
    rank = Counter()
    for r in sorted((r for r in routed if not r["passed"]), key=lambda r: (r["partition"], r["offset"])):
        logs["dlq_events"].append((r["partition"], rank[r["partition"]], r["log_time"]))
        rank[r["partition"]] += 1

    def lag_at(end, topic, group):
        total = 0
        for p in {p for p, *_ in logs[topic]}:
            own = [(o, t) for q, o, t in logs[topic] if q == p]
            low = min(o for o, _ in own)
            high = max((o + 1 for o, t in own if t < end), default=low)
            made = [(c["commit_time"], c["committed_offset"]) for c in commits if (c["group_id"], c["topic"], c["partition"]) == (group, topic, p) and c["commit_time"] < end]
            at = max(made)[1] if made else -1
            total += high - low if at < 0 else max(0, high - at)
        return total

    start = min(t for *_, t in logs["page_events"]).replace(minute=0, second=0, microsecond=0) + HOUR
    last = max(t for *_, t in logs["page_events"])
    got = {utc(r.hour_end.astimezone()): r for r in monitor_jobs.dlq_breach_alerts(spark, folder).collect()}
    breaches = 0
    while start - HOUR <= last:
        main, dead = lag_at(start, "page_events", "clickstream-agg"), lag_at(start, "dlq_events", "dlq-monitor")
        row = got.get(utc(start))
        if main + dead and dead / (main + dead) > 0.05:
            breaches += 1
            counts = Counter(r["reason"].split(":")[0] for r in routed if not r["passed"] and start - HOUR <= r["log_time"] < start)
            assert (row.main_lag, row.dlq_lag) == (main, dead)
            assert [tuple(r) for r in row.top_reasons] == sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:3]
        else:
            assert row is None
        start += HOUR
    assert len(got) == breaches


def test_baseline_and_upsert(spark, case):
    folder, routed = case
    merged = table_jobs.aggregate_upsert(spark, folder).toPandas()
    assert not merged.duplicated(["window_start", "event_type", "country_code"]).any()
    fresh = model.windows(routed)
    new = merged[merged.commit_id == merged.commit_id[merged.window_start.idxmax()]]
    assert len(new) == len(fresh) and new.event_count.sum() == sum(n for n, _ in fresh.values())
    hours = duckdb.sql("select event_type, date_trunc('hour', window_start) h, sum(coalesce(event_count, 0)) n from merged group by all").fetchall()
    sums = {(kind, h): n for kind, h, n in hours}
    rows = table_jobs.hourly_traffic_baseline(spark, folder).collect()
    times = [utc(r["log_time"]) for r in routed]
    span = (max(times).replace(minute=0, second=0, microsecond=0) - min(times).replace(minute=0, second=0, microsecond=0)) // HOUR + 1
    assert len(rows) == 7 * span
    for r in rows:
        at = utc(r.hour_start.astimezone())
        expected = sum(sums.get((r.event_type, at - dt.timedelta(days=7 * k)), 0) for k in range(1, 5)) / 4
        assert (r.events, r.expected) == (sums.get((r.event_type, at), 0), expected)
        assert r.ratio == (r.events / expected if expected else None)


def test_compaction_between_commits_changes_nothing(spark, case):
    folder, routed = case
    columns = ["window_start", "event_type", "country_code", "event_count", "unique_users"]
    rows = table_jobs.compact_while_streaming(spark, folder).select(*columns)
    want = table_jobs.table_scan(spark, folder).select(*columns).unionByName(log_jobs.window_aggregate(spark, folder).select(*columns))
    assert Counter(map(tuple, rows.collect())) == Counter(map(tuple, want.collect()))


def test_cycles_of_snapshots_have_finite_totals(spark):
    made_up = [(1, 3), (2, 1), (3, 2), (4, 3), (5, None), (6, 5)]
    snapshots = spark.createDataFrame(made_up, "snapshot_id long, parent_id long")
    added = spark.createDataFrame([(k, 10**k) for k in range(1, 7)], "commit_id long, n long")
    totals = {r.snapshot_id: r.actual_total for r in history.chain_totals(snapshots, added).collect()}
    assert totals == {1: 1110, 2: 1110, 3: 1110, 4: 11110, 5: 100000, 6: 1100000}
