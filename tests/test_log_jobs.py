"""The log jobs against the sequential model, on the 10k-row tables and the odd-rows copy."""

from __future__ import annotations

import datetime as dt
import json

import pytest

import model
from eventsieve.plans import log_jobs

FOLDERS = ["sf001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    rows = model.load_log(folder)
    return folder, model.route(rows)


def by_key(rows, *cols):
    return {tuple(r[c] for c in cols): r for r in rows}


def test_parse_events(spark, case):
    folder, routed = case
    got = by_key([r.asDict() for r in log_jobs.parse_events(spark, folder).collect()], "partition", "offset")
    assert len(got) == len(routed)
    for r in routed:
        g = got[(r["partition"], r["offset"])]
        ev = r["ev"]
        assert g["error"] == ev["error"], (r["partition"], r["offset"])
        if ev["error"] is None:
            for k in model.TEXT:
                assert g[k] == ev[k]
            assert g["timestamp_ms"] == ev["timestamp_ms"]
            assert g["user_json"] == (model.dumps(ev["user"]) if ev["has_user"] else None)
            assert g["duration_json"] == (model.dumps(ev["duration"]) if ev["has_duration"] else None)
            assert dict(g["extra"]) == ev["extra"]


def test_quality_route(spark, case):
    folder, routed = case
    got = by_key([r.asDict() for r in log_jobs.quality_route(spark, folder).collect()], "partition", "offset")
    assert len(got) == len(routed)
    for r in routed:
        g = got[(r["partition"], r["offset"])]
        assert (g["passed"], g["gate"], g["reason"], g["event_id"]) == (r["passed"], r["gate"], r["reason"], r["event_id"])


def test_window_aggregate(spark, case):
    folder, routed = case
    expected = model.windows(routed)
    rows = log_jobs.window_aggregate(spark, folder).collect()
    got = {(_ms(r.window_start), r.event_type, r.country_code): (r.event_count, r.unique_users) for r in rows}
    assert got == expected
    assert all(r.unique_users <= r.event_count for r in rows)
    assert all(r.event_date == r.window_start.date() for r in rows)


def _ms(wall: dt.datetime) -> int:
    return (wall - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)


def test_watermark_and_late_events(spark, case):
    folder, routed = case
    marks = model.watermarks(routed)
    got = {(r.partition, r.offset): r.watermark_ms for r in log_jobs.watermark_by_record(spark, folder).collect()}
    assert got == marks
    late = log_jobs.late_events(spark, folder).collect()
    accepted = [r for r in routed if r["passed"]]
    assert len(late) == len(accepted)
    for r in late:
        we = _ms(r.window_end)
        mark = marks[(r.partition, r.offset)]
        assert r.is_late == (mark is not None and we <= mark)


def test_serialize_round_trip(spark, case):
    folder, routed = case
    rows = log_jobs.serialize_events(spark, folder).collect()
    accepted = {(r["partition"], r["offset"]): r for r in routed if r["passed"]}
    assert len(rows) == len(accepted)
    for row in rows:
        obj = json.loads(row.json)
        assert list(obj) == ["event_id", "user_id", "session_id", "event_type", "page_url", "country_code",
                             "device_type", "timestamp_ms", "duration_ms", "extra"]
        again = model.parse(row.json.encode())
        src = accepted[(row.partition, row.offset)]["ev"]
        for k in model.TEXT + ["timestamp_ms", "extra"]:
            assert again[k] == src[k]
        assert json.dumps(obj, ensure_ascii=False, separators=(",", ":")) == row.json


def test_dead_letters_and_metrics(spark, case):
    folder, routed = case
    failed = {(r["partition"], r["offset"]): r for r in routed if not r["passed"]}
    letters = log_jobs.dlq_records(spark, folder).collect()
    assert {(r.partition, r.offset) for r in letters} == set(failed)
    for r in letters:
        src = failed[(r.partition, r.offset)]
        obj = json.loads(r.value)
        assert list(obj) == ["event", "reason", "failed_at"]
        assert obj["event"] == src["ev"]["text"] and obj["reason"] == src["reason"]
        assert r.failed_at.endswith("+00:00")
    metrics = log_jobs.gate_metrics(spark, folder).collect()
    assert sum(m.gate_result == "fail" for m in metrics) == len(failed)
    assert len(metrics) == len(routed)


def test_dlq_log_offsets_are_contiguous(spark, case):
    folder, routed = case
    log = log_jobs.dlq_log(spark, folder).collect()
    per_partition: dict = {}
    for r in log:
        per_partition.setdefault(r.partition, []).append(r.offset)
    for offsets in per_partition.values():
        assert sorted(offsets) == list(range(len(offsets)))
    assert len(log) == sum(not r["passed"] for r in routed)


def test_reject_rate_and_breakdown(spark, case):
    folder, routed = case
    rows = log_jobs.reject_rate(spark, folder).collect()
    overall = [r for r in rows if r.hour_start is None][0]
    assert overall.records == len(routed)
    assert overall.rejected == sum(not r["passed"] for r in routed)
    hours = [r for r in rows if r.hour_start is not None]
    assert sum(r.records for r in hours) == len(routed)
    breakdown = log_jobs.hourly_gate_breakdown(spark, folder).collect()
    assert sum(r.records for r in breakdown) == len(routed)


def test_daily_and_approximate_users(spark, case):
    folder, routed = case
    exact = {r.event_date: r for r in log_jobs.daily_unique_users(spark, folder).collect()}
    approx = {r.event_date: r for r in log_jobs.approx_daily_users(spark, folder).collect()}
    assert set(exact) == set(approx)
    for day, r in exact.items():
        assert approx[day].events == r.events
        assert abs(approx[day].approx_users - r.unique_users) <= 0.03 * r.unique_users
    windows = model.windows(routed)
    for r in log_jobs.approx_unique_users(spark, folder).collect():
        n, users = windows[(_ms(r.window_start), r.event_type, r.country_code)]
        assert r.event_count == n
        assert abs(r.approx_users - users) <= max(3, 0.15 * users)


def test_duplicate_deliveries_and_dedup(spark, case):
    folder, routed = case
    dups = log_jobs.duplicate_deliveries(spark, folder).collect()
    counts: dict = {}
    for r in routed:
        if r["ev"]["error"] is None:
            counts[r["ev"]["event_id"]] = counts.get(r["ev"]["event_id"], 0) + 1
    assert {d.event_id: d.deliveries for d in dups} == {k: v for k, v in counts.items() if v >= 2}
    dedup = log_jobs.dedup_window_aggregate(spark, folder).collect()
    distinct_ids = {r["ev"]["event_id"] for r in routed if r["passed"]}
    assert sum(r.event_count for r in dedup) == len(distinct_ids)


def test_contract_violations_are_listed_once(spark, case):
    folder, _ = case
    rows = log_jobs.contract_violations(spark, folder).collect()
    keys = [(r.partition, r.offset, r.violation) for r in rows]
    assert len(keys) == len(set(keys))
    kinds = {r.violation.split(":")[0] for r in rows}
    assert kinds <= {"required", "type", "enum", "length", "minimum"}


def test_event_time_and_group_key(spark, case):
    folder, routed = case
    times = {(r.partition, r.offset): (r.event_time_ms, r.from_payload) for r in log_jobs.event_time(spark, folder).collect()}
    keys = {(r.partition, r.offset): (r.key_event_type, r.key_country) for r in log_jobs.group_key(spark, folder).collect()}
    for r in routed:
        k = (r["partition"], r["offset"])
        obj = r["ev"]["obj"]
        ts = model.to_int64(obj["timestamp_ms"]) if obj is not None and "timestamp_ms" in obj else None
        assert times[k] == ((ts, True) if ts is not None else (r["now_ms"], False))
        if obj is None or "event_type" not in obj:
            assert keys[k] == ("unknown", "??")
        else:
            def as_text(v):
                return None if v is None else (v if isinstance(v, str) else model.dumps(v))

            country = as_text(obj["country_code"]) if "country_code" in obj else "??"
            assert keys[k] == (as_text(obj["event_type"]), country)


def test_unknown_fields(spark, case):
    folder, routed = case
    expected: dict = {}
    for r in routed:
        obj = r["ev"]["obj"]
        if obj is None:
            continue
        for key in obj:
            if key not in model.TEXT + ["user_id", "timestamp_ms", "duration_ms", "extra"]:
                expected[key] = expected.get(key, 0) + 1
    got = {r.field: r.records for r in log_jobs.unknown_field_report(spark, folder).collect()}
    assert got == expected


def test_top_users_and_delay_histogram(spark, case):
    folder, routed = case
    accepted = [r for r in routed if r["passed"]]
    counts: dict = {}
    for r in accepted:
        if isinstance(r["ev"]["user"], str):
            counts[r["ev"]["user"]] = counts.get(r["ev"]["user"], 0) + 1
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    got = [(r.rank, r.user_id, r.events) for r in log_jobs.top_users_by_events(spark, folder).orderBy("rank").collect()]
    assert got == [(i + 1, u, n) for i, (u, n) in enumerate(ranked)]

    bounds = [("1-24h", 3_600_000), ("10-60min", 600_000), ("1-10min", 60_000), ("10-60s", 10_000), ("1-10s", 1_000), ("0-1s", 0)]
    hist = {label: 0 for label, _ in bounds}
    hist["future"] = 0
    for r in accepted:
        delay = r["now_ms"] - r["ev"]["timestamp_ms"]
        hist[next((label for label, low in bounds if delay >= low), "future")] += 1
    assert {r.bucket: r.events for r in log_jobs.arrival_lag_histogram(spark, folder).collect()} == hist


def test_duration_quantiles_within_error(spark, case):
    folder, routed = case
    per_type: dict = {}
    for r in routed:
        d = r["ev"].get("duration") if r["passed"] else None
        if r["passed"] and type(d) is int:
            per_type.setdefault(r["ev"]["event_type"], []).append(d)
    rows = {r.event_type: r for r in log_jobs.duration_quantiles(spark, folder).collect()}
    assert set(rows) == set(per_type)
    for event_type, values in per_type.items():
        row = rows[event_type]
        n = len(values)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert sum(x < v for x in values) <= (q + 0.01) * n
            assert sum(x <= v for x in values) >= (q - 0.01) * n
