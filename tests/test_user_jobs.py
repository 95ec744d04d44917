"""Page steps, recovered users and erased users against plain Python over the same rows."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import model
from eventsieve.plans import log_jobs

MISSING = "check_null_fields:user_id is null/empty"


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    folder = request.getfixturevalue(request.param)
    return folder, model.route(model.load_log(folder))


def test_page_transitions(spark, case):
    folder, routed = case
    first = {}
    for r in sorted((r for r in routed if r["passed"]), key=lambda r: (r["log_time"], r["partition"], r["offset"])):
        first.setdefault(r["event_id"], r["ev"])
    views = defaultdict(list)
    for event_id, ev in first.items():
        if ev["event_type"] == "page_view":
            views[ev["session_id"]].append((ev["timestamp_ms"], event_id.encode(), ev["page_url"].split("?")[0].split("#")[0]))
    steps, sessions, total = Counter(), defaultdict(set), Counter()
    for session, seen in views.items():
        pages = [None, *[page for *_, page in sorted(seen)], None]
        for step in zip(pages, pages[1:]):
            steps[step] += 1
            sessions[step].add(session)
            total[step[0]] += 1
    rows = log_jobs.page_transitions(spark, folder).collect()
    assert len(rows) == len(steps) > 0
    for r in rows:
        step = r.from_page, r.to_page
        assert (r.steps, r.sessions) == (steps[step], len(sessions[step])) and r.share == pytest.approx(r.steps / total[r.from_page])


def test_missing_users_are_found_in_their_session(spark, case):
    folder, routed = case
    source = {(r["partition"], r["offset"]): r for r in model.load_log(folder)}
    users = defaultdict(set)
    for r in routed:
        if r["passed"] and r["ev"]["obj"]["session_id"] not in (None, ""):
            users[r["ev"]["session_id"]].add(model.user_identity(r["ev"]["user"]))
    expected = {}
    for r in routed:
        if r["reason"] == MISSING:
            key, obj = (r["partition"], r["offset"]), r["ev"]["obj"]
            found = users[r["ev"]["session_id"]] - {None} if obj["session_id"] not in (None, "") else set()
            user, reason = None, MISSING
            if len(found) == 1:
                user = next(iter(found))
                value = json.dumps(obj | {"user_id": json.loads(user)}).encode()
                reason = model.route([source[key] | {"value": value}])[0]["reason"]
            expected[key] = len(found), user, reason, reason == "ok"
    for _ in range(2):
        rows = log_jobs.dlq_user_recovery(spark, folder).collect()
        assert {(r.partition, r.offset): (r.candidates, r.user_json, r.new_reason, r.recovered) for r in rows} == expected
    root = log_jobs._own_dir(spark, folder, "dlq-users")
    recovered = sum(ok for *_, ok in expected.values())
    assert spark.read.schema("event_id string").parquet(f"{root}/raw_events").count() == recovered
    assert spark.read.parquet(f"{root}/parked").count() == len(expected) - recovered


def test_erased_users_leave_no_entry(spark, case, tmp_path):
    folder, routed = case
    heaviest = Counter(r["ev"]["user"] for r in routed if r["passed"] and isinstance(r["ev"]["user"], str)).most_common(3)
    users = [f" {user.upper()} " for user, _ in heaviest]
    wanted = {u.strip(" ").lower() for u in users}
    expected = defaultdict(lambda: [0, 0, 0])
    for r in routed:
        obj = r["ev"]["obj"]
        user = None if obj is None or obj.get("user_id") is None else model.text_of(obj["user_id"])
        erased = user is not None and user.strip(" ").encode().lower().decode() in wanted
        day = expected["raw_events" if r["passed"] else "dead_letters", r["log_time"].date()]
        day[0 if erased else 1] += 1
        day[2] += obj is None
    counts = log_jobs.user_erasure(spark, folder, users, str(tmp_path)).collect()
    assert {(r.store, r.log_date): [r.removed, r.kept, r.unreadable] for r in counts} == expected
    assert sum(r.removed for r in counts) > 0

    events = spark.read.parquet(f"{tmp_path}/raw_events")
    assert events.where(F.lower(F.trim("user_id")).isin(*wanted)).count() == 0
    assert events.count() == sum(n[1] for (store, _), n in expected.items() if store == "raw_events")
    again = log_jobs.erase_stored_users(spark, f"{tmp_path}/raw_events", f"{tmp_path}/dead_letters", users)
    assert {(r.store, r.log_date): [r.removed, r.kept, r.unreadable] for r in again.collect()} == {
        k: [0, n[1], n[2]] for k, n in expected.items() if n[1]
    }


def test_a_day_with_only_erased_entries_is_emptied(spark, tmp_path):
    event = {"event_id": "e", "session_id": "s", "event_type": "click", "page_url": "/", "country_code": "DE", "device_type": "tv"}
    rows = [(0, n, json.dumps(event | {"user_id": user, "timestamp_ms": 1_772_500_000_000 + n * 86_400_000}).encode(), n) for n, user in enumerate("aab")]
    log = spark.createDataFrame(rows, "partition int, offset long, value binary, day int").select(
        F.lit("page_events").alias("topic"), "partition", "offset", F.timestamp_millis(F.lit(1_772_500_000_000) + F.col("day") * 86_400_000).alias("log_time"), F.lit(None).cast("string").alias("msg_key"), "value"
    )
    log.write.parquet(f"{tmp_path}/page_log.parquet")
    counts = log_jobs.user_erasure(spark, str(tmp_path), ["a"], f"{tmp_path}/stores").collect()
    assert sorted((r.removed, r.kept) for r in counts) == [(0, 1), (1, 0), (1, 0)]
    assert [r.user_id for r in spark.read.parquet(f"{tmp_path}/stores/raw_events").collect()] == ["b"]


def test_erasure_parses_every_record_once(spark, data_root, monkeypatch):
    parsed = spark.sparkContext.accumulator(0)

    def note(text):
        parsed.add(1)
        return text

    noted = F.udf(note, "string").asNondeterministic()
    routed_log = log_jobs._routed
    monkeypatch.setattr(log_jobs, "_routed", lambda *log: routed_log(*log).withColumn("text", noted("text")))
    base = str(data_root / "sf0.001")
    counts = log_jobs.user_erasure(spark, base).agg(F.sum("removed"), F.sum("kept")).first()
    assert counts[0] > 0 and sum(counts) == spark.read.parquet(f"{base}/page_log.parquet").count() == parsed.value
