"""Parsing and gate verdicts on small hand-written payloads, including boundary cases."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from eventsieve.operators.routing import route
from eventsieve.sources.tables import PAGE_LOG_SCHEMA

# A fixed arrival clock. All payloads below are made up for these tests.
NOW = dt.datetime(2026, 3, 4, 9, 30, 0, tzinfo=dt.timezone.utc)
NOW_MS = int(NOW.timestamp() * 1000)
DAY_MS = 24 * 60 * 60 * 1000
VISIT = {
    "event_id": "visit-0042",
    "user_id": "ines.k",
    "session_id": "tab-7",
    "event_type": "page_view",
    "page_url": "https://shop.test/shoes?size=41",
    "country_code": "PT",
    "device_type": "tablet",
    "timestamp_ms": NOW_MS - 1_234,
    "duration_ms": 8_150,
    "extra": {"campaign": "spring"},
}
ABSENT = object()


def event(**changes) -> bytes:
    return json.dumps({k: v for k, v in (VISIT | changes).items() if v is not ABSENT}).encode()


def rejected(gate: str, detail: str) -> tuple[bool, str, str]:
    return False, gate, f"{gate}:{detail}"


PASSED = (True, "all", "ok")
NO_USER = rejected("check_null_fields", "user_id is null/empty")
UNCOERCED = rejected("deserialize", "type coercion failed")
NOT_JSON = rejected("deserialize", "invalid JSON")

CASES = [
    ("complete", event(), *PASSED),
    *[(f"user {value!r}", event(user_id=value), *NO_USER) for value in (None, "", 0, False, [], {})],
    ("no user key", event(user_id=ABSENT), *NO_USER),
    *[(f"user {value!r}", event(user_id=value), *PASSED) for value in ("\t", 3.5, ["a"])],
    *[(f"duration {value!r}", event(duration_ms=value), *PASSED) for value in (None, 0, False, 2**40)],
    ("no duration key", event(duration_ms=ABSENT), *PASSED),
    ("duration as words", event(duration_ms="nine"), *rejected("check_schema", "duration_ms must be int, got str")),
    ("duration with a fraction", event(duration_ms=8.0), *rejected("check_schema", "duration_ms must be int, got float")),
    ("duration below zero", event(duration_ms=-77), *rejected("check_schema", "duration_ms must be >= 0, got -77")),
    *[(f"type {value!r}", event(event_type=value), *rejected("check_event_type", f"'{value}' not in allowed set"))
      for value in ("teleport", "PAGE_VIEW", "page_view ", None)],
    ("no type text", event(event_type=""), *rejected("check_null_fields", "event_type is null/empty")),
    *[(f"device {value!r}", event(device_type=value), *rejected("check_device_type", f"'{value}' not in allowed set"))
      for value in ("fridge", "Tablet")],
    ("at the age limit", event(timestamp_ms=NOW_MS - DAY_MS), *PASSED),
    ("past the age limit", event(timestamp_ms=NOW_MS - DAY_MS - 1),
     *rejected("check_freshness", f"lag_ms={DAY_MS + 1} > {DAY_MS}")),
    ("at the limit ahead", event(timestamp_ms=NOW_MS + 60_000), *PASSED),
    ("past the limit ahead", event(timestamp_ms=NOW_MS + 60_001),
     *rejected("check_freshness", "timestamp in future by 60001ms")),
    ("several faults, first gate wins", event(user_id="", duration_ms=-1, device_type="fridge"), *NO_USER),
    ("country is not gated", event(country_code=None), *PASSED),
    ("time as digits", event(timestamp_ms=f"\n{NOW_MS}"), *PASSED),
    ("time with a fraction", event(timestamp_ms=NOW_MS - 0.25), *PASSED),
    *[(f"time {name}", event(timestamp_ms=value), *UNCOERCED)
      for name, value in (("null", None), ("as a fraction text", "17.5"), ("beyond 64 bits", 2**63), ("of 5,000 digits", "9" * 5000))],
    ("number of 5,000 digits", event(timestamp_ms=ABSENT)[:-1] + b', "timestamp_ms": ' + b"9" * 5000 + b"}", *UNCOERCED),
    ("extra as a number", event(extra=12), *UNCOERCED),
    ("extra as pairs", event(extra=[["campaign", "spring"]]), *PASSED),
    ("words", b"visit by ines", *NOT_JSON),
    ("tombstone", None, *NOT_JSON),
    ("cut short", event()[:-20], *NOT_JSON),
    ("more after the end", event() + b";", *NOT_JSON),
    ("byte-order mark", b"\xef\xbb\xbf" + event(), *NOT_JSON),
    ("not a number", event(duration_ms=float("nan")), *NOT_JSON),
    ("infinite", event(duration_ms=float("inf")), *NOT_JSON),
    ("too large a number", event(duration_ms=ABSENT)[:-1] + b', "duration_ms": 1e999}', *NOT_JSON),
    ("nested too deep", b"[" * 200_000 + b"]" * 200_000, *NOT_JSON),
    ("half a surrogate pair", event(page_url="https://shop.test/\ud83d"), *PASSED),
    *[(f"a JSON {kind}", text, *rejected("deserialize", f"payload must be a JSON object, got {kind}"))
      for kind, text in (("list", b"[{}]"), ("str", b'"visit"'), ("NoneType", b" null "), ("int", b"41"), ("bool", b"true"))],
    ("keys missing", event(session_id=ABSENT, country_code=ABSENT),
     *rejected("deserialize", "missing required fields: ['country_code', 'session_id']")),
    ("repeated key, last wins", event()[:-1] + b', "device_type": "fridge"}',
     *rejected("check_device_type", "'fridge' not in allowed set")),
    ("invalid UTF-8", event().replace(b"shoes", b"sho\xc3s"), *PASSED),
]


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = [(0, i, "page_events", NOW, None, payload) for i, (_, payload, *_rest) in enumerate(CASES)]
    log = spark.createDataFrame(rows, PAGE_LOG_SCHEMA)
    out = route(log).select("offset", "v.passed", "v.gate", "v.reason", "p.event_type", "text").collect()
    return {r.offset: r for r in out}


@pytest.mark.parametrize("index", range(len(CASES)), ids=[c[0] for c in CASES])
def test_verdict(verdicts, index):
    _, _, passed, gate, reason = CASES[index]
    got = verdicts[index]
    assert (got.passed, got.gate, got.reason) == (passed, gate, reason)


def test_user_counting_rules(spark):
    from eventsieve.operators.windows import window_aggregate

    users = ["ines.k", "ines.k", "Ines.k", 41, "41", ["ines.k"]]
    rows = [(0, i, "page_events", NOW, None, event(user_id=u)) for i, u in enumerate(users)]
    result = window_aggregate(route(spark.createDataFrame(rows, PAGE_LOG_SCHEMA))).collect()
    assert [(r.event_count, r.unique_users) for r in result] == [(6, 4)]
    assert result[0].window_start == dt.datetime(2026, 3, 4, 9, 25)


def test_event_on_window_mark_starts_that_window(spark):
    from eventsieve.operators.windows import window_aggregate

    rows = [(0, 0, "page_events", NOW, None, event(timestamp_ms=NOW_MS - 600_000))]
    result = window_aggregate(route(spark.createDataFrame(rows, PAGE_LOG_SCHEMA))).collect()
    assert result[0].window_start == dt.datetime(2026, 3, 4, 9, 20)


def test_dead_letters_keep_payloads_exactly(spark):
    from eventsieve.operators.routing import dlq_records

    # Made-up rejects: escapes of control characters, the same letters after a backslash, and raw control characters.
    texts = ['{"a": "\\u001F"}', '{"a": "\\\\u001F \\u000B"}', "\x1f\x0b\\u001F", 'say "hi"\n\\', '{"é": 1}']
    rows = [(0, i, "page_events", NOW, None, t.encode()) for i, t in enumerate(texts)]
    letters = dlq_records(route(spark.createDataFrame(rows, PAGE_LOG_SCHEMA))).orderBy("offset").collect()
    bodies = [json.loads(r.value) for r in letters]
    assert [b["event"] for b in bodies] == texts
    assert all(b["reason"].startswith("deserialize:") for b in bodies)
    assert all(dt.datetime.fromisoformat(b["failed_at"]).utcoffset() == dt.timedelta(0) for b in bodies)
