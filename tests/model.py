"""A slow, sequential, pure-Python model of what the log jobs must return.

It is written from the job descriptions alone, row by row, with no Spark
and no code shared with the library, so the Spark jobs can be compared
with it on small tables.
"""

from __future__ import annotations

import json
import math
import re

import pyarrow.parquet as pq

EVENT_TYPES = {"page_view", "click", "search", "play", "pause", "seek", "error"}
DEVICES = {"desktop", "mobile", "tablet", "tv"}
REQUIRED = ["country_code", "device_type", "event_id", "event_type", "page_url", "session_id", "timestamp_ms"]
TEXT = ["event_id", "session_id", "event_type", "page_url", "country_code", "device_type"]


def load_log(folder: str) -> list[dict]:
    table = pq.read_table(f"{folder}/page_log.parquet")
    rows = table.to_pylist()
    for r in rows:
        r["now_ms"] = int(r["log_time"].timestamp() * 1_000_000) // 1000
    return rows


def dumps(v) -> str:
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def text_of(v):
    if v is None:
        return "None"
    return v if isinstance(v, str) else dumps(v)


def to_int64(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        out = v
    elif isinstance(v, float):
        if not math.isfinite(v):
            return None
        out = math.trunc(v)
    elif isinstance(v, str) and re.fullmatch(r"\s*[+-]?\d+\s*", v, re.ASCII):
        out = int(v)
    else:
        return None
    return out if -(2**63) <= out < 2**63 else None


def parse(value: bytes | None) -> dict:
    """Parse result: ``error`` or the coerced fields, plus the decoded text."""
    text = None if value is None else value.decode("utf-8", errors="replace")
    out = {"text": text, "obj": None}
    if text is None:
        out["error"] = "deserialize:invalid JSON"
        return out
    try:
        obj = json.loads(text)
    except ValueError:
        out["error"] = "deserialize:invalid JSON"
        return out
    if not isinstance(obj, dict):
        out["error"] = f"deserialize:payload must be a JSON object, got {type(obj).__name__}"
        return out
    out["obj"] = obj
    missing = [k for k in REQUIRED if k not in obj]
    if missing:
        out["error"] = f"deserialize:missing required fields: {missing}"
        return out
    ts = to_int64(obj["timestamp_ms"])
    extra = obj.get("extra")
    if not extra:
        extra_map = {}
    elif isinstance(extra, dict):
        extra_map = {k: (v if isinstance(v, str) else dumps(v)) for k, v in extra.items()}
    elif isinstance(extra, list) and all(isinstance(p, list) and len(p) == 2 for p in extra):
        extra_map = {text_of(k) if k is not None else "null": (v if isinstance(v, str) else dumps(v)) for k, v in dict(map(tuple, extra)).items()}
    else:
        extra_map = None
    if ts is None or extra_map is None:
        out["error"] = "deserialize:type coercion failed"
        return out
    out["error"] = None
    for k in TEXT:
        out[k] = text_of(obj[k])
    out["timestamp_ms"] = ts
    out["has_user"] = "user_id" in obj
    out["user"] = obj.get("user_id")
    out["has_duration"] = "duration_ms" in obj
    out["duration"] = obj.get("duration_ms")
    out["extra"] = extra_map
    return out


def gate_reasons(ev: dict, now_ms: int) -> list[tuple[str, str]]:
    reasons = []
    if not ev["user"]:
        r = "check_null_fields:user_id is null/empty"
    elif ev["event_type"] == "":
        r = "check_null_fields:event_type is null/empty"
    else:
        r = "ok"
    reasons.append(("check_null_fields", r))
    d = ev["duration"]
    if d is None:
        r = "ok"
    elif not isinstance(d, int):
        r = f"check_schema:duration_ms must be int, got {type(d).__name__}"
    elif d < 0:
        r = f"check_schema:duration_ms must be >= 0, got {d}"
    else:
        r = "ok"
    reasons.append(("check_schema", r))
    et = ev["event_type"]
    reasons.append(("check_event_type", "ok" if et in EVENT_TYPES else f"check_event_type:'{et}' not in allowed set"))
    dv = ev["device_type"]
    reasons.append(("check_device_type", "ok" if dv in DEVICES else f"check_device_type:'{dv}' not in allowed set"))
    lag = now_ms - ev["timestamp_ms"]
    if lag > 86_400_000:
        r = f"check_freshness:lag_ms={lag} > 86400000"
    elif lag < -60_000:
        r = f"check_freshness:timestamp in future by {-lag}ms"
    else:
        r = "ok"
    reasons.append(("check_freshness", r))
    return reasons


def route(rows: list[dict]) -> list[dict]:
    out = []
    for r in rows:
        ev = parse(r["value"])
        rec = {"partition": r["partition"], "offset": r["offset"], "log_time": r["log_time"], "now_ms": r["now_ms"], "ev": ev}
        if ev["error"]:
            rec.update(passed=False, gate="deserialize", reason=ev["error"], event_id=None)
        else:
            rec.update(passed=True, gate="all", reason="ok", event_id=ev["event_id"])
            for gate, reason in gate_reasons(ev, r["now_ms"]):
                if reason != "ok":
                    rec.update(passed=False, gate=gate, reason=reason)
                    break
        out.append(rec)
    return out


def user_identity(user):
    if not user or isinstance(user, (list, dict)):
        return None
    return dumps(user)


def windows(routed: list[dict]) -> dict:
    """(window_start_ms, event_type, country) -> (events, distinct users)."""
    acc: dict = {}
    for r in routed:
        if not r["passed"]:
            continue
        ev = r["ev"]
        ws = ev["timestamp_ms"] - ev["timestamp_ms"] % 300_000
        key = (ws, ev["event_type"], ev["country_code"])
        n, users = acc.get(key, (0, set()))
        u = user_identity(ev["user"])
        if u is not None:
            users.add(u)
        acc[key] = (n + 1, users)
    return {k: (n, len(u)) for k, (n, u) in acc.items()}


def event_time(r: dict) -> int:
    obj = r["ev"]["obj"]
    if obj is not None and "timestamp_ms" in obj:
        ts = to_int64(obj["timestamp_ms"])
        if ts is not None:
            return ts
    return r["now_ms"]


def watermarks(routed: list[dict]) -> dict:
    """(partition, offset) -> watermark at arrival, in arrival order."""
    order = sorted(routed, key=lambda r: (r["log_time"], r["partition"], r["offset"]))
    best = None
    out = {}
    for r in order:
        out[(r["partition"], r["offset"])] = None if best is None else best - 120_000
        t = event_time(r)
        best = t if best is None else max(best, t)
    return out
