"""Constants of the page-event contract and the pipeline's default thresholds.

Every operator takes these as keyword arguments, so a deployment can change
them without touching code; the values here are the defaults.
"""

from __future__ import annotations

# The seven page-event types and four device types the quality gates accept,
# compared case-sensitively.
ALLOWED_EVENT_TYPES = ("page_view", "click", "search", "play", "pause", "seek", "error")
ALLOWED_DEVICE_TYPES = ("desktop", "mobile", "tablet", "tv")

# Keys that must be present in a payload object (their values may be null).
REQUIRED_FIELDS = (
    "event_id",
    "session_id",
    "event_type",
    "page_url",
    "country_code",
    "device_type",
    "timestamp_ms",
)

# Every declared top-level key of a page event, in serialization order.
DECLARED_FIELDS = (
    "event_id",
    "user_id",
    "session_id",
    "event_type",
    "page_url",
    "country_code",
    "device_type",
    "timestamp_ms",
    "duration_ms",
    "extra",
)

# Freshness gate limits, in milliseconds.
MAX_LAG_MS = 86_400_000
MAX_FUTURE_MS = 60_000

# Event-time windowing.
WINDOW_MS = 300_000
WATERMARK_DELAY_MS = 120_000

# Topic names of the input log and the dead-letter log.
MAIN_TOPIC = "page_events"
DLQ_TOPIC = "dlq_events"

# Consumer groups used by the monitors.
MAIN_GROUP = "clickstream-agg"
DLQ_GROUP = "dlq-monitor"

# Dead-letter monitor.
DLQ_RATE_THRESHOLD = 0.05
DLQ_SAMPLE_TIMEOUT_S = 10
DLQ_SAMPLE_MAX = 200

# Aggregate table health and maintenance.
MAX_TABLE_ROWS = 500_000_000
MAX_SNAPSHOT_AGE_HOURS = 2.0
SNAPSHOT_RETENTION_DAYS = 7
TARGET_FILE_BYTES = 268_435_456

# Defect injection rates used to exercise the gates.
DEFECT_RATES = (
    ("null_user_id", 0.03),
    ("schema_drift", 0.01),
    ("late_event", 0.02),
    ("bad_event_type", 0.005),
)

# Gate names in the order the chain runs them.
GATE_NAMES = (
    "check_null_fields",
    "check_schema",
    "check_event_type",
    "check_device_type",
    "check_freshness",
)
