"""Small column expressions shared by the operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventsieve.settings import WINDOW_MS

# Jackson writes these control characters as \u00XX with upper-case hex;
# the rest of the pipeline's JSON text uses lower case, so they are folded.
_UPPER_HEX_ESCAPES = ("000B", "000E", "000F", "001A", "001B", "001C", "001D", "001E", "001F")


def _fold_escapes(text: Column) -> Column:
    """Control-character escapes in lower case; an escaped backslash before the same letters stays as it is."""
    folded = text
    for code in _UPPER_HEX_ESCAPES:
        folded = F.regexp_replace(folded, r"(?<!\\)((?:\\\\)*)\\u" + code, r"$1\\u" + code.lower())
    return F.when(F.contains(text, F.lit("\\u00")), folded).otherwise(text)


def json_text(col: Column) -> Column:
    """A string column as a quoted, escaped JSON string literal; null gives ``null``."""
    arr = F.to_json(F.array(col))
    return _fold_escapes(F.substring(arr, F.lit(2), F.length(arr) - 2))


def json_map_text(col: Column) -> Column:
    """A string map as a compact JSON object, entries in map order."""
    return _fold_escapes(F.to_json(col))


def ascii_lower(text: Column) -> Column:
    """Text with A-Z in lower case and all other letters as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def window_start_ms(event_ms: Column, size_ms: int = WINDOW_MS) -> Column:
    """Start of the epoch-aligned tumbling window holding ``event_ms``."""
    return event_ms - F.pmod(event_ms, F.lit(size_ms))


def utc_wall_time(ms: Column) -> Column:
    """Epoch milliseconds as a zone-less UTC wall-clock timestamp."""
    return F.timestamp_millis(ms).cast("timestamp_ntz")


def reason_group(reason: Column) -> Column:
    """The gate part of a reason (text before the first ':'); a null reason is 'unknown'."""
    return F.substring_index(F.coalesce(reason, F.lit("unknown")), ":", 1)


def iso_utc(ts: Column) -> Column:
    """ISO 8601 text of an instant in UTC with microseconds and a +00:00 offset."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))
