"""Scalar conversions of shredded text values: keys, dates, GUIDs and times.

All are built-in column expressions and independent of the session time zone:
days and hours are computed from microseconds since the epoch (UTC).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Canonical GUID: 32 lower-case hex digits grouped 8-4-4-4-12.
GUID_RE = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"

# A date as 'yyyy-MM-dd' alone or followed by 'T' or a blank and anything.
_ISO_DAY_RE = r"(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ].*)?\z"
_COMPACT_DAY_RE = r"^[0-9]{8}\z"

# 'yyyy-MM-ddTHH:mm:ss' with optional fraction and optional offset.
_STATUS_TIME_RE = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})"
    r"(?:\.([0-9]+))?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


def text_key(value: Column) -> Column:
    """Comparison key of a text: trailing blanks removed, lower case (Unicode)."""
    return F.lower(F.rtrim(value))


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to its UTC hour."""
    return F.timestamp_micros(
        (F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR)).cast("long")
    )


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in hours, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_HOUR))


def parse_order_day(text: Column) -> Column:
    """Day of an order date text, or NULL.

    Accepted: 'yyyy-MM-dd' alone or followed by 'T' or a blank and anything,
    and 'yyyyMMdd'. The date must exist.
    """
    iso = F.regexp_extract(text, _ISO_DAY_RE, 1)
    return F.when(iso != "", F.try_to_date(iso, "yyyy-MM-dd")).when(
        text.rlike(_COMPACT_DAY_RE), F.try_to_date(text, "yyyyMMdd")
    )


def canonical_guid(raw: Column) -> Column:
    """Lower-case GUID without one pair of enclosing braces, or NULL if not a GUID."""
    inner = F.when(
        raw.startswith("{") & raw.endswith("}") & (F.length(raw) >= 2),
        raw.substr(F.lit(2), F.length(raw) - 2),
    ).otherwise(raw)
    whole_guid = "^(" + GUID_RE.removeprefix("^").removesuffix(r"\z") + r")\z"
    return F.nullif(F.regexp_extract(F.lower(inner), whole_guid, 1), F.lit(""))


def parse_status_time(text: Column) -> Column:
    """Instant of a report time text 'yyyy-MM-ddTHH:mm:ss[.fff][Z|+hh:mm]'.

    The offset is applied; no offset means UTC. Other forms give NULL.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, _STATUS_TIME_RE, i)

    # second 60 is not a time of day (make_timestamp would roll it into the next minute)
    matched = text.rlike(_STATUS_TIME_RE) & (part(6).cast("int") < 60)
    fraction = F.rpad(F.substring(part(7), 1, 6), 6, "0")
    seconds = F.concat(part(6), F.lit("."), fraction).cast("decimal(8,6)")
    offset = part(8)
    zone = F.when((offset == "") | (offset == "Z"), F.lit("UTC")).otherwise(offset)
    ts = F.try_make_timestamp(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        part(4).cast("int"), part(5).cast("int"), seconds, zone,
    )
    return F.when(matched, ts)


def utc_text(ts: Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ss' of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(ts)
    day = F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))
    seconds_of_day = F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(1_000_000)).cast("int")
    return F.format_string(
        "%sT%02d:%02d:%02d", F.date_format(day, "yyyy-MM-dd"),
        (seconds_of_day / 3600).cast("int"), ((seconds_of_day % 3600) / 60).cast("int"), seconds_of_day % 60)
