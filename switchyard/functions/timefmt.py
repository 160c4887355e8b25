"""Time parsing and calendar helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 3339 date-time with optional fraction and a 'Z' or numeric offset.
RFC3339_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


def parse_rfc3339(text: Column) -> Column:
    """The instant an RFC 3339 string names (UTC timestamp), else null."""
    return F.when(text.rlike(RFC3339_PATTERN), text.try_cast("timestamp"))


def rfc3339_nanos(text: Column) -> Column:
    """Nanoseconds since the epoch for an RFC 3339 string, exact to the digit.

    Spark timestamps hold microseconds; identities that must tell apart
    records a few nanoseconds apart use this instead.
    """
    ts = parse_rfc3339(text)
    fraction = F.regexp_extract(text, r"\.(\d{1,9})", 1)
    nanos = F.when(fraction == "", F.lit(0)).otherwise(F.rpad(fraction, 9, "0").cast("long"))
    return F.when(ts.isNotNull(), F.unix_seconds(ts) * F.lit(1_000_000_000) + nanos)


def utc(value: str | dt.datetime) -> dt.datetime:
    """A timezone-aware UTC datetime from 'YYYY-MM-DD HH:MM:SS' or a datetime."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    return dt.datetime.fromisoformat(value).replace(tzinfo=dt.timezone.utc)


def ts_lit(value: str | dt.datetime) -> Column:
    """A timestamp literal for a UTC instant."""
    return F.lit(utc(value)).cast("timestamp")


def within_days(ts: Column, as_of: str | dt.datetime, days: int | None) -> Column:
    """as_of - days <= ts <= as_of; ``days`` None or <= 0 keeps all history up to as_of."""
    upper = ts <= ts_lit(as_of)
    if days is None or days <= 0:
        return upper
    return (ts >= ts_lit(utc(as_of) - dt.timedelta(days=days))) & upper


def within(ts: Column, as_of: str | dt.datetime, span: dt.timedelta) -> Column:
    return (ts >= ts_lit(utc(as_of) - span)) & (ts <= ts_lit(as_of))


GO_DURATION_PATTERN = r"^(\d+(\.\d+)?(h|ms|m|s|us|µs|μs|ns))+$"

# Nanoseconds per Go duration unit.
GO_DURATION_UNITS_NS = {
    "h": 3_600_000_000_000,
    "m": 60_000_000_000,
    "s": 1_000_000_000,
    "ms": 1_000_000,
    "us": 1_000,
    "µs": 1_000,
    "μs": 1_000,
    "ns": 1,
}


def is_go_duration(text: Column) -> Column:
    t = F.trim(text)
    return t.rlike(GO_DURATION_PATTERN) | (t == "0")


def go_duration_ms(text: Column) -> Column:
    """Whole milliseconds (rounded down) of a Go duration such as 1h2m3.5s or 812µs.

    Null when the text is not a duration.  Arithmetic is exact (decimal).
    """
    trimmed = F.trim(text)
    terms = F.regexp_extract_all(trimmed, F.lit(r"(\d+(?:\.\d+)?(?:h|ms|m|s|us|µs|μs|ns))"), 1)
    factor = F.create_map(*[x for u, f in GO_DURATION_UNITS_NS.items() for x in (F.lit(u), F.lit(f))])
    total_ns = F.aggregate(
        terms,
        F.lit(0).cast("decimal(38,9)"),
        lambda acc, t: (
            acc
            + F.regexp_extract(t, r"^(\d+(?:\.\d+)?)", 1).cast("decimal(38,9)")
            * factor[F.regexp_extract(t, r"(h|ms|m|s|us|µs|μs|ns)$", 1)].cast("decimal(20,0)")
        ).cast("decimal(38,9)"),
    )
    return F.when(is_go_duration(text), F.floor(total_ns / F.lit(1_000_000)).cast("long"))


def round_half_up(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """numerator / denominator rounded half up, computed in exact decimals."""
    q = numerator.cast("decimal(38,0)") / denominator.cast("decimal(38,0)")
    return F.round(q, scale).cast("double")
