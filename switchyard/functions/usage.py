"""Expressions over usage records: failure flag, time, reporting totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.functions.text import blank
from switchyard.functions.timefmt import parse_rfc3339, rfc3339_nanos


def failed_flag(df_failed: Column, status: Column) -> Column:
    """A record failed when flagged, or when its status code is 400 or more."""
    return F.coalesce(df_failed, F.lit(False)) | F.coalesce(status >= 400, F.lit(False))


def usage_failed() -> Column:
    return failed_flag(F.col("failed"), F.col("fail.status_code"))


def with_requested_at(usage: DataFrame, keep_unparsed: bool = False) -> DataFrame:
    """Adds ``requested_at`` (UTC instant of the RFC 3339 ``timestamp``).

    Rows whose timestamp is null, empty or unparseable are dropped unless
    ``keep_unparsed`` is set.
    """
    out = usage.withColumn("requested_at", parse_rfc3339(F.col("timestamp")))
    return out if keep_unparsed else out.filter(F.col("requested_at").isNotNull())


def with_requested_nanos(usage: DataFrame) -> DataFrame:
    return usage.withColumn("requested_ns", rfc3339_nanos(F.col("timestamp")))


def report_key() -> Column:
    """Reporting key: API key, else 'METHOD path', else provider, else 'unknown'."""
    return (
        F.when(~blank(F.col("api_key")), F.col("api_key"))
        .when(~blank(F.col("endpoint")), F.col("endpoint"))
        .when(~blank(F.col("provider")), F.col("provider"))
        .otherwise(F.lit("unknown"))
    )


def report_tokens() -> Column:
    """Total used by reports: total, else input + output + reasoning, else cached."""
    t = F.col("tokens")
    total = F.coalesce(t["total_tokens"], F.lit(0))
    parts = (
        F.coalesce(t["input_tokens"], F.lit(0))
        + F.coalesce(t["output_tokens"], F.lit(0))
        + F.coalesce(t["reasoning_tokens"], F.lit(0))
    )
    return (
        F.when(total > 0, total)
        .when(parts != 0, parts)
        .otherwise(F.coalesce(t["cached_tokens"], F.lit(0)))
    )
