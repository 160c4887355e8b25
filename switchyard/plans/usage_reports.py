"""Usage reporting jobs over the usage feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.operators import reports, usage
from switchyard.sources.tables import load

# The instant reports are computed for; it replaces every read of a clock.
REPORT_AS_OF = "2026-12-01 00:00:00"
# Dates of the daily-statistics range report, both inclusive.
RANGE_START, RANGE_END = "2026-11-10", "2026-11-20"


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "usage_feed")


def usage_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.usage_totals(_feed(spark, tables_dir), REPORT_AS_OF, 30)


def usage_by_key_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.usage_by_key_model(_feed(spark, tables_dir), REPORT_AS_OF, 30)


def usage_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.usage_by_day(_feed(spark, tables_dir), REPORT_AS_OF, 30)


def usage_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.usage_by_hour(_feed(spark, tables_dir), REPORT_AS_OF, 30)


def daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_stats(_feed(spark, tables_dir))


def daily_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_consumption(_feed(spark, tables_dir), REPORT_AS_OF, 30)


def hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_traffic(_feed(spark, tables_dir), REPORT_AS_OF, 24)


def tokens_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tokens_by_model(_feed(spark, tables_dir), REPORT_AS_OF, 7)


def success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.success_rate(_feed(spark, tables_dir), REPORT_AS_OF, 7)


def top_api_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_api_keys(_feed(spark, tables_dir), REPORT_AS_OF, 7, 10)


def recent_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.recent_details(_feed(spark, tables_dir), REPORT_AS_OF, 30, 1000)


def daily_stats_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = reports.daily_stats(_feed(spark, tables_dir))
    return reports.daily_stats_between(daily, RANGE_START, RANGE_END)


def read_usage_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat 13-column history of the last 30 days."""
    from switchyard.functions.timefmt import within_days
    from pyspark.sql import functions as F

    flat = usage.usage_records(_feed(spark, tables_dir))
    return flat.filter(within_days(F.col("requested_at"), REPORT_AS_OF, 30))


def normalize_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.normalize_usage(_feed(spark, tables_dir))


def stats_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.stats_view(_feed(spark, tables_dir))


def account_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.account_tokens(_feed(spark, tables_dir))


def audit_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.audit_tokens(_feed(spark, tables_dir))


def latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latency_report(_feed(spark, tables_dir))


def failover_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that needed several attempts, from the first outcome of each attempt; image-tool rows are no attempts."""
    attempts = _feed(spark, tables_dir).filter(F.coalesce(F.col("model") != usage.IMAGE_TOOL_MODEL, F.lit(True)))
    return reports.failover_report(usage.first_outcomes(attempts))
