"""Usage reports against reference SQL run by DuckDB over the same tables."""

import pytest

from switchyard.operators import reports
from switchyard.plans import usage_reports
from tests.helpers import duckdb_rows, normalized, spark_rows

CASES = [
    ("usage_totals", usage_reports.usage_totals, reports.USAGE_TOTALS_SQL),
    ("usage_by_day", usage_reports.usage_by_day, reports.USAGE_BY_DAY_SQL),
    ("usage_by_hour", usage_reports.usage_by_hour, reports.USAGE_BY_HOUR_SQL),
    ("daily_stats", usage_reports.daily_stats, reports.DAILY_STATS_SQL),
    ("tokens_by_model", usage_reports.tokens_by_model, reports.TOKENS_BY_MODEL_SQL),
    ("success_rate", usage_reports.success_rate, reports.SUCCESS_RATE_SQL),
    ("top_api_keys", usage_reports.top_api_keys, reports.TOP_API_KEYS_SQL),
    ("daily_consumption", usage_reports.daily_consumption, reports.DAILY_CONSUMPTION_SQL),
    ("hourly_traffic", usage_reports.hourly_traffic, reports.HOURLY_TRAFFIC_SQL),
    ("usage_by_key_model", usage_reports.usage_by_key_model, reports.USAGE_BY_KEY_MODEL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_report_matches_reference_sql(spark, small_tables, odd_tables, name, job, sql, which):
    tables = small_tables if which == "small" else odd_tables
    df = job(spark, tables)
    cols, expected = duckdb_rows(tables, sql)
    assert df.columns == cols
    assert normalized(spark_rows(df)) == normalized(expected)


def test_totals_on_empty_window_is_one_row_of_zeros(spark, small_tables):
    feed = spark.read.parquet(f"{small_tables}/usage_feed.parquet")
    out = reports.usage_totals(feed, "2000-01-01 00:00:00", 30).collect()
    assert [tuple(r) for r in out] == [(0, 0, 0, 0)]


def test_ordered_reports_keep_their_order(spark, small_tables):
    rows = usage_reports.tokens_by_model(spark, small_tables).collect()
    keys = [(-r["total_tokens"], r["model"]) for r in rows]
    assert keys == sorted(keys)
    ranks = [r["rank"] for r in usage_reports.top_api_keys(spark, small_tables).collect()]
    assert ranks == list(range(1, len(ranks) + 1))
