"""Plan checks: native jobs stay in the JVM, scans read only needed columns,
time filters reach the Parquet reader."""

import pytest

from switchyard.plans import health, logs, usage_reports

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        usage_reports.usage_totals, usage_reports.daily_stats, usage_reports.tokens_by_model, usage_reports.account_tokens,
        health.classify_failures, health.availability_at, health.recent_buckets, logs.read_app_logs, logs.read_request_logs,
    ],
    ids=lambda j: j.__name__,
)
def test_native_jobs_have_no_python(spark, small_tables, job):
    plan = _plan(job(spark, small_tables))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scans_are_pruned(spark, small_tables):
    plan = _plan(usage_reports.tokens_by_model(spark, small_tables))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "timestamp" in schema and "model" in schema and "tokens" in schema
    assert "api_key" not in schema and "response_headers" not in schema


def test_time_window_is_pushed_to_the_reader(spark, small_tables):
    plan = _plan(health.recent_buckets(spark, small_tables))
    pushed = [line for line in plan.split("\n") if "attempt_results" in line and "PushedFilters" in line]
    assert pushed and "GreaterThanOrEqual(ts" in pushed[0] and "LessThanOrEqual(ts" in pushed[0]


def test_aggregates_combine_before_the_shuffle(spark, small_tables):
    plan = _plan(usage_reports.daily_stats(spark, small_tables))
    assert "partial_count" in plan and "partial_sum" in plan
