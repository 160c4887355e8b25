"""Usage reports over a time window: totals, rollups, calendars and top-k.

Each report takes usage rows (the feed schema) and reads the request time
from the RFC 3339 ``timestamp``; rows without a parseable time are skipped.
All aggregates are hash aggregates with a map-side partial step, so a very
busy key costs one partial row per task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchyard.functions.text import blank
from switchyard.functions.timefmt import round_half_up, utc, within, within_days
from switchyard.functions.usage import usage_failed, with_requested_at


def _windowed(usage: DataFrame, as_of, days: int | None) -> DataFrame:
    rows = with_requested_at(usage)
    return rows.filter(within_days(F.col("requested_at"), as_of, days))


def _tokens():
    return F.coalesce(F.sum(F.col("tokens.total_tokens")), F.lit(0)).cast("long")


def usage_totals(usage: DataFrame, as_of, days: int | None = 30) -> DataFrame:
    """Requests, successes, failures and tokens; exactly one row (zeros when empty)."""
    failed = usage_failed()
    return _windowed(usage, as_of, days).agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(~failed).alias("success_count"),
        F.count_if(failed).alias("failure_count"),
        _tokens().alias("total_tokens"),
    )


def usage_by_key_model(usage: DataFrame, as_of, days: int | None = 30) -> DataFrame:
    """Requests and tokens per (api_key, model) plus a subtotal row per key."""
    rolled = (
        _windowed(usage, as_of, days)
        .rollup("api_key", "model")
        .agg(F.count(F.lit(1)).alias("requests"), _tokens().alias("tokens"), F.grouping_id().alias("_g"))
    )
    return rolled.filter(F.col("_g") < 3).select(
        "api_key",
        F.when(F.col("_g") == 0, F.col("model")).alias("model"),
        (F.col("_g") == 1).alias("is_subtotal"),
        "requests",
        "tokens",
    )


def usage_by_day(usage: DataFrame, as_of, days: int | None = 30) -> DataFrame:
    """Requests and tokens per UTC calendar day ('YYYY-MM-DD'); empty days absent."""
    return (
        _windowed(usage, as_of, days)
        .groupBy(F.date_format("requested_at", "yyyy-MM-dd").alias("day"))
        .agg(F.count(F.lit(1)).alias("requests"), _tokens().alias("tokens"))
    )


def usage_by_hour(usage: DataFrame, as_of, days: int | None = 30) -> DataFrame:
    """Requests and tokens per hour of day '00'-'23', pooled across days."""
    return (
        _windowed(usage, as_of, days)
        .groupBy(F.date_format("requested_at", "HH").alias("hour"))
        .agg(F.count(F.lit(1)).alias("requests"), _tokens().alias("tokens"))
    )


def daily_stats(usage: DataFrame) -> DataFrame:
    """Three request counts and five token sums per (date, api_key, model, provider)."""
    failed = usage_failed()
    t = F.col("tokens")

    def total(name: str):
        return F.coalesce(F.sum(t[name]), F.lit(0)).cast("long").alias(name)

    return (
        with_requested_at(usage)
        .groupBy(F.to_date("requested_at").alias("stat_date"), "api_key", "model", "provider")
        .agg(
            F.count(F.lit(1)).alias("total_requests"),
            F.count_if(~failed).alias("success_requests"),
            F.count_if(failed).alias("failed_requests"),
            total("total_tokens"),
            total("input_tokens"),
            total("output_tokens"),
            total("reasoning_tokens"),
            total("cached_tokens"),
        )
    )


def daily_consumption(usage: DataFrame, as_of, days: int | None = 30) -> DataFrame:
    """Requests, tokens and mean tokens per request per day, newest first."""
    agg = (
        _windowed(usage, as_of, days)
        .groupBy(F.to_date("requested_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("requests"), _tokens().alias("tokens"))
    )
    return agg.select(
        "day", "requests", "tokens", round_half_up(F.col("tokens"), F.col("requests")).alias("avg_tokens")
    ).orderBy(F.col("day").desc())


def hourly_traffic(usage: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Requests and tokens per hour of day over the last ``hours`` hours."""
    rows = with_requested_at(usage).filter(within(F.col("requested_at"), as_of, dt.timedelta(hours=hours)))
    return (
        rows.groupBy(F.date_format("requested_at", "HH").alias("hour"))
        .agg(F.count(F.lit(1)).alias("requests"), _tokens().alias("tokens"))
        .orderBy("hour")
    )


def tokens_by_model(usage: DataFrame, as_of, days: int | None = 7) -> DataFrame:
    """Requests and total, input, output and reasoning tokens per model, largest first."""
    t = F.col("tokens")

    def total(name: str):
        return F.coalesce(F.sum(t[name]), F.lit(0)).cast("long").alias(name)

    return (
        _windowed(usage, as_of, days)
        .groupBy("model")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            total("total_tokens"),
            total("input_tokens"),
            total("output_tokens"),
            total("reasoning_tokens"),
        )
        .orderBy(F.col("total_tokens").desc(), F.col("model").asc())
    )


def success_rate(usage: DataFrame, as_of, days: int | None = 7) -> DataFrame:
    """Requests, successes, failures and percent success per model, busiest first."""
    failed = usage_failed()
    agg = (
        _windowed(usage, as_of, days)
        .groupBy("model")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(~failed).alias("successes"),
            F.count_if(failed).alias("failures"),
        )
    )
    return agg.select(
        "model",
        "requests",
        "successes",
        "failures",
        round_half_up(F.col("successes") * 100, F.col("requests")).alias("success_rate"),
    ).orderBy(F.col("requests").desc(), F.col("model").asc())


def top_api_keys(usage: DataFrame, as_of, days: int | None = 7, k: int = 10) -> DataFrame:
    """The k keys with the most tokens (ties by key), with request and failure counts.

    The limit is the feature here: a top-k sort keeps k rows per task before
    the final merge, so no task holds more than k candidates.
    """
    failed = usage_failed()
    per_key = (
        _windowed(usage, as_of, days)
        .groupBy("api_key")
        .agg(_tokens().alias("tokens"), F.count(F.lit(1)).alias("requests"), F.count_if(failed).alias("failures"))
    )
    top = per_key.orderBy(F.col("tokens").desc(), F.col("api_key").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("tokens").desc(), F.col("api_key").asc()))
    return top.select(rank.cast("int").alias("rank"), "api_key", "tokens", "requests", "failures")


def recent_details(usage: DataFrame, as_of, days: int | None = 30, k: int = 1000) -> DataFrame:
    """The newest k records overall, as stored (ties: attempt_id, then received_at, descending)."""
    rows = _windowed(usage, as_of, days)
    return (
        rows.orderBy(F.col("requested_at").desc(), F.col("attempt_id").desc(), F.col("received_at").desc())
        .limit(k)
        .select(
            "requested_at", "attempt_id", "api_key", "model", "source", "auth_index",
            "failed", "latency_ms", F.col("tokens.total_tokens").alias("total_tokens"),
        )
    )


def daily_stats_between(daily: DataFrame, start, end) -> DataFrame:
    """Daily rows with start <= stat_date <= end, newest date then most tokens first."""
    s = utc(start).date() if not isinstance(start, dt.date) or isinstance(start, dt.datetime) else start
    e = utc(end).date() if not isinstance(end, dt.date) or isinstance(end, dt.datetime) else end
    return (
        daily.filter(F.col("stat_date").between(F.lit(s), F.lit(e)))
        .select(
            "stat_date", "api_key", "model", "provider", "total_requests", "success_requests",
            "failed_requests", "total_tokens",
        )
        .orderBy(
            F.col("stat_date").desc(), F.col("total_tokens").desc(), F.col("api_key").asc(),
            F.col("model").asc(), F.col("provider").asc(),
        )
    )



def latency_report(usage: DataFrame) -> DataFrame:
    """Response time and time to first token of successful requests per UTC day, provider and model.

    A percentile p of n values is the one at position ceil(p * n / 100).  Values
    are counted before they are ranked, so a busy model's rows are never sorted
    one by one.
    """
    key = ["day", "provider", "model"]
    rows = with_requested_at(usage).filter(F.col("requested_at").isNotNull() & ~usage_failed())
    rows = rows.select(F.to_date("requested_at").alias("day"), "provider", "model", "latency_ms", "ttft_ms")
    measures = F.array(
        F.struct(F.lit("latency").alias("measure"), F.greatest("latency_ms", F.lit(0)).alias("value")),
        F.struct(F.lit("ttft").alias("measure"), F.when(F.col("ttft_ms") > 0, F.col("ttft_ms")).alias("value")),
    )
    counts = rows.select(*key, F.inline(measures)).groupBy(*key, "measure", "value").agg(F.count("*").alias("n"))
    by_measure = Window.partitionBy(*key, "measure")
    known = F.when(F.col("value").isNotNull(), F.col("n"))
    upto = F.sum(known).over(by_measure.orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.withColumn("upto", upto).withColumn("total", F.sum(known).over(by_measure))

    def percentile(measure: str, p: int) -> Column:
        reached = (F.col("measure") == measure) & (F.col("upto") * 100 >= F.col("total") * p)
        return F.min(F.when(reached, F.col("value"))).cast("long").alias(f"{measure}_p{p}")

    requests = F.sum(F.when(F.col("measure") == "latency", F.col("n"))).alias("requests")
    return ranked.groupBy(*key).agg(requests, *(percentile(m, p) for m in ("latency", "ttft") for p in (50, 95, 99)))


def failover_report(attempts: DataFrame) -> DataFrame:
    """Requests that took several upstream attempts: what was tried, whether it helped, and what was lost.

    ``attempts`` has one row per attempt_id.  Rows with a blank request_id are left out.
    """
    failed = F.coalesce(usage_failed(), F.lit(False))
    lost = lambda c: F.sum(F.when(failed, F.greatest(F.coalesce(c, F.lit(0)), F.lit(0))).otherwise(0)).cast("long")
    ordered = F.sort_array(F.collect_list(F.struct("received_at", "attempt_id", "provider", failed.alias("failed"))))
    account = F.when(~blank(F.col("auth_index")), F.col("auth_index"))
    report = attempts.filter(~blank(F.col("request_id"))).groupBy("request_id").agg(
        F.count("*").alias("attempts"),
        F.count_if(failed).alias("failures"),
        ordered.alias("_tried"),
        F.count_distinct(account).alias("accounts"),
        lost(F.col("latency_ms")).alias("lost_ms"),
        F.sum(F.when(failed, F.col("tokens.total_tokens")).otherwise(0)).cast("long").alias("lost_tokens"),
    )
    recovered = ~F.element_at("_tried", -1)["failed"] & (F.col("failures") > 0)
    return report.filter("attempts > 1").select(
        "request_id", "attempts", "failures", F.transform("_tried", lambda a: a["provider"]).alias("providers"),
        "accounts", recovered.alias("recovered"), "lost_ms", F.coalesce("lost_tokens", F.lit(0)).cast("long").alias("lost_tokens"),
    )


# Reference SQL (DuckDB dialect, UTC session) stating what the reports
# return over a ``usage_feed`` view; the test suite compares the Spark jobs
# with these.  Report instant 2026-12-01 00:00:00 UTC.
USAGE_WINDOW_SQL = r"""
WITH u AS (
  SELECT *,
    CASE WHEN regexp_matches(timestamp, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
         THEN try_cast(timestamp AS TIMESTAMPTZ) END AS requested_at,
    (coalesce(failed, false) OR coalesce(fail.status_code >= 400, false)) AS is_failed
  FROM usage_feed
)
"""

USAGE_TOTALS_SQL = USAGE_WINDOW_SQL + r"""
SELECT count(*)::BIGINT AS total_requests,
       count(*) FILTER (WHERE NOT is_failed)::BIGINT AS success_count,
       count(*) FILTER (WHERE is_failed)::BIGINT AS failure_count,
       coalesce(sum(tokens.total_tokens), 0)::BIGINT AS total_tokens
FROM u
WHERE requested_at BETWEEN TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 30 DAY AND TIMESTAMPTZ '2026-12-01 00:00:00+00'
"""

USAGE_BY_DAY_SQL = USAGE_WINDOW_SQL + r"""
SELECT strftime(requested_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS day, count(*)::BIGINT AS requests,
       coalesce(sum(tokens.total_tokens), 0)::BIGINT AS tokens
FROM u
WHERE requested_at BETWEEN TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 30 DAY AND TIMESTAMPTZ '2026-12-01 00:00:00+00'
GROUP BY 1
"""

USAGE_BY_HOUR_SQL = USAGE_WINDOW_SQL + r"""
SELECT strftime(requested_at AT TIME ZONE 'UTC', '%H') AS hour, count(*)::BIGINT AS requests,
       coalesce(sum(tokens.total_tokens), 0)::BIGINT AS tokens
FROM u
WHERE requested_at BETWEEN TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 30 DAY AND TIMESTAMPTZ '2026-12-01 00:00:00+00'
GROUP BY 1
"""

DAILY_STATS_SQL = USAGE_WINDOW_SQL + r"""
SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS stat_date, api_key, model, provider,
       count(*)::BIGINT AS total_requests,
       count(*) FILTER (WHERE NOT is_failed)::BIGINT AS success_requests,
       count(*) FILTER (WHERE is_failed)::BIGINT AS failed_requests,
       coalesce(sum(tokens.total_tokens), 0)::BIGINT AS total_tokens,
       coalesce(sum(tokens.input_tokens), 0)::BIGINT AS input_tokens,
       coalesce(sum(tokens.output_tokens), 0)::BIGINT AS output_tokens,
       coalesce(sum(tokens.reasoning_tokens), 0)::BIGINT AS reasoning_tokens,
       coalesce(sum(tokens.cached_tokens), 0)::BIGINT AS cached_tokens
FROM u WHERE requested_at IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

TOKENS_BY_MODEL_SQL = USAGE_WINDOW_SQL + r"""
SELECT model, count(*)::BIGINT AS requests,
       coalesce(sum(tokens.total_tokens), 0)::BIGINT AS total_tokens,
       coalesce(sum(tokens.input_tokens), 0)::BIGINT AS input_tokens,
       coalesce(sum(tokens.output_tokens), 0)::BIGINT AS output_tokens,
       coalesce(sum(tokens.reasoning_tokens), 0)::BIGINT AS reasoning_tokens
FROM u
WHERE requested_at BETWEEN TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 7 DAY AND TIMESTAMPTZ '2026-12-01 00:00:00+00'
GROUP BY model ORDER BY total_tokens DESC, model
"""

SUCCESS_RATE_SQL = USAGE_WINDOW_SQL + r"""
SELECT model, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE NOT is_failed)::BIGINT AS successes,
       count(*) FILTER (WHERE is_failed)::BIGINT AS failures,
       round(100.0 * count(*) FILTER (WHERE NOT is_failed)::DECIMAL(38, 6) / count(*), 2)::DOUBLE AS success_rate
FROM u
WHERE requested_at BETWEEN TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 7 DAY AND TIMESTAMPTZ '2026-12-01 00:00:00+00'
GROUP BY model ORDER BY requests DESC, model
"""

TOP_API_KEYS_SQL = USAGE_WINDOW_SQL + r"""
SELECT row_number() OVER (ORDER BY tokens DESC, api_key)::INTEGER AS rank, api_key, tokens, requests, failures
FROM (
  SELECT api_key, coalesce(sum(tokens.total_tokens), 0)::BIGINT AS tokens, count(*)::BIGINT AS requests,
         count(*) FILTER (WHERE is_failed)::BIGINT AS failures
  FROM u
  WHERE requested_at BETWEEN TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 7 DAY AND TIMESTAMPTZ '2026-12-01 00:00:00+00'
  GROUP BY api_key
) ORDER BY tokens DESC, api_key LIMIT 10
"""

DAILY_CONSUMPTION_SQL = USAGE_WINDOW_SQL + r"""
SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS requests,
       coalesce(sum(tokens.total_tokens), 0)::BIGINT AS tokens,
       round(coalesce(sum(tokens.total_tokens), 0)::DECIMAL(38, 6) / count(*), 2)::DOUBLE AS avg_tokens
FROM u
WHERE requested_at BETWEEN TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 30 DAY AND TIMESTAMPTZ '2026-12-01 00:00:00+00'
GROUP BY 1 ORDER BY day DESC
"""

HOURLY_TRAFFIC_SQL = USAGE_WINDOW_SQL + r"""
SELECT strftime(requested_at AT TIME ZONE 'UTC', '%H') AS hour, count(*)::BIGINT AS requests,
       coalesce(sum(tokens.total_tokens), 0)::BIGINT AS tokens
FROM u
WHERE requested_at BETWEEN TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 24 HOUR AND TIMESTAMPTZ '2026-12-01 00:00:00+00'
GROUP BY 1 ORDER BY hour
"""

USAGE_BY_KEY_MODEL_SQL = USAGE_WINDOW_SQL + r"""
SELECT api_key, model, false AS is_subtotal, count(*)::BIGINT AS requests, coalesce(sum(tokens.total_tokens), 0)::BIGINT AS tokens
FROM u
WHERE requested_at BETWEEN TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 30 DAY AND TIMESTAMPTZ '2026-12-01 00:00:00+00'
GROUP BY api_key, model
UNION ALL
SELECT api_key, NULL AS model, true AS is_subtotal, count(*)::BIGINT, coalesce(sum(tokens.total_tokens), 0)::BIGINT
FROM u
WHERE requested_at BETWEEN TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 30 DAY AND TIMESTAMPTZ '2026-12-01 00:00:00+00'
GROUP BY api_key
"""

LATENCY_REPORT_SQL = r"""
WITH ok AS (
    SELECT CAST(CAST(timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS day, provider, model,
           greatest(latency_ms, 0) AS latency, CASE WHEN ttft_ms > 0 THEN ttft_ms END AS ttft
    FROM usage_feed
    WHERE regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
      AND TRY_CAST(timestamp AS TIMESTAMPTZ) IS NOT NULL
      AND NOT (coalesce(failed, false) OR coalesce(fail.status_code >= 400, false))
), lists AS (
    SELECT day, provider, model, count(*) AS requests, list_sort(list(latency) FILTER (latency IS NOT NULL)) AS l,
           list_sort(coalesce(list(ttft) FILTER (ttft IS NOT NULL), [])) AS t
    FROM ok GROUP BY ALL
)
SELECT day, provider, model, requests,
       l[(50 * len(l) + 99) // 100] AS latency_p50, l[(95 * len(l) + 99) // 100] AS latency_p95, l[(99 * len(l) + 99) // 100] AS latency_p99,
       t[(50 * len(t) + 99) // 100] AS ttft_p50, t[(95 * len(t) + 99) // 100] AS ttft_p95, t[(99 * len(t) + 99) // 100] AS ttft_p99
FROM lists
"""

FAILOVER_REPORT_SQL = r"""
WITH outcomes AS (
    SELECT * FROM usage_feed WHERE coalesce(model <> 'orion-image-1', true)
    QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY received_at, timestamp) = 1
), judged AS (
    SELECT *, coalesce(failed, false) OR coalesce(fail.status_code >= 400, false) AS bad FROM outcomes WHERE trim(request_id) <> ''
)
SELECT request_id, count(*) AS attempts, count(*) FILTER (bad) AS failures,
       list(provider ORDER BY received_at, attempt_id) AS providers,
       count(DISTINCT nullif(trim(auth_index), '')) AS accounts,
       NOT last(bad ORDER BY received_at, attempt_id) AND bool_or(bad) AS recovered,
       CAST(sum(CASE WHEN bad THEN greatest(coalesce(latency_ms, 0), 0) ELSE 0 END) AS BIGINT) AS lost_ms,
       CAST(sum(CASE WHEN bad THEN coalesce(tokens.total_tokens, 0) ELSE 0 END) AS BIGINT) AS lost_tokens
FROM judged GROUP BY request_id HAVING count(*) > 1
"""
