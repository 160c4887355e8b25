"""Per-record usage transformations: defaults, reporting view, token accounting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from switchyard.functions.text import mask_stored_key, or_unknown, stored_or_unknown, trim_ws
from switchyard.functions.usage import report_key, report_tokens, usage_failed, with_requested_at


# The image tool whose usage rows are reported apart from the primary record.
IMAGE_TOOL_MODEL = "orion-image-1"


def first_outcomes(usage: DataFrame) -> DataFrame:
    """One row per attempt_id: the earliest received, then the smallest timestamp text and values."""
    # Every column takes part in the tie-break; maps are compared as JSON text.
    rest = [
        F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, MapType) else F.col(f.name)
        for f in usage.schema.fields
        if f.name not in ("attempt_id", "received_at", "timestamp")
    ]
    return usage.groupBy("attempt_id").agg(F.min(F.struct("received_at", "timestamp", *rest)).alias("best")).select("attempt_id", "best.*")


def normalize_usage(usage: DataFrame) -> DataFrame:
    """Fill defaults: blank names become 'unknown', alias falls back to the model,
    tier to 'default'; a failure is flagged or has status >= 400, and every
    record gets a status code (200, the failure's own code, else 500)."""
    status = F.col("fail.status_code")
    failed = usage_failed()
    model = or_unknown(F.col("model"))
    alias = trim_ws(F.col("alias"))
    tier = trim_ws(F.col("service_tier"))
    return usage.select(
        "attempt_id",
        "request_id",
        or_unknown(F.col("provider")).alias("provider"),
        model.alias("model"),
        or_unknown(F.col("executor_type")).alias("executor_type"),
        or_unknown(F.col("auth_type")).alias("auth_type"),
        F.when(alias.isNull() | (alias == ""), model).otherwise(alias).alias("alias"),
        F.when(tier.isNull() | (tier == ""), F.lit("default")).otherwise(tier).alias("service_tier"),
        failed.alias("failed"),
        F.when(failed & F.coalesce(status >= 400, F.lit(False)), status)
        .when(failed, F.lit(500))
        .otherwise(F.lit(200))
        .cast("int")
        .alias("status_code"),
    )


def stats_view(usage: DataFrame) -> DataFrame:
    """Reporting view of each record: its report key, the token total that
    reports use, the failure flag and a latency floored at zero."""
    return usage.select(
        "attempt_id",
        report_key().alias("report_key"),
        stored_or_unknown(F.col("model")).alias("model"),
        report_tokens().cast("long").alias("tokens"),
        usage_failed().alias("failed"),
        F.greatest(F.coalesce(F.col("latency_ms"), F.lit(0)), F.lit(0)).cast("long").alias("latency_ms"),
    )


FLAT_COLUMNS = (
    "provider",
    "model",
    "api_key",
    "source",
    "auth_id",
    "auth_index",
    "requested_at",
    "failed",
    "input_tokens",
    "output_tokens",
    "reasoning_tokens",
    "cached_tokens",
    "total_tokens",
)


def usage_records(usage: DataFrame, mask_keys: bool = False) -> DataFrame:
    """The flat 13-column stored form of usage rows with a parseable time.

    With ``mask_keys`` the client key is masked and a SHA-256 fingerprint of
    the raw key is kept, so keys whose masks collide stay apart.
    """
    t = F.col("tokens")
    rows = with_requested_at(usage)
    out = rows.select(
        F.col("provider"),
        F.col("model"),
        (mask_stored_key(F.col("api_key")) if mask_keys else F.col("api_key")).alias("api_key"),
        F.col("source"),
        F.lit(None).cast("string").alias("auth_id"),
        F.col("auth_index"),
        F.col("requested_at"),
        usage_failed().alias("failed"),
        t["input_tokens"].alias("input_tokens"),
        t["output_tokens"].alias("output_tokens"),
        t["reasoning_tokens"].alias("reasoning_tokens"),
        t["cached_tokens"].alias("cached_tokens"),
        t["total_tokens"].alias("total_tokens"),
        F.sha2(F.col("api_key"), 256).alias("key_fingerprint"),
    )
    return out if mask_keys else out.drop("key_fingerprint")


# Provider families and their counting conventions, matched by substring in
# this order on the lower-cased provider and executor names.
ACCOUNTING_RULES = (
    ("subset", ("openai-compat",)),
    ("independent", ("claude", "anthropic")),
    ("separate", ("gemini", "aistudio", "antigravity", "vertex", "interaction")),
    ("subset", ("openai", "codex", "xai", "grok", "kimi", "qwen", "deepseek", "openrouter")),
)


def accounting_rule(provider: Column, executor: Column) -> Column:
    p = F.lower(F.coalesce(provider, F.lit("")))
    e = F.lower(F.coalesce(executor, F.lit("")))
    expr = None
    for rule, markers in ACCOUNTING_RULES:
        cond = reduce(lambda a, b: a | b, [p.contains(m) | e.contains(m) for m in markers])
        expr = F.when(cond, F.lit(rule)) if expr is None else expr.when(cond, F.lit(rule))
    return expr.otherwise(F.lit("unknown"))


def _add(*cols: Column) -> Column:
    """Sum that yields null on overflow instead of failing the job."""
    return reduce(lambda a, b: F.try_add(a, b), cols)


def valid_breakdown(tb: Column) -> Column:
    """The stored breakdown is version 2, complete, non-negative and adds up."""
    i, o = tb["input"], tb["output"]
    parts = [
        tb["total_tokens"], tb["unclassified_tokens"], i["total_tokens"], i["uncached_tokens"],
        i["cache_read_tokens"], i["cache_write_tokens"], o["total_tokens"],
        o["non_reasoning_tokens"], o["reasoning_tokens"],
    ]
    nonneg = reduce(lambda a, b: a & b, [F.coalesce(c >= 0, F.lit(False)) for c in parts])
    return F.coalesce(
        (tb["schema_version"] == 2)
        & (tb["quality"] == "complete")
        & nonneg
        & (i["total_tokens"] == _add(i["uncached_tokens"], i["cache_read_tokens"], i["cache_write_tokens"]))
        & (o["total_tokens"] == _add(o["non_reasoning_tokens"], o["reasoning_tokens"]))
        & (tb["total_tokens"] == _add(i["total_tokens"], o["total_tokens"], tb["unclassified_tokens"]))
        & (tb["unclassified_tokens"] == 0),
        F.lit(False),
    )


def account_tokens(usage: DataFrame) -> DataFrame:
    """Split token counters into six disjoint buckets by the provider's rule.

    A stored breakdown that is already valid is kept.  Otherwise the rule
    (subset, independent, separate or unknown) gives the uncached input,
    plain output and expected total; a negative bucket or a reported total
    that disagrees makes the row 'inconsistent' with its whole total
    unclassified.  Unknown providers keep an unclassified total.
    """
    t = F.col("tokens")

    def z(c: Column) -> Column:
        return F.coalesce(c, F.lit(0)).cast("long")

    base = usage.select(
        "attempt_id",
        accounting_rule(F.col("provider"), F.col("executor_type")).alias("rule"),
        valid_breakdown(F.col("token_breakdown")).alias("_kept"),
        F.col("token_breakdown").alias("_tb"),
        z(t["input_tokens"]).alias("I"),
        z(t["output_tokens"]).alias("O"),
        z(t["reasoning_tokens"]).alias("R"),
        z(t["cache_read_tokens"]).alias("CR"),
        z(t["cache_creation_tokens"]).alias("CW"),
        z(t["total_tokens"]).alias("T"),
    )
    I, O, R, CR, CW, T = (F.col(c) for c in ("I", "O", "R", "CR", "CW", "T"))
    rule = F.col("rule")
    uncached = F.when(rule == "independent", I).otherwise(I - CR - CW)
    plain = F.when(rule == "subset", O - R).otherwise(O)
    expected = (
        F.when(rule == "independent", _add(I, CR, CW, O, R))
        .when(rule == "separate", _add(I, O, R))
        .otherwise(_add(I, O))
    )
    unknown_total = F.when(T != 0, T).otherwise(_add(F.greatest(I, _add(CR, CW)), F.greatest(O, R)))
    staged = base.select(
        "*",
        uncached.alias("u_in"),
        plain.alias("p_out"),
        expected.alias("expected"),
        unknown_total.alias("unknown_total"),
    )
    u_in, p_out, exp_ = F.col("u_in"), F.col("p_out"), F.col("expected")
    resolved = F.when(T == 0, exp_).otherwise(T)
    broken = (
        exp_.isNull()
        | (u_in < 0) | (p_out < 0) | (CR < 0) | (CW < 0) | (R < 0)
        | (resolved != exp_)
    )
    inconsistent_total = F.greatest(F.when(T > 0, T).otherwise(F.coalesce(exp_, F.lit(0))), F.lit(0))
    tb = F.col("_tb")
    zero = F.lit(0).cast("long")

    def pick(kept: Column, unknown: Column, bad: Column, good: Column) -> Column:
        return (
            F.when(F.col("_kept"), kept)
            .when(rule == "unknown", unknown)
            .when(broken, bad)
            .otherwise(good)
        ).cast("long")

    return staged.select(
        "attempt_id",
        "rule",
        F.when(F.col("_kept"), F.lit("complete"))
        .when(rule == "unknown", F.lit("unclassified"))
        .when(broken, F.lit("inconsistent"))
        .otherwise(F.lit("complete"))
        .alias("quality"),
        pick(tb["total_tokens"], F.col("unknown_total"), inconsistent_total, resolved).alias("total_tokens"),
        pick(tb["input"]["uncached_tokens"], zero, zero, u_in).alias("uncached_input_tokens"),
        pick(tb["input"]["cache_read_tokens"], zero, zero, CR).alias("cache_read_tokens"),
        pick(tb["input"]["cache_write_tokens"], zero, zero, CW).alias("cache_write_tokens"),
        pick(tb["output"]["non_reasoning_tokens"], zero, zero, p_out).alias("plain_output_tokens"),
        pick(tb["output"]["reasoning_tokens"], zero, zero, R).alias("reasoning_tokens"),
        pick(tb["unclassified_tokens"], F.col("unknown_total"), inconsistent_total, zero).alias(
            "unclassified_tokens"
        ),
    )


def audit_tokens(usage: DataFrame) -> DataFrame:
    """One row per (record, broken invariant) of stored breakdowns (version != 0)."""
    tb = F.col("token_breakdown")
    i, o = tb["input"], tb["output"]
    buckets = [
        tb["total_tokens"], tb["unclassified_tokens"], i["total_tokens"], i["uncached_tokens"],
        i["cache_read_tokens"], i["cache_write_tokens"], o["total_tokens"],
        o["non_reasoning_tokens"], o["reasoning_tokens"],
    ]
    checks = [
        ("version", tb["schema_version"] == 2),
        ("quality", tb["quality"].isin("complete", "inconsistent", "unclassified")),
        ("negative", reduce(lambda a, b: a & b, [F.coalesce(c >= 0, F.lit(True)) for c in buckets])),
        ("input_sum", i["total_tokens"] == _add(i["uncached_tokens"], i["cache_read_tokens"], i["cache_write_tokens"])),
        ("output_sum", o["total_tokens"] == _add(o["non_reasoning_tokens"], o["reasoning_tokens"])),
        ("total_sum", tb["total_tokens"] == _add(i["total_tokens"], o["total_tokens"], tb["unclassified_tokens"])),
        ("unclassified", (tb["quality"] != "complete") | (tb["unclassified_tokens"] == 0)),
    ]
    failed = F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in checks])
    return (
        usage.filter(F.coalesce(tb["schema_version"], F.lit(0)) != 0)
        .select("attempt_id", F.explode(F.array_compact(failed)).alias("check"))
    )


# Reference SQL (DuckDB dialect) for the per-record views over a ``usage_feed`` view.
NORMALIZE_USAGE_SQL = r"""
WITH u AS (
  SELECT *, (coalesce(failed, false) OR coalesce(fail.status_code >= 400, false)) AS f,
         regexp_replace(model, '^\s+|\s+$', '', 'g') AS m,
         regexp_replace(alias, '^\s+|\s+$', '', 'g') AS a,
         regexp_replace(service_tier, '^\s+|\s+$', '', 'g') AS t
  FROM usage_feed
)
SELECT attempt_id, request_id,
  CASE WHEN coalesce(regexp_replace(provider, '^\s+|\s+$', '', 'g'), '') = '' THEN 'unknown' ELSE regexp_replace(provider, '^\s+|\s+$', '', 'g') END AS provider,
  CASE WHEN coalesce(m, '') = '' THEN 'unknown' ELSE m END AS model,
  CASE WHEN coalesce(regexp_replace(executor_type, '^\s+|\s+$', '', 'g'), '') = '' THEN 'unknown' ELSE regexp_replace(executor_type, '^\s+|\s+$', '', 'g') END AS executor_type,
  CASE WHEN coalesce(regexp_replace(auth_type, '^\s+|\s+$', '', 'g'), '') = '' THEN 'unknown' ELSE regexp_replace(auth_type, '^\s+|\s+$', '', 'g') END AS auth_type,
  CASE WHEN coalesce(a, '') = '' THEN (CASE WHEN coalesce(m, '') = '' THEN 'unknown' ELSE m END) ELSE a END AS alias,
  CASE WHEN coalesce(t, '') = '' THEN 'default' ELSE t END AS service_tier,
  f AS failed,
  CAST(CASE WHEN f AND coalesce(fail.status_code >= 400, false) THEN fail.status_code WHEN f THEN 500 ELSE 200 END AS INTEGER) AS status_code
FROM u
"""

STATS_VIEW_SQL = r"""
SELECT attempt_id,
  CASE WHEN coalesce(trim(api_key), '') <> '' THEN api_key
       WHEN coalesce(trim(endpoint), '') <> '' THEN endpoint
       WHEN coalesce(trim(provider), '') <> '' THEN provider ELSE 'unknown' END AS report_key,
  CASE WHEN coalesce(trim(model), '') = '' THEN 'unknown' ELSE model END AS model,
  CAST(CASE WHEN coalesce(tokens.total_tokens, 0) > 0 THEN tokens.total_tokens
       WHEN coalesce(tokens.input_tokens, 0) + coalesce(tokens.output_tokens, 0) + coalesce(tokens.reasoning_tokens, 0) <> 0
       THEN coalesce(tokens.input_tokens, 0) + coalesce(tokens.output_tokens, 0) + coalesce(tokens.reasoning_tokens, 0)
       ELSE coalesce(tokens.cached_tokens, 0) END AS BIGINT) AS tokens,
  (coalesce(failed, false) OR coalesce(fail.status_code >= 400, false)) AS failed,
  CAST(greatest(coalesce(latency_ms, 0), 0) AS BIGINT) AS latency_ms
FROM usage_feed
"""
