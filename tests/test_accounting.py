"""Token accounting vectors and invariants."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from switchyard.operators.usage import account_tokens, audit_tokens

TOKENS = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("input_tokens", "output_tokens", "reasoning_tokens", "cached_tokens", "cache_read_tokens")]
    + [T.StructField("cache_read_tokens_present", T.BooleanType())]
    + [T.StructField(n, T.LongType()) for n in ("cache_creation_tokens", "total_tokens")]
)
BREAKDOWN = T.StructType(
    [
        T.StructField("schema_version", T.IntegerType()),
        T.StructField("quality", T.StringType()),
        T.StructField("total_tokens", T.LongType()),
        T.StructField("unclassified_tokens", T.LongType()),
        T.StructField("input", T.StructType([T.StructField(n, T.LongType()) for n in ("total_tokens", "uncached_tokens", "cache_read_tokens", "cache_write_tokens")])),
        T.StructField("output", T.StructType([T.StructField(n, T.LongType()) for n in ("total_tokens", "non_reasoning_tokens", "reasoning_tokens")])),
    ]
)
SCHEMA = T.StructType(
    [
        T.StructField("attempt_id", T.StringType()),
        T.StructField("provider", T.StringType()),
        T.StructField("executor_type", T.StringType()),
        T.StructField("tokens", TOKENS),
        T.StructField("token_breakdown", BREAKDOWN),
    ]
)


def row(aid, provider, i, cr, cw, o, r, t, breakdown=None):
    return (aid, provider, "", (i, o, r, cr, cr, True, cw, t), breakdown)


def test_rule_vectors(spark):
    rows = [
        row("subset", "codex", 100, 40, 10, 30, 12, 130),
        row("independent", "claude", 30, 7, 13, 5, 0, 55),
        row("separate", "gemini", 20, 5, 0, 7, 3, 30),
        row("subset_bad", "codex", 10, 4, 0, 3, 1, 20),
        row("openai_derive", "openai", 100, 40, 10, 30, 12, 0),
        row("gemini_derive", "gemini", 100, 40, 10, 30, 12, 0),
        row("anthropic_derive", "anthropic", 100, 40, 10, 30, 12, 0),
        row("unknown", "mystery", 0, 7, 0, 0, 12, 0),
        row("gemini_reasoning_only", "gemini", 0, 0, 0, 0, 12, 0),
    ]
    out = {r["attempt_id"]: r for r in account_tokens(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out["subset"]["uncached_input_tokens"] == 50 and out["subset"]["plain_output_tokens"] == 18
    assert out["subset"]["total_tokens"] == 130 and out["subset"]["quality"] == "complete"
    ind = out["independent"]
    assert ind["uncached_input_tokens"] + ind["cache_read_tokens"] + ind["cache_write_tokens"] == 50
    assert ind["total_tokens"] == 55
    assert out["separate"]["plain_output_tokens"] + out["separate"]["reasoning_tokens"] == 10
    assert out["separate"]["total_tokens"] == 30
    assert out["subset_bad"]["quality"] == "inconsistent" and out["subset_bad"]["unclassified_tokens"] == 20
    assert [out[k]["total_tokens"] for k in ("openai_derive", "gemini_derive", "anthropic_derive")] == [130, 142, 192]
    assert out["unknown"]["quality"] == "unclassified" and out["unknown"]["total_tokens"] == 19
    assert out["gemini_reasoning_only"]["quality"] == "complete" and out["gemini_reasoning_only"]["total_tokens"] == 12


def test_buckets_add_up_for_complete_rows(spark, small_tables):
    feed = spark.read.parquet(f"{small_tables}/usage_feed.parquet")
    out = account_tokens(feed)
    parts = (
        F.col("uncached_input_tokens") + F.col("cache_read_tokens") + F.col("cache_write_tokens")
        + F.col("plain_output_tokens") + F.col("reasoning_tokens") + F.col("unclassified_tokens")
    )
    assert out.filter((F.col("quality") == "complete") & (parts != F.col("total_tokens"))).count() == 0
    assert out.count() == feed.count()


def test_valid_breakdown_is_kept_and_audit_flags_broken_ones(spark):
    good = (2, "complete", 10, 0, (6, 4, 2, 0), (4, 3, 1))
    broken = (2, "complete", 11, 0, (6, 4, 1, 0), (4, 3, 1))
    rows = [
        ("kept", "claude", "", (1, 1, 0, 0, 0, True, 0, 2), good),
        ("broken", "claude", "", (1, 1, 0, 0, 0, True, 0, 2), broken),
        ("old", "claude", "", (1, 1, 0, 0, 0, True, 0, 2), (0, "", 0, 0, (0, 0, 0, 0), (0, 0, 0))),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    out = {r["attempt_id"]: r for r in account_tokens(df).collect()}
    assert out["kept"]["total_tokens"] == 10 and out["kept"]["uncached_input_tokens"] == 4
    checks = sorted((r["attempt_id"], r["check"]) for r in audit_tokens(df).collect())
    assert checks == [("broken", "input_sum"), ("broken", "total_sum")]
