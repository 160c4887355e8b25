"""Account health, capacity and catalogue jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from switchyard.functions.usage import with_requested_at
from switchyard.operators import catalog, health, limits
from switchyard.session import materialize, scratch_path
from switchyard.sources.tables import load

# Instant of the recent-activity buckets.
BUCKETS_AS_OF = "2026-11-30 18:05:00"
# Instant of account health and model capacity reports.
HEALTH_AS_OF = "2026-11-20 12:00:00"
# Snapshot instants compared by the state diff.
DIFF_OLD_AT, DIFF_NEW_AT = "2026-11-15 00:00:00", "2026-11-16 00:00:00"
# Day whose whole hours are the in-flight instants.
IN_FLIGHT_DAY = "2026-11-15 00:00:00"
# Alias configuration: (channel, alias, target), first definition wins.
MODEL_ALIASES = (
    ("claude", "sonnet", "lyra-sonnet-4"),
    ("claude", "Lyra-Sonnet-4", "lyra-sonnet-4-thinking"),
    ("codex", "orion-5-mini", "orion-5"),
    ("gemini", "flash", "vega-2.5-flash(low)"),
)
# Models hidden from reports, as '*' wildcards.
EXCLUDED_MODELS = ("orion-5-*", "*-flash", "kite-k2")
# Client-visible renames per channel: (channel, model, alias, fork).
EXPOSED_ALIASES = (
    ("claude", "lyra-sonnet-4", "sonnet", True),
    ("codex", "orion-5", "orion", False),
    ("gemini", "vega-2.5-pro", "vega-pro", True),
)


def classify_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.classify_failures(load(spark, tables_dir, "attempt_results"))


def retry_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.retry_delays(load(spark, tables_dir, "attempt_results"))


def cooldown_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state after each outcome; the derived intervals are written as a model-state table."""
    from switchyard.session import materialize

    timeline = materialize(health.cooldown_timeline(load(spark, tables_dir, "attempt_results"), keep_ts=True), "cooldown-timeline")
    health.cooldown_intervals(timeline).write.mode("overwrite").parquet(scratch_path(spark, "cooldown-states"))
    return timeline.drop("ts")


def retry_backoff_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocked time and blocked outcomes per account, base model and day."""
    return health.backoff_report(health.cooldown_timeline(load(spark, tables_dir, "attempt_results"), keep_ts=True))


def availability_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.availability_at(load(spark, tables_dir, "attempt_results"), load(spark, tables_dir, "model_states"))


def merge_model_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.merge_model_states(load(spark, tables_dir, "model_states"))


def account_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.account_health(load(spark, tables_dir, "model_states"), HEALTH_AS_OF)


def model_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.model_capacity(
        load(spark, tables_dir, "gateway_accounts"),
        load(spark, tables_dir, "model_catalog"),
        load(spark, tables_dir, "model_states"),
        HEALTH_AS_OF,
    )


def rank_supply(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.rank_supply(load(spark, tables_dir, "gateway_accounts"), load(spark, tables_dir, "model_catalog"))


def recent_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.recent_buckets(
        load(spark, tables_dir, "gateway_accounts"), load(spark, tables_dir, "attempt_results"), BUCKETS_AS_OF
    )


def upstream_key_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.upstream_key_usage(load(spark, tables_dir, "gateway_accounts"), load(spark, tables_dir, "attempt_results"))


def provider_reliability_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.provider_reliability(load(spark, tables_dir, "attempt_results"))


def merge_state_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.merge_state_changes(load(spark, tables_dir, "state_writes"))


def diff_state_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    states = load(spark, tables_dir, "model_states")
    return health.diff_snapshots(health.state_snapshot(states, DIFF_OLD_AT), health.state_snapshot(states, DIFF_NEW_AT))


def attribute_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.attribute_usage(load(spark, tables_dir, "usage_feed"), load(spark, tables_dir, "gateway_accounts"))


def resolve_model_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.resolve_model_aliases(spark, load(spark, tables_dir, "api_requests"), MODEL_ALIASES)


def exclude_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.exclude_models(load(spark, tables_dir, "usage_feed"), EXCLUDED_MODELS).select("attempt_id", "model")


def exposed_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    accounts = load(spark, tables_dir, "gateway_accounts").filter(~F.col("disabled"))
    cat = load(spark, tables_dir, "model_catalog").select(F.col("id").alias("model"), "type")
    pairs = accounts.join(cat, accounts["provider"] == cat["type"]).select("auth_id", "provider", "prefix", "model")
    return catalog.exposed_models(spark, pairs, EXPOSED_ALIASES)


def in_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    usage = with_requested_at(load(spark, tables_dir, "usage_feed"))
    w = Window.partitionBy("attempt_id").orderBy("requested_at", "received_at")
    attempts = (
        usage.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select("attempt_id", "auth_index", "model", "requested_at", "latency_ms")
    )
    return catalog.in_flight(attempts, IN_FLIGHT_DAY)


def usage_before_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every account served in the hours and days before it ran into its quota."""
    return limits.usage_before_limit(load(spark, tables_dir, "failure_events"), load(spark, tables_dir, "usage_feed"))


def account_shortages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each model ran short of accounts, from the recorded outcomes of all attempts."""
    timeline = health.cooldown_timeline(load(spark, tables_dir, "attempt_results"), keep_ts=True)
    return health.account_shortages(materialize(timeline, "cooldown-timeline"))
