"""Conversation, session and request-dataset jobs over the request archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.operators import conversations as conv
from switchyard.operators import histories
from switchyard.session import materialize
from switchyard.sources.tables import load


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "api_requests")


def conversation_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.conversation_parts(_requests(spark, tables_dir))


def conversation_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.conversation_roots(_requests(spark, tables_dir))


def assign_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.assign_sessions(_requests(spark, tables_dir))


def link_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers are parsed once into a table, then linked round by round."""
    assigned = conv.assign_session_columns(_requests(spark, tables_dir)).select("provider", "model", "candidates", "root_id")
    return conv.link_sessions(materialize(assigned, "session-candidates"))


def sessionize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.sessionize(conv.assign_session_columns(_requests(spark, tables_dir)))


def session_usage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions (written once, as they feed two aggregates) joined to usage."""
    sessions = materialize(conv.sessionize(conv.assign_session_columns(_requests(spark, tables_dir))), "sessions")

    return conv.session_usage(sessions, load(spark, tables_dir, "usage_feed"))


def merge_turns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.merge_turns(_requests(spark, tables_dir))


def repair_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.repair_roles(_requests(spark, tables_dir))


def link_tool_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.link_tool_messages(_requests(spark, tables_dir))


def dedupe_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.dedupe_items(_requests(spark, tables_dir))


def merge_reasoning_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.merge_reasoning_items(_requests(spark, tables_dir))


def prefix_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.prefix_fingerprints(_requests(spark, tables_dir))


def repair_tool_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.repair_tool_pairs(conv.assign_session_columns(_requests(spark, tables_dir)))


def pair_tool_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.pair_tool_results(_requests(spark, tables_dir))


def tool_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.tool_catalog(_requests(spark, tables_dir))


def text_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.text_only(_requests(spark, tables_dir))


def label_reasoning(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.label_reasoning(_requests(spark, tables_dir))


def normalize_tool_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.normalize_tool_names(_requests(spark, tables_dir))


def normalize_item_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.normalize_item_ids(_requests(spark, tables_dir))


def repair_tool_arguments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.repair_tool_arguments(conv.conversation_parts(_requests(spark, tables_dir)))


def media_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.media_table(_requests(spark, tables_dir))


def rebuild_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from switchyard.operators import transcripts

    assigned = conv.assign_session_columns(_requests(spark, tables_dir)).select("request_id", "session_id", "ts", "format", "model", "v")
    return transcripts.rebuild_transcripts(assigned, load(spark, tables_dir, "stream_chunks"))


def restore_reasoning(spark: SparkSession, tables_dir: str) -> DataFrame:
    from switchyard.operators import transcripts

    assigned = materialize(
        conv.assign_session_columns(_requests(spark, tables_dir)).select("request_id", "session_id", "ts", "format", "v"), "claude-histories"
    )
    return transcripts.restore_reasoning(assigned, load(spark, tables_dir, "stream_chunks"))


def mark_cache_breakpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    from switchyard.operators import prompts

    return prompts.mark_cache_breakpoints(_requests(spark, tables_dir))


def count_prompt_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    from switchyard.operators import prompts

    return prompts.count_prompt_tokens(_requests(spark, tables_dir), load(spark, tables_dir, "token_ranks"))


def conform_reasoning(spark: SparkSession, tables_dir: str) -> DataFrame:
    from switchyard.operators import reasoning

    return reasoning.conform_reasoning(_requests(spark, tables_dir), load(spark, tables_dir, "model_catalog"))


def clean_tool_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    from switchyard.operators import schemas

    return schemas.clean_tool_schemas(_requests(spark, tables_dir))


# Payload rules applied to recorded bodies, in order.
PAYLOAD_RULES = [
    {"models": "orion-5*", "protocol": "openai-response", "defaults": {"reasoning.effort": "medium"}, "overrides": {"store": False}},
    {"models": "lyra-*", "protocol": "claude", "exist": ["thinking"], "defaults": {"max_tokens": 32000}, "delete": ["temperature"]},
    {"models": "vega-*", "defaults": {"generationConfig.temperature": 1.0}},
    {"protocol": "openai", "headers": {"User-Agent": "acme-cli/*"}, "overrides": {"stream_options.include_usage": True}},
]


def apply_payload_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    from switchyard.operators import schemas

    return schemas.apply_payload_rules(_requests(spark, tables_dir), PAYLOAD_RULES)


def cache_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where conversations lose their prompt cache: changed history, another account, or a long pause."""
    return histories.cache_losses(_requests(spark, tables_dir), load(spark, tables_dir, "usage_feed"))


def request_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each request as its parent and the parts it adds, and describe the tree.

    Part counts are those of the lists rebuilt from the written table.
    """
    tree = materialize(histories.request_tree(_requests(spark, tables_dir)), "request-tree")
    rebuilt = histories.full_histories(tree).groupBy("key").agg(F.count("*").alias("rebuilt"))
    counted = tree.join(rebuilt, "key").withColumn("parts", F.col("rebuilt")).drop("rebuilt")
    return histories.describe_tree(counted)


def tool_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which tools conversations call, how often that goes wrong, and how much text the results bring in."""
    return histories.tool_use(materialize(histories.request_tree(_requests(spark, tables_dir)), "request-tree"))
