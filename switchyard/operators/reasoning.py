"""Fitting each request's reasoning setting to what its target model supports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.operators.conversations import LEVEL_BUDGETS, label_reasoning


def _family_of_format(fmt: Column) -> Column:
    return (
        F.when(fmt == "claude", F.lit("claude"))
        .when(fmt.isin("gemini", "antigravity", "interactions"), F.lit("gemini"))
        .otherwise(F.lit("openai"))
    )


def _family_of_type(t: Column) -> Column:
    lt = F.lower(F.coalesce(t, F.lit("")))
    return (
        F.when(lt.contains("claude") | lt.contains("anthropic"), F.lit("claude"))
        .when(lt.isin("gemini", "vertex", "aistudio", "antigravity"), F.lit("gemini"))
        .otherwise(F.lit("openai"))
    )


def _budget_of(level: Column) -> Column:
    m = F.create_map(*[x for k, b in LEVEL_BUDGETS.items() for x in (F.lit(k), F.lit(b))])
    return m[level]


def _nearest_level(level: Column, levels: Column) -> Column:
    """The supported level nearest in budget, the lower one on a tie."""
    target = _budget_of(level)
    ranked = F.transform(levels, lambda l: F.struct(F.abs(_budget_of(l) - target).alias("d"), _budget_of(l).alias("b"), l.alias("l")))
    return F.array_min(ranked)["l"]


def conform_reasoning(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per request: keep, convert, clamp or strip the reasoning setting, or report an error.

    Level models (a levels list): a supported level stays; across provider
    families an unsupported level moves to the nearest one (lower on a tie),
    within a family it is an error; unsupported 'auto' becomes 'medium' or the
    middle level.  Budget models (min/max): 0 and -1 need the model's consent,
    and an out-of-range budget is clamped unless it came from the body within
    its own family, which is an error.  Models without reasoning strip it.
    """
    labels = label_reasoning(requests).join(requests.select("request_id", "format", "model").dropDuplicates(["request_id"]), "request_id")
    cat = catalog.select(F.col("id").alias("c_id"), F.col("type").alias("c_type"), F.col("thinking").alias("c_thinking"))
    exact = labels.join(cat, labels["model"] == cat["c_id"], "left")
    base = cat.select([F.col(c).alias("b" + c) for c in cat.columns])
    j = exact.join(base, exact["base_model"] == base["bc_id"], "left")
    found = F.coalesce(F.col("c_id"), F.col("bc_id"))
    thinking = F.when(F.col("c_id").isNotNull(), F.col("c_thinking")).otherwise(F.col("bc_thinking"))
    ctype = F.when(F.col("c_id").isNotNull(), F.col("c_type")).otherwise(F.col("bc_type"))
    staged = j.select(
        "request_id", "base_model", "source", "level", "budget",
        found.alias("catalog_id"),
        thinking.alias("t"),
        (_family_of_format(F.col("format")) == _family_of_type(ctype)).alias("same_family"),
    )
    t = F.col("t")
    levels = t["levels"]
    level, budget = F.col("level"), F.col("budget")
    has_levels = F.coalesce(F.size(levels) > 0, F.lit(False))
    in_levels = F.coalesce(F.array_contains(levels, level), F.lit(False))
    middle = F.try_element_at(levels, F.floor((F.size(levels) + 1) / 2).cast("int"))
    auto_fix = F.when(F.array_contains(levels, "medium"), F.lit("medium")).otherwise(middle)
    lo, hi = t["min"], t["max"]
    want = F.coalesce(budget, _budget_of(level))
    mid_budget = ((lo + hi) / 2).cast("int")
    clamped = F.least(F.greatest(want, lo), hi)
    out_of_range = (want < lo) | (want > hi)
    action = (
        F.when(level.isNull() & budget.isNull(), F.lit("none"))
        .when(F.col("catalog_id").isNull(), F.lit("unknown_model"))
        .when(t.isNull(), F.lit("strip"))
        .when(level == "invalid", F.lit("error"))
        .when(has_levels & in_levels, F.lit("keep"))
        .when(has_levels & (level == "auto"), F.lit("convert"))
        .when(has_levels & ~F.col("same_family"), F.lit("convert"))
        .when(has_levels, F.lit("error"))
        .when((want == 0) & ~F.coalesce(t["zero_allowed"], F.lit(False)), F.lit("clamp"))
        .when((want == -1) & F.coalesce(t["dynamic_allowed"], F.lit(False)), F.lit("keep"))
        .when(want == -1, F.lit("convert"))
        .when(F.coalesce(out_of_range, F.lit(False)) & (F.col("source") == "body") & F.col("same_family"), F.lit("error"))
        .when(F.coalesce(out_of_range, F.lit(False)), F.lit("clamp"))
        .otherwise(F.lit("keep"))
    )
    staged = staged.withColumn("action", action)
    a = F.col("action")
    out_level = (
        F.when(a.isin("keep") & has_levels, level)
        .when(a == "convert", F.when(level == "auto", auto_fix).otherwise(_nearest_level(level, levels)))
    )
    out_budget = (
        F.when(has_levels, _budget_of(out_level))
        .when(a == "keep", want)
        .when((a == "clamp") & (want == 0), lo)
        .when(a == "clamp", clamped)
        .when(a == "convert", mid_budget)
    )
    error = (
        F.when((a == "error") & (level == "invalid"), F.lit("invalid_budget"))
        .when((a == "error") & has_levels, F.lit("level_not_supported"))
        .when(a == "error", F.lit("budget_out_of_range"))
    )
    return staged.select(
        "request_id", "base_model", "source", "level", "budget", "action",
        F.when(~a.isin("strip", "error", "none", "unknown_model"), out_level).alias("out_level"),
        F.when(~a.isin("strip", "error", "none", "unknown_model"), out_budget).cast("int").alias("out_budget"),
        error.alias("error"),
    )
