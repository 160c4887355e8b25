"""Mixing sources to target weights over a tree of domains, languages and sources.

The token budget flows down the tree by weight.  A node never gets more than
its documents can give in the allowed epochs; what it cannot use goes to its
siblings first, and only to the rest of the tree when they are full as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchyard.session import materialize

LEVELS = ["domain", "lang", "source"]
# Ranges of the seeded order that a leaf's documents are counted in.
RANGES = 4096


def word_count(text: Column) -> Column:
    """Words of a text, at least one, as its token count."""
    return F.greatest(F.lit(1), F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))).cast("long")


def share_out(leaves: DataFrame, weights: dict[tuple, float], total: int) -> DataFrame:
    """Split ``total`` tokens over the leaves of the tree.

    ``leaves`` has a row per leaf with LEVELS and ``capacity``; ``weights``
    maps a path from the root (one to three names) to its weight among its
    siblings, 1 where none is given.  Adds ``budget``.  In every family the
    members with the least capacity per weight fill up first; the others share
    what is left by weight.
    """
    if any(w <= 0 for w in weights.values()):
        raise ValueError("weights must be positive; filter out what the mix should not have")
    spark = leaves.sparkSession
    grown = leaves.withColumn("budget", F.lit(float(total)))
    for depth, level in enumerate(LEVELS):
        path, parent = LEVELS[: depth + 1], LEVELS[:depth]
        nodes = grown.groupBy(*path).agg(F.sum("capacity").cast("double").alias("room"), F.first("budget").alias("pot"))
        given = [(*k, float(w)) for k, w in weights.items() if len(k) == depth + 1]
        if given:
            named = spark.createDataFrame(given, ", ".join(f"{c} string" for c in path) + ", weight double")
            nodes = nodes.join(F.broadcast(named), path, "left")
        else:
            nodes = nodes.withColumn("weight", F.lit(None).cast("double"))
        nodes = nodes.withColumn("weight", F.coalesce("weight", F.lit(1.0)))
        fullest = Window.partitionBy(*parent).orderBy(F.col("room") / F.col("weight"), *path)
        filled = F.coalesce(F.sum("room").over(fullest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        hungry = F.sum("weight").over(fullest.rowsBetween(0, Window.unboundedFollowing))
        # Water level if this node and those after it were the ones that share by weight.
        level_here = F.greatest(F.lit(0.0), (F.col("pot") - filled) / hungry)
        nodes = nodes.withColumn("level", level_here).withColumn("full", F.col("room") <= F.col("level") * F.col("weight"))
        family = Window.partitionBy(*parent)
        common = F.coalesce(F.min(F.when(~F.col("full"), F.struct(F.col("room") / F.col("weight"), *path, "level"))).over(family)["level"], F.lit(0.0))
        part = F.when(F.col("full"), F.col("room")).otherwise(F.least("room", common * F.col("weight")))
        nodes = nodes.select(*path, part.alias("budget"))
        grown = leaves.join(nodes, path)
    return grown


def mix_sources(
    docs: DataFrame,
    weights: dict[tuple, float],
    tokens: int | None = None,
    share: float = 0.5,
    max_epochs: int = 4,
    seed: int = 1,
) -> DataFrame:
    """Documents chosen so that tokens follow the target weights.

    ``docs`` has doc_id, LEVELS and ``tokens``; a null level is a name of its
    own ("").  The budget is ``tokens``, or ``share`` of all tokens there are.
    Each leaf takes whole epochs of its documents, then the prefix of a further
    epoch that ends nearest to its budget.  Every
    epoch has its own order, set by ``seed``.  Returns the columns of ``docs``
    and ``epoch`` (from 0), which replaces a column of that name.  A budget
    beyond what all epochs hold takes all.  Rows that share a doc_id are taken
    together.

    Prefixes are found from counts per range of the order, so that only one
    range per leaf and epoch is sorted document by document.
    """
    leaf = F.struct(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in LEVELS)).alias("_leaf")
    sizes = materialize(docs.select("doc_id", leaf, F.col("tokens").alias("_n")), "mix-sizes")
    leaves = sizes.groupBy("_leaf").agg(F.sum("_n").alias("available")).select("_leaf.*", "available")
    leaves = materialize(leaves.withColumn("capacity", F.col("available") * max_epochs), "mix-leaves")
    total = tokens if tokens is not None else int(share * (leaves.agg(F.sum("available")).first()[0] or 0))
    budgets = share_out(leaves, weights, total)
    budgets = budgets.select(F.struct(*LEVELS).alias("_leaf"), "available", F.round("budget").cast("long").alias("budget"))

    epochs = F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))).alias("epoch")
    asked = budgets.select("*", epochs).withColumn("want", F.col("budget") - F.col("epoch") * F.col("available")).filter("want > 0")
    asked = materialize(asked.select("_leaf", "epoch", "want", (F.col("want") >= F.col("available")).alias("whole")), "mix-budgets")

    order = F.xxhash64(F.lit(seed), "epoch", "doc_id")
    at = F.shiftrightunsigned(order, 52).cast("int")  # the first 12 bits: RANGES ranges
    partly = sizes.join(asked.filter("not whole"), "_leaf").withColumn("_order", F.shiftrightunsigned(order, 1)).withColumn("_range", at)
    counts = partly.groupBy("_leaf", "epoch", "want", "_range").agg(F.sum("_n").alias("_sum"))
    before = F.sum("_sum").over(Window.partitionBy("_leaf", "epoch").orderBy("_range")) - F.col("_sum")
    ranges = counts.withColumn("_before", before).filter("_before < want").select("_leaf", "epoch", "_range", "_before", (F.col("_before") + F.col("_sum") <= F.col("want")).alias("_all"))
    reached = partly.join(ranges, ["_leaf", "epoch", "_range"])
    inner = Window.partitionBy("_leaf", "epoch", "_range").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    edge = reached.filter("not _all").withColumn("_upto", F.col("_before") + F.sum("_n").over(inner) - F.col("_n") / 2).filter("_upto <= want")
    chosen = reached.filter("_all").select("doc_id", "epoch").union(edge.select("doc_id", "epoch"))
    chosen = chosen.union(sizes.join(asked.filter("whole"), "_leaf").select("doc_id", "epoch")).distinct()
    whole = docs.select(F.struct(*(c for c in docs.columns if c.lower() != "epoch")).alias("_row"))
    return whole.join(chosen, F.col("_row.doc_id").eqNullSafe(F.col("doc_id"))).select("_row.*", "epoch")
