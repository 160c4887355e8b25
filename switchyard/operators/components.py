"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.session import discard, materialize


def connected_components(edges: DataFrame, left: str = "src", right: str = "dst") -> DataFrame:
    """The smallest reachable node of every node that has an edge.

    Alternates two steps until the edges no longer change: every node hands
    its larger neighbours to its smallest neighbour, then its smaller ones.
    Chains halve and stars form, so the number of passes grows with the
    logarithm of the longest path; there is no limit on passes.  Neighbour
    minima are aggregates, so a node with many edges is no single task's work.

    Returns ``node`` and ``component``, one row per node.  Edges with a null
    end and edges from a node to itself link nothing.
    """
    ends = F.least(left, right).alias("low"), F.greatest(left, right).alias("high")
    links = materialize(edges.filter(F.col(left) != F.col(right)).select(*ends).distinct(), "links")
    state = _fingerprint(links)
    while state[0]:
        both = links.select(F.col("low").alias("node"), F.col("high").alias("near")).union(links.select("high", "low"))
        smallest = both.groupBy("node").agg(F.min("near").alias("least"))
        smallest = smallest.select("node", F.least("node", "least").alias("least"))
        up = both.filter("near > node").join(smallest, "node").select(F.col("least").alias("low"), F.col("near").alias("high")).distinct()
        down = up.groupBy("high").agg(F.min("low").alias("least"))
        moved = up.join(down, "high").select(
            F.explode(
                F.array(
                    F.struct(F.col("least").alias("low"), F.col("low").alias("high")),
                    F.struct(F.col("least").alias("low"), F.col("high").alias("high")),
                )
            ).alias("edge")
        )
        after = materialize(moved.select("edge.*").filter("low != high").distinct(), "links")
        discard(links)
        before, links, state = state, after, _fingerprint(after)
        if state == before:
            break
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def _fingerprint(links: DataFrame) -> tuple:
    """Number of edges and a sum of their hashes, equal when no edge has moved."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(20,0)"))).first()
    return tuple(row)
