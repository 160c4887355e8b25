"""Shards of nearly equal bytes by Karmarkar-Karp differencing.

Documents with equal texts form a group that stays in one shard.  Groups are
dealt into blocks of bounded size; every block is differenced into one partial
partition, and the blocks' partitions are differenced into the final one.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchyard.session import materialize, ship_package

SHARDS = 16
# Groups that are differenced together on average.
BLOCK_GROUPS = 1 << 14
# Ranges of hashed ids in which the documents of a shard are numbered.
RANGES = 1024


def difference(parts: list[list[int]], shards: int) -> list[list[int]]:
    """Where each part's slots go: a shard per slot, for every part.

    A part is a partial partition, ``shards`` sums in descending order.  The two
    with the largest spread are combined again and again, the largest sums of
    one with the smallest of the other.
    """
    sums = list(parts)
    joined: list[tuple[int, int, list[int]]] = []
    heap = [(p[-1] - p[0], i) for i, p in enumerate(sums)]
    heapq.heapify(heap)
    slots = range(shards)
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        b = heap[0][1]
        total = [x + y for x, y in zip(sums[a], reversed(sums[b]))]
        order = sorted(slots, key=total.__getitem__, reverse=True)
        joined.append((a, b, order))
        total.sort(reverse=True)
        sums[a] = sums[b] = []
        heapq.heapreplace(heap, (total[-1] - total[0], len(sums)))
        sums.append(total)
    places: list[list[int]] = [[]] * len(sums)
    if places:
        places[-1] = list(slots)
    for number in range(len(sums) - 1, len(parts) - 1, -1):
        a, b, order = joined[number - len(parts)]
        of_a, of_b = [0] * shards, [0] * shards
        for slot, shard in zip(order, places[number]):
            of_a[slot] = of_b[shards - 1 - slot] = shard
        places[a], places[b], places[number] = of_a, of_b, []
    return places[: len(parts)]


def _sums(sizes: np.ndarray, slots: np.ndarray, shards: int) -> list[int]:
    total = np.zeros(shards, np.int64)
    np.add.at(total, slots, sizes)
    return total.tolist()


def shard_documents(docs: DataFrame, shards: int = SHARDS, block_groups: int = BLOCK_GROUPS) -> DataFrame:
    """Put every document of ``docs`` (doc_id, text) into a shard.

    Returns doc_id, ``size`` (bytes of the text plus one; a null text has none
    and goes with the empty ones), ``text_crc32``, ``shard``, and ``slot``, the
    document's place in its shard without gaps.  A group larger than a shard's
    fair share stays whole and makes its shard the largest.
    """
    ship_package(docs.sparkSession)
    body = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"), F.unhex(F.md5(body)).alias("key"))
    sized = materialize(sized, "document-sizes")
    groups = materialize(sized.groupBy("key").agg(F.sum("size").alias("bytes")), "equal-texts")
    blocks = groups.count() // block_groups + 1

    def split(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["bytes", "key"], ascending=[False, True])
        slots = np.array([p[0] for p in difference([[b] + [0] * (shards - 1) for b in pdf["bytes"].tolist()], shards)])
        total = _sums(pdf["bytes"].to_numpy(), slots, shards)
        rank = np.empty(shards, np.int64)
        rank[np.argsort(-np.array(total), kind="stable")] = np.arange(shards)
        return pd.DataFrame({"block": pdf["block"], "key": pdf["key"], "part": rank[slots], "bytes": pdf["bytes"]})

    dealt = groups.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)))
    parted = materialize(dealt.groupBy("block").applyInPandas(split, "block long, key binary, part long, bytes long"), "shard-blocks")

    def combine(pdf: pd.DataFrame) -> pd.DataFrame:
        table = pdf.pivot_table(index="block", columns="part", values="bytes", fill_value=0).reindex(columns=range(shards), fill_value=0).astype(np.int64)
        places = difference(table.to_numpy().tolist(), shards)
        return pd.DataFrame({"block": np.repeat(table.index, shards), "part": np.tile(np.arange(shards), len(table)), "shard": np.ravel(places)})

    per_block = parted.groupBy("block", "part").agg(F.sum("bytes").alias("bytes"))
    places = per_block.groupBy().applyInPandas(combine, "block long, part long, shard int")
    of_group = parted.join(places, ["block", "part"]).select("key", "shard")
    placed = sized.join(of_group, "key").select("doc_id", "size", "text_crc32", "shard", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(RANGES)).alias("range"))
    placed = materialize(placed, "shard-places")

    counts = placed.groupBy("shard", "range").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("range")) - F.col("n")
    starts = counts.select("shard", "range", before.alias("before"))
    inner = F.row_number().over(Window.partitionBy("shard", "range").orderBy("doc_id", "text_crc32"))
    numbered = placed.withColumn("inner", inner).join(starts, ["shard", "range"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("inner") - 1).alias("slot"))
