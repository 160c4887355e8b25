"""Near-duplicate documents with an LSH forest over MinHash signatures.

A document is its set of distinct five-word windows.  Documents with equal
sets are one class from the start.  Every tree of the forest reads the
signature in its own order; documents that share a prefix lie together in that
sorted order, and the region's depth adapts to it: small regions compare all
their members, larger ones are split by the next signature values.  In a large
region many documents can lie just below the asked similarity, which hides true
links from the signature.  Its members are also compared where they share a
window that few others of them have, and with the region's most central
documents: in a large group of copies many are near to the original alone.
Every link is confirmed on the full window sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.text import byte_arrays, distinct, mix, window_hashes, word_hashes
from switchyard.operators.components import connected_components
from switchyard.session import materialize, ship_package

TREES = 24
# Signature values that two documents must share to lie in one region; at a
# similarity of 0.85 some tree brings them together but for 2 in 10**8.
DEPTH = 4
SIGNATURE = TREES * DEPTH
# Members that a region compares each with each, and the neighbours on either
# side that members of larger regions are compared with.
REGION = 16
NEIGHBOURS = 3
# Members of large regions that a window may occur in to make them candidates.
RARE = 16
# Central documents that every member of a large region is compared with.
HUBS = 3

_multipliers = np.random.default_rng(71).integers(1, 2**63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def window_sets(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, two 64-bit keys of its window set, and its signature.

    Signatures are packed 32-bit minima; a text without words has none.
    """
    ship_package(docs.sparkSession)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second, signatures = [], [], [], []
            for text in byte_arrays(batch.column(1)):
                windows = distinct(window_hashes(word_hashes(text, fold_case=True)))
                sizes.append(len(windows))
                first.append(int(windows.sum(dtype=np.uint64).astype(np.int64)))
                second.append(int(np.bitwise_xor.reduce(mix(windows + np.uint64(1))).astype(np.int64)) if len(windows) else 0)
                signatures.append(_signature(windows) if len(windows) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, first, second)), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "key1", "key2", "signature"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sketch, "doc_id long, n_shingles long, key1 long, key2 long, signature binary"
    )


def _signature(windows: np.ndarray) -> bytes:
    least = np.full(SIGNATURE, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(windows), 2048):
        np.minimum(least, (windows[at : at + 2048, None] * _multipliers).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype("<u4").tobytes()


def forest_orders(classes: DataFrame) -> DataFrame:
    """One row per document and tree: the tree's prefix as ``region``, the values after it as ``deeper``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = np.arange(TREES)[None, :]
        after = (np.arange(TREES)[:, None] * DEPTH + DEPTH + np.arange(7)[None, :]) % SIGNATURE
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column(1).to_pylist()), "<u4").reshape(-1, SIGNATURE).astype(np.uint64)
            prefix = mix(values.reshape(len(values), TREES, DEPTH) + np.arange(DEPTH, dtype=np.uint64) * np.uint64(1 << 40))
            region = mix(prefix.sum(axis=2, dtype=np.uint64) + trees.astype(np.uint64)).astype(np.int64)
            deeper = np.zeros(region.shape, np.uint64)
            for step in range(7):
                deeper = (deeper << np.uint64(8)) | (mix(values[:, after[:, step]]) & np.uint64(255))
            yield pa.RecordBatch.from_arrays(
                [pa.array(region.ravel()), pa.array(deeper.ravel().astype(np.int64)), pa.array(np.repeat(np.array(batch.column(0)), TREES))],
                ["region", "deeper", "doc_id"],
            )

    return classes.select("doc_id", "signature").mapInArrow(read, "region long, deeper long, doc_id long")


def _compare_regions(region: np.ndarray, deeper: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the pairs to compare in rows sorted by prefix, and whether their region was crowded."""
    n = len(region)
    together = np.zeros(n, np.int64)  # length of the common prefix with the row before
    together[1:] = region[1:] == region[:-1]
    differ = deeper[1:] ^ deeper[:-1]
    for step in range(7):
        together[1:] += (region[1:] == region[:-1]) & (differ >> (8 * (6 - step)) == 0)
    leaf = np.full(n, -1)
    for depth in range(1, 9):
        group = np.cumsum(together < depth)
        size = np.bincount(group)[group]
        if depth == 1:
            top, crowded = group, size > REGION
        small = (size <= REGION) & (leaf < 0)
        leaf[small] = depth * (n + 1) + group[small]
    left, right = [], []
    for gap in range(1, min(REGION, n)):
        meet = (leaf[gap:] == leaf[:-gap]) & (leaf[gap:] >= 0)
        if gap <= NEIGHBOURS:
            meet |= crowded[gap:] & (top[gap:] == top[:-gap])
        at = np.flatnonzero(meet)
        left.append(at)
        right.append(at + gap)
    left, right = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right))
    return left, right, crowded[left]


def forest_candidates(orders: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` that lie together in the forest, with the number of trees that say so.

    The rows of all trees are range-partitioned by prefix, so a crowded region
    spreads over tasks.  A cut between tasks or batches parts a region in one
    tree only.  A pair that meets in a single tree is dropped unless its region
    was crowded: similar documents meet in ten trees and more.  A row with
    ``a`` = ``b`` names a member of a crowded region.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            region, deeper, doc = (np.array(c) for c in batch.columns)
            left, right, crowded = _compare_regions(region, deeper)
            members = np.unique(doc[left[crowded]])
            left, right = np.minimum(doc[left], doc[right]), np.maximum(doc[left], doc[right])
            a, b, crowded = (np.append(x, y) for x, y in ((left, members), (right, members), (crowded, np.ones(len(members), bool))))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(crowded)], ["a", "b", "crowded"])

    lying = orders.repartitionByRange("region", "deeper").sortWithinPartitions("region", "deeper", "doc_id")
    found = lying.mapInArrow(pairs, "a long, b long, crowded boolean")
    return found.groupBy("a", "b").agg(F.count("*").alias("trees"), F.max("crowded").alias("crowded")).filter("trees > 1 or crowded")


def hub_candidates(orders: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of every member of a crowded region and the region's most central documents.

    The more documents share a document's regions, the more central it is.  Each
    region's members are dealt into ``HUBS`` parts, and each part gives its most
    central one.
    """
    lying = orders.select("region", "doc_id")
    crowded = lying.join(lying.groupBy("region").agg(F.count("*").alias("n")).filter(F.col("n") > REGION), "region")
    crowded = materialize(crowded, "crowded-regions")
    weights = crowded.groupBy("doc_id").agg(F.sum(F.floor(64 * F.log2("n"))).alias("weight"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(HUBS))
    hubs = crowded.join(weights, "doc_id").groupBy("region", part.alias("part")).agg(F.max_by("doc_id", F.struct("weight", F.bitwise_not("doc_id"))).alias("hub"))
    met = crowded.join(hubs, "region").filter("doc_id != hub")
    return met.groupBy(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).agg(F.count("*").alias("trees"))


def rare_window_candidates(texts: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of similar size that share windows which at most ``RARE`` of the texts have, and how many."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 500) for at in range(0, len(batch), 500)):
                sets = [distinct(window_hashes(word_hashes(text, fold_case=True))) for text in byte_arrays(part.column(1))]
                sizes = np.array([len(s) for s in sets])
                docs = np.repeat(np.array(part.column(0)), sizes)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64)), pa.array(docs), pa.array(np.repeat(sizes, sizes))], ["window", "doc_id", "size"])

    windows = materialize(texts.select("doc_id", "text").mapInArrow(read, "window long, doc_id long, size long"), "crowded-windows")
    rare = windows.groupBy("window").agg(F.count("*").alias("n")).filter(F.col("n").between(2, RARE))
    held = windows.join(rare, "window").groupBy("window").agg(F.sort_array(F.collect_list(F.struct("doc_id", "size"))).alias("docs"))
    one = held.select("docs", F.posexplode("docs").alias("at", "one"))
    two = one.select("one", F.explode(F.slice("docs", F.col("at") + 2, RARE)).alias("other"))
    near = two.filter(100 * F.least("one.size", "other.size") >= percent * F.greatest("one.size", "other.size"))
    return near.groupBy(F.col("one.doc_id").alias("a"), F.col("other.doc_id").alias("b")).agg(F.count("*").alias("trees"))


def confirm(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full window sets have the asked similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = lambda column: (distinct(window_hashes(word_hashes(t, fold_case=True))) for t in byte_arrays(column))
        for batch in batches:
            keep = []
            for one, other in zip(sets(batch.column(2)), sets(batch.column(3))):
                union = len(distinct(np.concatenate([one, other])))
                keep.append(100 * (len(one) + len(other) - union) >= percent * union)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    other = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.select("a", "b").join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(compare, "a long, b long")


def near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate documents.

    Links documents whose window sets have ``100 * intersection >= percent *
    union`` and returns per row of ``docs``: doc_id, n_shingles, component_id
    (the smallest doc_id reachable by links) and kept (whether that is the row
    itself).  Texts without words, and rows without a doc_id, link with nothing
    and are kept.  Columns other than doc_id and text are ignored.

    Each document's best candidate is confirmed first; afterwards only pairs
    that would still join two groups are, so a group of thousands of copies
    costs about one comparison per member.
    """
    sets = materialize(window_sets(docs), "window-sets")
    real = sets.filter("n_shingles > 0 and doc_id is not null")
    classes = materialize(
        real.groupBy("key1", "key2", "n_shingles").agg(F.min("doc_id").alias("doc_id"), F.any_value("signature").alias("signature")), "classes"
    )
    orders = forest_orders(classes)
    found = materialize(forest_candidates(orders).union(hub_candidates(orders).withColumn("crowded", F.lit(True))), "forest-candidates")
    # All texts that any comparison needs are gathered once; members of crowded regions are marked.
    ends = found.select(F.explode(F.array("a", "b")).alias("doc_id"), (F.col("a") == F.col("b")).alias("crowded"))
    members = ends.groupBy("doc_id").agg(F.max("crowded").alias("crowded"))
    chosen = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(members.hint("merge"), "doc_id")
    texts = materialize(chosen.dropDuplicates(["doc_id"]), "candidate-texts")
    both = found.filter("a < b").select("a", "b", "trees").union(rare_window_candidates(texts.filter("crowded"), percent))
    pairs = materialize(both.groupBy("a", "b").agg(F.sum("trees").alias("trees")), "candidates")

    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"), F.struct("trees", "a", "b").alias("pair"))
    best = ends.groupBy("doc_id").agg(F.max("pair").alias("pair")).select("pair.a", "pair.b").distinct()
    first = materialize(confirm(best, texts, percent), "links")
    groups = materialize(connected_components(first, "a", "b"), "groups")
    group_of = lambda end: groups.select(F.col("node").alias(end), F.col("component").alias(f"group_{end}"))
    open_pairs = pairs.join(best, ["a", "b"], "left_anti").join(group_of("a"), "a", "left").join(group_of("b"), "b", "left")
    apart = open_pairs.filter(F.coalesce("group_a", "a") != F.coalesce("group_b", "b"))
    links = first.union(confirm(apart, texts, percent))
    groups = connected_components(links, "a", "b").select(F.col("node").alias("class_id"), "component")

    named = classes.select("key1", "key2", "n_shingles", F.col("doc_id").alias("class_id")).join(groups, "class_id", "left")
    named = named.select("key1", "key2", "n_shingles", F.coalesce("component", "class_id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component"))
    return (
        sets.drop("signature")
        .join(named, ["key1", "key2", "n_shingles"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(component, "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
