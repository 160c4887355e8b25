"""Near-duplicate embeddings by cross-polytope hashing.

Vectors are rotated by random signs and fast Hadamard transforms; the hash is
the axis that a rotated vector lies nearest to.  A bucket is named by two such
hashes.  Every vector lives in one bucket per table and also probes the buckets
of its second-nearest axes.  Pairs in a bucket are verified by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.operators.components import connected_components
from switchyard.session import materialize, ship_package

# At a cosine of 0.98 and 64 dimensions a table misses 15 % of the pairs, eight miss 3 in 10**7.
TABLES = 8
# Vectors of a bucket that are compared at once; larger buckets are compared block by block.
BLOCK = 2048


def _hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of every row; the width is a power of two."""
    half = 1
    while half < rows.shape[1]:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), -1)
        half *= 2
    return rows


def bucket_codes(vectors: np.ndarray) -> np.ndarray:
    """Per vector and table: the home bucket and two probed ones."""
    n, width = vectors.shape
    size = 1 << max(width - 1, 1).bit_length()
    padded = np.zeros((n, size))
    padded[:, :width] = vectors
    rng = np.random.default_rng(977)
    codes = np.zeros((n, TABLES, 3), np.int64)
    for table in range(TABLES):
        near = []
        for _ in range(2):
            turned = padded
            for _ in range(3):
                turned = _hadamard(turned * rng.choice([-1.0, 1.0], size)) / size**0.5
            axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :2]
            near.append(axes * 2 + (np.take_along_axis(turned, axes, axis=1) > 0))
        one, two = near
        base = 2 * size
        codes[:, table] = np.stack([one[:, 0] * base + two[:, 0], one[:, 1] * base + two[:, 0], one[:, 0] * base + two[:, 1]], axis=1)
    return codes


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.flatten(), float).reshape(len(column), -1)


def bucket_links(vectors: np.ndarray, codes: np.ndarray, home: np.ndarray, left: np.ndarray, right: np.ndarray, table: int, bucket: int, least: float):
    """Linked pairs among the ``left`` and ``right`` members of one bucket, and which of them to count here.

    A pair that several buckets hold is counted in the first table that brings
    it together, there in the home bucket with the smaller number.
    """
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    close = unit[left] @ unit[right].T >= least
    close &= home[left][:, None] | home[right][None, :]
    i, j = np.nonzero(close)
    a, b = left[i], right[j]
    within = a != b
    if left is right:
        within = a < b
    a, b = a[within], b[within]
    of_a, of_b = codes[a], codes[b]
    meets = (of_a == of_b[:, :, :1]).any(axis=2) | (of_b == of_a[:, :, :1]).any(axis=2)
    first = meets.argmax(axis=1) == table
    # In this table, each one may sit in the other's home bucket.
    in_a = (of_b[:, table] == of_a[:, table, :1]).any(axis=1)
    in_b = (of_a[:, table] == of_b[:, table, :1]).any(axis=1)
    far = np.iinfo(np.int64).max
    chosen = np.minimum(np.where(in_a, of_a[:, table, 0], far), np.where(in_b, of_b[:, table, 0], far))
    return a, b, first & (chosen == bucket)


def near_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``least``.

    ``vectors`` has vec_id, embedding and label.  Returns per row: vec_id,
    n_links (other vectors linked directly), component_id (the smallest vec_id
    reachable) and kept.  A vector that is null, zero or holds null or
    non-finite components, or that has no label or id, links with nothing.
    Equal vectors are one class that is compared once.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    parts = F.transform("embedding", lambda x: x.cast("double"))
    good = F.forall("_v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("_v", lambda x: x != 0)
    rows = vectors.select("vec_id", "label", parts.alias("_v"))
    rows = rows.withColumn("_ok", F.coalesce(good & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False)))
    valid = rows.filter("_ok")
    classes = materialize(valid.groupBy("label", "_v").agg(F.min("vec_id").alias("id"), F.count("*").alias("n")), "vector-classes")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.array(batch.column("width"))
            codes = np.zeros((len(widths), TABLES, 3), np.int64)
            for width in np.unique(widths):
                which = np.flatnonzero(widths == width)
                codes[which] = bucket_codes(_matrix(batch.column("_v").take(pa.array(which))))
            flat = pa.array(codes.reshape(len(codes), -1).tolist(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), flat], ["id", "codes"])

    wide = classes.select("id", "_v", F.size("_v").alias("width"))
    codes = materialize(wide.mapInArrow(place, "id long, codes array<long>"), "vector-codes")
    coded = classes.select("id", "n", "label", F.size("_v").alias("width")).join(codes, "id")
    at = F.posexplode("codes").alias("at", "bucket")
    members = coded.select("id", "label", "width", at).select(
        "id", "label", "width", F.floor(F.col("at") / 3).cast("int").alias("table"), "bucket", (F.col("at") % 3 == 0).alias("home")
    )
    key = ["label", "width", "table", "bucket"]
    shared = members.groupBy(*key).agg(F.count("*").alias("size"), F.count_if("home").alias("homes")).filter("size > 1 and homes > 0")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = members.join(shared.select(*key, blocks.alias("blocks")), key).withColumn("own", own)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("id", "home", "own", *key, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    full = dealt.join(classes.select("id", "n", "_v").join(codes, "id"), "id")
    group = [*key, "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            last = int(_starts(table)[-1])
            rest = table.slice(last)
            if last:
                yield from _link_groups(table.slice(0, last))
        if rest is not None and len(rest):
            yield from _link_groups(rest)

    def _starts(table: pa.Table) -> np.ndarray:
        keys = np.stack([np.array(table.column(c)).astype(np.int64) for c in group], axis=1)
        return np.append(0, np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1)

    def _link_groups(table: pa.Table) -> Iterator[pa.RecordBatch]:
        starts = _starts(table)
        table = table.combine_chunks()
        column = {c: np.array(table.column(c)) for c in ("id", "home", "own", "table", "bucket", "low", "high", "n")}
        data, coded = table.column("_v").combine_chunks(), table.column("codes").combine_chunks()
        ids, counts, roots = [], [], []
        for start, end in zip(starts, np.append(starts[1:], len(table))):
            if end - start < 2:
                continue
            part = {c: v[start:end] for c, v in column.items()}
            everyone = np.arange(end - start)
            left = everyone if part["low"][0] == part["high"][0] else np.flatnonzero(part["own"] == part["low"][0])
            right = everyone if left is everyone else np.flatnonzero(part["own"] == part["high"][0])
            codes_here = _matrix(coded.slice(start, end - start)).astype(np.int64).reshape(end - start, TABLES, 3)
            a, b, here = bucket_links(_matrix(data.slice(start, end - start)), codes_here, part["home"], left, right, int(part["table"][0]), int(part["bucket"][0]), least)
            if not len(a):
                continue
            links = np.bincount(a[here], part["n"][b[here]], end - start) + np.bincount(b[here], part["n"][a[here]], end - start)
            root = part["id"].copy()
            while True:  # the smallest id reachable within the bucket
                before = root.copy()
                np.minimum.at(root, a, before[b])
                np.minimum.at(root, b, before[a])
                if (root == before).all():
                    break
            told = np.flatnonzero((links > 0) | (root != part["id"]))
            ids.append(part["id"][told])
            counts.append(links[told].astype(np.int64))
            roots.append(root[told])
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (ids, counts, roots)], ["id", "links", "root"])

    lying = full.repartition(*group).sortWithinPartitions(*group, "id")
    found = materialize(lying.mapInArrow(link, "id long, links long, root long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("id", "root").distinct(), "id", "root").withColumnRenamed("node", "id")
    told = classes.join(links, "id", "left").join(groups, "id", "left")
    told = told.select("label", "_v", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component"))
    linked = valid.join(told, ["label", "_v"]).select("vec_id", "n_links", F.col("component").alias("component_id"))
    alone = rows.filter("not _ok").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
