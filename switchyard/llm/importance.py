"""Importance resampling: draw the documents whose words look most like a target corpus.

Texts are bags of hashed word runs.  A bucket that the target uses more often
than the corpus does speaks for a document.  The draw adds Gumbel noise to the
documents' mean gains and takes the largest sums, which samples without
replacement in proportion to the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchyard.llm.words import column_words, crc32_matrices, cut_out, distinct_spans, slices, spaced_words
from switchyard.session import discard, materialize, ship_package

BUCKETS = 10_000
SEED = 2024


def run_buckets(column: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and hash bucket of every run of up to ``longest`` words, and each text's number of words."""
    body, starts, ends, row = spaced_words(column) if longest > 1 else column_words(column)[:4]
    rows, found = [], []
    for n in range(1, longest + 1):
        whole = np.flatnonzero(row[n - 1 :] == row[: len(row) - n + 1]) if len(row) >= n else np.zeros(0, np.int64)
        different, which = distinct_spans(cut_out(body, starts[whole], ends[whole + n - 1]))
        rows.append(row[whole])
        found.append((crc32_matrices(different) % np.uint32(buckets))[which])
    return np.concatenate(rows), np.concatenate(found), np.bincount(row, minlength=len(column))


def bags(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """Per row of ``docs``: doc_id, ``n_words``, and ``bag``, the 32-bit buckets of its word runs, one after the other."""
    ship_package(docs.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            row, bucket, n_words = run_buckets(batch.column(1), longest, buckets)
            if longest > 1:
                bucket = bucket[np.argsort(row, kind="stable")]
            ends = np.cumsum(np.bincount(row, minlength=len(batch)))
            packed = bucket.astype("<u4").tobytes()
            parts = [packed[4 * a : 4 * b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(parts, pa.binary())], ["doc_id", "n_words", "bag"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(read, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, bag binary")


def bucket_counts(bagged: DataFrame, buckets: int) -> np.ndarray:
    """How many word runs of all texts fall into each bucket; every task adds up its own texts first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for bag in batch.column(0):
                total += np.bincount(np.frombuffer(bag.as_buffer(), "<u4"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for bucket, n in bagged.select("bag").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between the smoothed rates of each bucket in the target and in the corpus."""
    s_all, t_all, n = int(corpus.sum()), int(target.sum()), len(corpus)
    ratio = lambda s, t: (t + 1) * (s_all + n) / ((s + 1) * (t_all + n))
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a standard Gumbel variate that only ``seed`` and the id decide."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def resample(
    docs: DataFrame, target: DataFrame, percent: int, longest: int = 1, buckets: int = BUCKETS, least_words: int = 20, seed: int = SEED
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, by likeness to ``target``.

    ``docs`` has doc_id and text, ``target`` has text; other columns are
    ignored.  Returns per row of ``docs``: doc_id, ``n_features`` (its word
    runs of up to ``longest`` words), ``weight`` (their mean gain, 0 without
    any), ``score`` (weight plus noise) and ``rank`` (1 for the first drawn;
    null if not drawn).  Ties go to the smaller doc_id.  A null text has no
    words; a row without a doc_id has no score and is never drawn; rows that
    share a doc_id are drawn on their own.  Without a target every bucket
    counts alike for its rate in the corpus.

    Only the counts per bucket and the number of documents per score, which
    are whole numbers within a few ten thousands, reach the driver.
    """
    spark = docs.sparkSession
    bagged = materialize(bags(docs, longest, buckets), "word-bags")
    targets = bags(target.select(F.lit(0).alias("doc_id"), "text"), longest, buckets)
    shared = spark.sparkContext.broadcast(bucket_gains(bucket_counts(bagged, buckets), bucket_counts(targets, buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        for batch in batches:
            held = [np.frombuffer(bag.as_buffer(), "<u4") for bag in batch.column(2)]
            weights = [int(gains[b].sum()) // len(b) if len(b) else 0 for b in held]
            sizes = pa.array([len(b) for b in held], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), sizes, pa.array(weights, pa.int64())], ["doc_id", "n_words", "n_features", "weight"])

    kind = dict(docs.dtypes)["doc_id"]
    weighed = bagged.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")
    scored = materialize(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "scores")
    discard(bagged)

    fit = F.coalesce((F.col("n_words") >= least_words) & F.col("score").isNotNull(), F.lit(False))
    histogram = sorted(scored.filter(fit).groupBy("score").count().collect(), reverse=True)
    draws = percent * sum(n for _, n in histogram) // 100
    before, starts = 0, []
    for score, n in histogram:
        if before >= draws:
            break
        starts.append((score, before))
        before += n
    lowest = starts[-1][0] if starts else None
    high = fit & (F.col("score") >= F.lit(lowest)) if starts else F.lit(False)
    place = F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    first = F.broadcast(spark.createDataFrame(starts, "score long, before long"))
    rank = F.col("before") + F.col("place")
    drawn = scored.filter(high).withColumn("place", place).join(first, "score").withColumn("rank", F.when(rank <= draws, rank))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return drawn.select(columns).union(scored.filter(~high).withColumn("rank", F.lit(None).cast("long")).select(columns))
