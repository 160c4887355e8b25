"""Toxicity scores from a linear classifier over character n-grams.

A text is the set of its n-grams.  Each n-gram counts as much as its naive
Bayes log-count ratio between toxic and harmless texts says, and a logistic
regression over these scaled features gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.text import FOLDED_VALUES, byte_arrays, distinct, span_hashes, span_sums
from switchyard.session import ship_package

GRAM = 4
SLOTS = 1 << 20
# Labelled documents of each class that the classifier is fitted on, at most.
FIT_DOCUMENTS = 4000
# Texts that an n-gram must occur in to count, and the least log-count ratio.
FEWEST, LEAST_RATIO = 3, 1.0
# Texts of average content that each class is padded with.
SMOOTHING = 10.0
STEPS, RATE, PENALTY = 300, 0.5, 1e-4


def grams(text: np.ndarray) -> np.ndarray:
    """Sorted distinct slots of the n-grams of a text, upper-case A-Z read as lower-case."""
    n = len(text) - GRAM + 1
    if n < 1:
        return np.zeros(0, np.int64)
    starts = np.arange(n)
    return distinct((span_hashes(span_sums(text, FOLDED_VALUES), starts, starts + GRAM) % np.uint64(SLOTS)).astype(np.int64))


def fit_weights(texts: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Weight per slot and the intercept, from the slots of each text and its label."""
    sizes = np.array([(toxic == 0).sum(), (toxic == 1).sum()], float)
    if not sizes.all():
        return np.zeros(SLOTS, np.float32), 0.0
    counts = np.zeros((2, SLOTS))
    for slots, label in zip(texts, toxic):
        counts[int(label)][slots] += 1
    # Both classes are smoothed towards the n-gram's overall share of texts.
    overall = counts.sum(axis=0) / sizes.sum()
    rates = (counts + SMOOTHING * overall) / (sizes[:, None] + SMOOTHING)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.log(rates[1] / rates[0])
    ratio[(counts.sum(axis=0) < FEWEST) | (np.abs(ratio) < LEAST_RATIO)] = 0
    kept = [slots[ratio[slots] != 0] for slots in texts]
    row = np.repeat(np.arange(len(kept)), [len(k) for k in kept])
    used, column = np.unique(np.concatenate(kept) if kept else np.zeros(0, np.int64), return_inverse=True)
    value = ratio[used][column] / np.sqrt(np.array([max(len(t), 1) for t in texts]))[row]
    weight, intercept = np.ones(len(used)), 0.0
    share = np.where(toxic > 0, 0.5 / max(toxic.sum(), 1), 0.5 / max((1 - toxic).sum(), 1))
    pace, pace0 = np.full(len(used), 1e-8), 1e-8
    for _ in range(STEPS):  # gradient descent with a step size per weight
        margin = np.bincount(row, value * weight[column], len(texts)) + intercept
        miss = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic) * share
        slope = np.bincount(column, value * miss[row], len(used)) + PENALTY * (weight - 1)
        pace += slope**2
        pace0 += miss.sum() ** 2
        weight -= RATE * slope / np.sqrt(pace)
        intercept -= RATE * miss.sum() / np.sqrt(pace0)
    weights = np.zeros(SLOTS, np.float32)
    weights[used] = ratio[used] * weight
    return weights, float(intercept)


def learn(docs: DataFrame, labels: DataFrame, most: int = FIT_DOCUMENTS) -> tuple[np.ndarray, float]:
    """Fit the classifier on at most ``most`` documents of each class.

    ``labels`` has doc_id and ``toxic`` (0 or 1; other rows are left out), and
    ``docs`` the texts.  The documents are the first in the order of their hashed ids.  The
    fit runs in one task, whose input that bound limits.  Without documents of
    both classes, every text scores 0.
    """
    ship_package(docs.sparkSession)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        texts = [np.frombuffer(s, "<u4").astype(np.int64) for s in pdf["slots"]]
        weights, intercept = fit_weights(texts, pdf["toxic"].to_numpy(float))
        return pd.DataFrame({"weights": [weights.tobytes()], "intercept": [intercept]})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [grams(text).astype("<u4").tobytes() for text in byte_arrays(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(slots, pa.binary())], ["toxic", "slots"])

    known = labels.filter("doc_id is not null").select("doc_id", F.col("toxic").cast("int"))
    first = lambda label: known.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = docs.join(F.broadcast(first(0).union(first(1))), "doc_id").select("toxic", F.col("text").cast("string"))
    slots = sample.mapInArrow(read, "toxic int, slots binary")
    found = slots.groupBy().applyInPandas(fit, "weights binary, intercept double").first()
    if found is None:
        return np.zeros(SLOTS, np.float32), -np.inf
    weights = np.frombuffer(found["weights"], np.float32)
    return weights, found["intercept"] if weights.any() else -np.inf


def score(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """doc_id and ``score``, the probability from 0 to 1 that the text is toxic; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, intercept = shared.value
        for batch in batches:
            slots = (grams(text) for text in byte_arrays(batch.column(1)))
            margins = np.array([weights[s].sum(dtype=float) / max(len(s), 1) ** 0.5 for s in slots]) + intercept
            with np.errstate(over="ignore"):
                scores = 1 / (1 + np.exp(-margins))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(rate, f"doc_id {kind}, score double")
