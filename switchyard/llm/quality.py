"""Quality rules learned as an ordered list of threshold conditions.

Statistics of every text are counted in one pass.  From labelled documents,
sequential covering grows one conjunction of thresholds at a time on one part
of the rows, prunes it on the other, and goes on with the rows that no rule
covers yet.  The list is emitted as a Spark conditional expression.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.llm.text import SPACE, WINDOW, byte_arrays, distinct, span_hashes, span_sums, window_hashes, word_bounds
from switchyard.session import materialize, ship_package

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_lines"]
# Measures that rules may test, each as a share of another count.
MEASURES = {
    "word_length": ("word_chars", "n_words"),
    "symbols": ("n_symbols", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "exclamations": ("n_marks", "n_words"),
}
# Labelled documents that rules are learned from, at most.
LEARN_DOCUMENTS = 20_000
# Thresholds tried per measure, conditions per rule, rules per list.
CUTS, CONDITIONS, RULES = 64, 3, 12
# Share of poor documents, and their number, that a rule must reach on rows it was not grown on.
PRECISION, SUPPORT = 0.95, 5

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def text_counts(text: np.ndarray) -> list[int]:
    """The COUNTS of one text."""
    starts, ends = word_bounds(text)
    n = len(starts)
    if not n:
        return [0, 0, int(_SYMBOL[text].sum()), 0, 0, 0, 0, 0]
    sums = span_sums(text)
    breaks = np.flatnonzero(text == 10)
    first, last = np.append(0, breaks + 1), np.append(breaks, len(text))
    filled = np.searchsorted(starts, last) > np.searchsorted(starts, first)
    lines = span_hashes(sums, first[filled], last[filled])
    repeated = 0
    if n > WINDOW:
        windows = window_hashes(span_hashes(sums, starts, ends))
        order = np.argsort(windows)
        same = windows[order[1:]] == windows[order[:-1]]
        twice = np.zeros(n + 1, np.int64)
        found = np.zeros(len(windows), bool)
        found[order[1:][same]] = found[order[:-1][same]] = True
        twice[: len(windows)] += found
        twice[WINDOW : WINDOW + len(windows)] -= found
        repeated = int((np.cumsum(twice) > 0).sum())
    points = int((~SPACE[text] & ((text & 0xC0) != 0x80)).sum())
    capitals = int(((text >= 65) & (text <= 90)).sum())
    return [n, points, int(_SYMBOL[text].sum()), len(lines) - len(distinct(lines)), repeated, capitals, int((text == 33).sum()), len(lines)]


def count_texts(docs: DataFrame) -> DataFrame:
    """doc_id and the COUNTS of every text; a null text has none."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.array([text_counts(text) for text in byte_arrays(batch.column(1))], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in table.T)], ["doc_id", *COUNTS])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(count, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS))


Rule = list[tuple[str, str, float]]


def _covers(rule: Rule, measures: dict[str, np.ndarray], n: int) -> np.ndarray:
    covered = np.ones(n, bool)
    for name, side, cut in rule:
        covered &= measures[name] >= cut if side == ">=" else measures[name] <= cut
    return covered


def learn_rules(measures: dict[str, np.ndarray], poor: np.ndarray) -> list[Rule]:
    """Rules for poor documents, most telling first.

    Two thirds of the rows grow a rule by the information gained per condition;
    the last third drops conditions that do not help there, and ends the list
    once a rule is not precise enough.
    """
    n = len(poor)
    grow = np.arange(n) % 3 != 2
    left, rules = np.ones(n, bool), []
    while len(rules) < RULES:
        rule: Rule = []
        covered = left & grow
        while len(rule) < CONDITIONS and (covered & ~poor).any() and (covered & poor).any():
            base, best = np.log2(poor[covered].mean()), (0.0, None)
            for name, values in measures.items():
                seen, bad = values[covered], poor[covered]
                for cut in np.unique(np.quantile(seen, np.linspace(0, 1, CUTS))):
                    for side, hit in ((">=", seen >= cut), ("<=", seen <= cut)):
                        if hits := int(bad[hit].sum()):
                            best = max(best, (hits * (np.log2(hits / hit.sum()) - base), (name, side, float(cut))), key=lambda x: x[0])
            if best[1] is None:
                break
            rule.append(best[1])
            covered &= _covers([best[1]], measures, n)
        worth = lambda r: (lambda c: (poor[c].sum() + 1) / (c.sum() + 2))(_covers(r, measures, n) & left & ~grow)
        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule.pop()
        held = _covers(rule, measures, n) & left & ~grow
        if not rule or poor[held].sum() < SUPPORT or poor[held].mean() < PRECISION:
            break
        rules.append(rule)
        left &= ~_covers(rule, measures, n)
    return rules


def measure(name: str) -> Column:
    """A measure over the COUNTS columns; 0 where there is nothing to share among."""
    part, whole = MEASURES[name]
    return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))


def matched_rule(rules: list[Rule]) -> Column:
    """The number of the first rule that holds, from 1; null if none does."""
    found = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        holds = F.lit(True)
        for name, side, cut in rule:
            holds &= measure(name) >= cut if side == ">=" else measure(name) <= cut
        found = F.when(holds, number).otherwise(found)
    return found


def judge_quality(docs: DataFrame, labels: DataFrame, most: int = LEARN_DOCUMENTS) -> DataFrame:
    """The COUNTS of every document, whether it fails the base limits, and whether to keep it.

    ``labels`` has doc_id and ``quality`` (0 poor, 1 good; other rows are left
    out); rules are learned from the first ``most`` in the order of their hashed
    ids.  ``base_failed``: under ten words, or over a fifth of them in repeated
    five-word windows.  ``rule`` is the learned rule that a document meets; it
    is kept if it meets none and does not fail the base limits.
    """
    counts = materialize(count_texts(docs), "text-counts")
    chosen = labels.filter("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = counts.join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", *(measure(m).alias(m) for m in MEASURES)).toPandas()
    rows = rows.sort_values(["doc_id", "quality"])
    rules = learn_rules({m: rows[m].to_numpy(float) for m in MEASURES}, rows["quality"].to_numpy() == 0)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = counts.withColumn("base_failed", failed).withColumn("rule", matched_rule(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
