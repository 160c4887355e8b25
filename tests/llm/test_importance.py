"""Importance resampling against a plain computation over every document."""

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest

from switchyard.llm.importance import resample

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _runs(text, longest):
    words = WORD.findall(re.sub(rb"[A-Z]+", lambda m: m[0].lower(), (text or "").encode()))
    return len(words), [b" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def _drawn(docs, target, percent, longest, buckets, least):
    count = lambda texts: Counter(zlib.crc32(r) % buckets for t in texts for r in _runs(t, longest)[1])
    corpus, wanted = count(t for _, t in docs), count(target)
    s_all, t_all = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((corpus[b] + 1) * (t_all + buckets))))
    out, fit = {}, []
    for doc_id, text in docs:
        n_words, runs = _runs(text, longest)
        weight = sum(gain(zlib.crc32(r) % buckets) for r in runs) // len(runs) if runs else 0
        h = int(sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = [len(runs), weight, score, None]
        if n_words >= least:
            fit.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(fit)[: percent * len(fit) // 100], 1):
        out[doc_id][3] = rank
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (3, 50)])
def test_draws_equal_a_plain_computation(spark, longest, buckets):
    texts = [None, "", " .,; ", "Éa-ß 中文 x9\x00y", "one", "THE end. The End", "long " * 30_000]
    texts += [" ".join(f"w{(i * j) % 37}" for j in range(i % 60)) for i in range(300)]
    docs = list(enumerate(texts))
    target = ["w1 w2 w3 the end", None, "w5 w10"]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(5)
    got = resample(table, spark.createDataFrame([(t,) for t in target], "text string"), 10, longest, buckets, least_words=5).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == _drawn(docs, target, 10, longest, buckets, 5)


def test_equal_scores_go_to_smaller_ids_and_odd_rows_stay(spark):
    text = " ".join("abcdefghijklmnopqrstuvwxyz")
    table = spark.createDataFrame([(7, text)] * 6 + [(None, text), (8, None)], "doc_id long, text string")
    empty = table.limit(0)
    rows = resample(table, empty, 50).collect()
    assert len(rows) == 8 and sorted(r.rank for r in rows if r.rank) == [1, 2, 3]
    assert [r.score for r in rows if r.doc_id is None] == [None]
    assert resample(empty, table, 50).collect() == []
