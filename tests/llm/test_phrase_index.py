"""Phrase search against a direct comparison of all word runs."""

import random
import re

import numpy as np
import pytest

from switchyard.llm import phrase_index
from switchyard.llm.phrase_index import Searcher, build_index, find_phrases

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    raw = re.sub(rb"[A-Z]+", lambda m: m[0].lower(), (text or "").encode())
    return [(m[0], m.start(), m.end()) for m in WORD.finditer(raw)]


def _direct(docs, items, window):
    out = []
    for doc_id, text in docs:
        words = _words(text)
        hit, found = set(), set()
        for item_id, item in items:
            run = [w[0] for w in _words(item)]
            size = min(window, len(run))
            asked = {tuple(run[i : i + size]) for i in range(len(run) - size + 1)} if run else set()
            for i in range(len(words) - size + 1):
                if tuple(w[0] for w in words[i : i + size]) in asked:
                    hit.update(range(i, i + size))
                    found.add(item_id)
        spans = []
        for i in sorted(hit):
            if spans and spans[-1][0] + spans[-1][1] == i:
                spans[-1] = (spans[-1][0], spans[-1][1] + 1, spans[-1][2], words[i][2])
            else:
                spans.append((i, 1, words[i][1], words[i][2]))
        out.append((doc_id, len(words), spans, sorted(found - {None})))
    return sorted(out, key=repr)


@pytest.mark.parametrize("block, texts", [(50_000, 1 << 16), (7, 20)])
def test_spans_equal_a_direct_search(spark, monkeypatch, block, texts):
    monkeypatch.setattr(phrase_index, "INDEX_TEXTS", texts)
    rng = random.Random(3)
    vocabulary = ["Red", "blue", "7", "ÉTÉ", "été", "a", "b", "x1"]
    text = lambda n, some=vocabulary: rng.choice([" ", ", ", "\n"]).join(rng.choice(some) for _ in range(n))
    items = [(i, text(rng.randint(4, 15))) for i in range(25)] + [(30, "b a"), (31, None), (32, " . "), (None, "x1 x1 x1 x1"), (33, text(9)), (33, text(9))]
    docs = [(i, text(rng.randint(0, 60), vocabulary + ["other"])) for i in range(150)]
    docs += [(200, None), (201, ""), (7, "red"), (None, items[0][1]), (202, items[1][1] + "!" + items[2][1]), (203, (items[3][1] + " ") * 3000)]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, spans string").repartition(3)
    got = find_phrases(table, spark.createDataFrame(items, "item_id long, text string"), 4, block).collect()
    got = sorted([(r.doc_id, r.n_words, [tuple(s) for s in r.spans], sorted(r["items"])) for r in got], key=repr)
    assert got == _direct(docs, items, 4)
    assert any(len(r[2]) > 1 for r in got)


def test_index_finds_every_place():
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 4, 500)
    codes[-1] = 0
    searcher = Searcher(**build_index(codes))
    for phrase in ([1], [2, 3], [1, 1, 2], [3, 3, 3, 3]):
        low, high = searcher.ranges(np.array([phrase]))
        want = [i for i in range(len(codes)) if codes[i : i + len(phrase)].tolist() == phrase]
        assert sorted(searcher.locate(np.arange(low[0], high[0])).tolist()) == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in find_phrases(docs, items).collect()] == [(1, 2, [], [])]
    assert find_phrases(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).collect() == []
