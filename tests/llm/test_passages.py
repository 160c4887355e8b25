"""Repeated passages against a search for every 50-byte string, and the merge against a plain sort."""

import random

from switchyard.llm.passages import LENGTH, front_code, merge_runs, repeated_passages


def _expected(rows):
    first = {}
    texts = {doc: (text or "").encode() for doc, text in rows}
    for doc in sorted(texts):
        for i in range(len(texts[doc]) - LENGTH + 1):
            first.setdefault(texts[doc][i : i + LENGTH], doc)
    out = {}
    for doc, text in texts.items():
        gone = [False] * len(text)
        for i in range(len(text) - LENGTH + 1):
            if first[text[i : i + LENGTH]] < doc:
                gone[i : i + LENGTH] = [True] * LENGTH
        out[doc] = bytes(b for b, g in zip(text, gone) if not g)
    return out


def test_merge_equals_a_sort():
    rng = random.Random(1)
    strings = [bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 9))) for _ in range(400)]
    for k in (1, 2, 7):
        runs = [sorted(strings[i::k]) for i in range(k)] + [[]]
        merged = list(merge_runs([(front_code(run)[0], run) for run in runs]))
        got = [runs[r][i] for r, i, _ in merged]
        assert got == sorted(strings)
        for before, after, (_, _, shared) in zip(got, got[1:], merged[1:]):
            assert before[:shared] == after[:shared] and before[: shared + 1] != after[: shared + 1] or before == after


def test_equals_a_search_for_every_string(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 8)))
    passages = [" ".join(word() for _ in range(rng.randint(8, 60))) for _ in range(12)]
    rows = [None, "", "short", "ab" * 40, "ba" * 60, "x" * 49, "x" * 50, "x" * 130]
    for _ in range(120):
        parts = []
        for _ in range(rng.randint(1, 4)):
            passage = rng.choice(passages)
            a = rng.randint(0, len(passage) // 2)
            parts += [" ".join(word() for _ in range(rng.randint(0, 20))), passage[a : rng.randint(a, len(passage))]]
        rows.append(rng.choice(["", " "]).join(parts))
    rows += rows[10:14]
    rng.shuffle(rows)
    rows = list(enumerate(rows))
    got = repeated_passages(spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, spans int")).collect()
    expected = _expected(rows)
    assert {r.doc_id: bytes(r.kept) for r in got} == expected
    for r in got:
        assert r.n_bytes - sum(s.end - s.start for s in r.spans) == len(r.kept)
        assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
