"""Repeated lines against a direct search over the chunks of every text."""

import random

import numpy as np

from switchyard.llm.line_chunks import drop_repeated_chunks, line_chunks


def _chunks(text):
    raw = np.frombuffer((text or "").encode(), np.uint8)
    start, end, _ = line_chunks(raw)
    return [(int(a), int(b), raw[a:b].tobytes()) for a, b in zip(start, end)]


def _without_repeated_runs(texts):
    """Tries every run of two or more filled lines against all that stands before it."""
    seen, left = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip()]
        runs = [(a, b) for k, a in enumerate(filled) for b in filled[k + 1 :]]
        gone, here = set(), {}
        for a, b in runs:
            body = "\n".join(lines[a : b + 1])
            if body in seen or here.setdefault(body, b) < a:
                gone.update(range(a, b + 1))
        seen |= here.keys()
        left.append([line for i, line in enumerate(lines) if i not in gone])
    return left


def test_later_copies_go_and_first_ones_stay(spark):
    rng = random.Random(2)
    line = lambda: " ".join(rng.choice(["red", "green", "blué", "grey"]) + str(rng.randrange(99)) for _ in range(4))
    shared = [[line() for _ in range(rng.randint(2, 12))] for _ in range(6)]
    shared[0].insert(1, "")
    texts = [None, "", "\n\n\n", "one line", "a b\nc d", "a b\nc d", "e\ne\ne", "f\nf\nf\nf\nf", "one line\nsomething else"]
    for _ in range(60):
        passage = rng.choice(shared)
        part = passage[rng.randint(0, 1) : rng.randint(2, len(passage))]
        texts.append("\n".join([line() for _ in range(rng.randint(0, 5))] + part + [line() for _ in range(rng.randint(0, 3))]))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = drop_repeated_chunks(spark.createDataFrame(rows[::-1], "doc_id long, text string, body string")).collect()
    after = {r.doc_id: r.text for r in got}
    assert after[0] is None and len(after) == len(rows)
    filled = lambda lines: [x for x in lines if x]
    assert [filled((after[i] or "").split("\n")) for i in range(len(rows))] == [filled(x) for x in _without_repeated_runs(texts)]
    assert sum(r.removed_chunks for r in got) > 0
    assert all(len((t or "").encode()) - len((r.text or "").encode()) == r.removed_bytes for r in got for t in [texts[r.doc_id]])


def test_cuts_do_not_depend_on_what_stands_before():
    lines = [f"line number {i} of a passage" for i in range(40)]
    alone = {body for *_, body in _chunks("\n".join(lines))}
    moved = {body for *_, body in _chunks("\n".join(["something else", "and more", *lines]))}
    assert len(alone & moved) >= len(alone) - 1


def test_empty_table_and_missing_id(spark):
    assert drop_repeated_chunks(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    rows = drop_repeated_chunks(spark.createDataFrame([(None, "a b\nc d"), (1, "a b\nc d")], "doc_id long, text string")).collect()
    assert {r.text for r in rows} == {"a b\nc d"}


def test_chunks_follow_the_lines_and_cover_them():
    lines = [f"line number {i} of a passage" for i in range(40)]
    bodies = [body.decode() for *_, body in _chunks("\n".join(lines))]
    assert "\n".join(bodies) == "\n".join(lines)
    assert 5 < len(bodies) < 30 and max(len(b.split("\n")) for b in bodies) > 2
