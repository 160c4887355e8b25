"""Every stage of the corpus pipeline on a small corpus with columns that clash with its own names."""

import random

import pytest

import corpus_pipeline

CLASHES = ["language", "epoch", "removed_bytes", "domain", "tokens", "doc", "kept", "chosen"]


@pytest.fixture(scope="module")
def docs(spark, data_root):
    rng = random.Random(8)
    plain = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").filter("text is not null").limit(120).collect()
    passage = "\n".join(" ".join(rng.choice(["the", "of", "and", "with"]) + str(rng.randrange(9)) for _ in range(8)) for _ in range(4))
    rows = [(r.doc_id, r.text, r.lang, r.source, r.n_chars) for r in plain]
    long = max(rows, key=lambda r: len(r[1]))
    # Made-up rows: a near copy, two texts with one shared passage, and symbols in no language.
    added = [long[1] + " indeed", f"{rows[0][1]}\n{passage}", f"{passage}\na line that stands nowhere else\nand another", "?!?! ++++ 12 34"]
    rows += [(10_000 + i, text, *rows[0][2:4], len(text)) for i, text in enumerate(added)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHES)
    return spark.createDataFrame([(*r, *(f"{c} {r[0]}" for c in CLASHES)) for r in rows], schema).cache()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_filtering_stages_keep_all_columns(spark, docs, name, stage):
    before, after = {r.doc_id: r for r in docs.collect()}, stage(spark, docs, "").collect()
    assert after and after[0].__fields__ == docs.columns and len({r.doc_id for r in after}) == len(after) < len(before) + (name == "repeated lines")
    for r in after:
        assert [r[c] for c in CLASHES] == [f"{c} {r.doc_id}" for c in CLASHES]
        assert r.n_chars == (before[r.doc_id].n_chars if r.text == before[r.doc_id].text else len(r.text))
    kept = {r.doc_id: r.text for r in after}
    if name == "language":
        assert 10_003 not in kept and 10_000 in kept
    if name == "repeated lines":
        assert len(kept[10_002]) < len(before[10_002].text) and kept[10_001].count("\n") >= 3
    if name == "near copies":
        assert 10_000 not in kept and 10_003 in kept
    assert stage(spark, docs.limit(0), "").count() == 0


def test_packing_places_every_document(spark, docs):
    pieces = corpus_pipeline.packed(spark, docs, "").collect()
    assert {r.doc_id for r in pieces} == {r.doc_id for r in docs.collect()}
