"""Classifiers on held-out texts, counts against a plain count, and balance of shards, mix and vectors.

All texts are made up for the tests; "grumble" words stand in for abuse.
"""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from switchyard.llm import embeddings, language, mixing, quality, shards, toxicity


def _sentence(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(1)
    plain = ["river", "stone", "under", "walked", "light", "seven", "paper", "cloud"]
    rows = [(i, _sentence(rng, plain + ["grumblefoot"] * 2 if i % 4 == 0 else plain, 60), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(1000, None, "x"), (1001, "", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 300] + [(None, 1), (5, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.learn(docs, labels)).collect()}
    assert all((got[i] >= 0.5) == bool(y) for i, _, y in rows if i >= 300)
    assert got[1000] == got[1001] < 0.5
    no_labels = toxicity.score(docs, toxicity.learn(docs, labels.limit(0))).collect()
    assert {r.score for r in no_labels} == {0.0}


def _plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]


def test_text_counts_equal_a_plain_count():
    rng = random.Random(2)
    texts = ["", "\n \n", "é", "a b c d e", "a a a a a a a", "x\ny\nx\n x\n", "a|b <c> #é　z"]
    texts += ["".join(rng.choice(["a ", "b ", "é ", "a\n", "$ ", "b"]) for _ in range(80)) for _ in range(60)]
    for text in texts:
        assert quality.text_counts(np.frombuffer(text.encode(), np.uint8))[:5] == _plain_counts(text), text


def test_quality_rules_drop_poor_texts_alone(spark):
    rng = random.Random(3)
    names = [f"{a}{b}" for a in ("ta", "mo", "ri", "sel") for b in ("dan", "vor", "ne", "ka", "lu")]
    rows = [(i, _sentence(rng, [w + "###" for w in names] if i % 5 == 0 else names, 80)) for i in range(500)]
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(300)] + [(None, 0)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.judge_quality(docs, labels).collect()}
    assert all(got[i].kept == (i % 5 != 0 and not got[i].base_failed) for i in range(300, 500))
    assert got[900].base_failed and got[901].base_failed
    assert not [r for r in quality.judge_quality(docs, labels.limit(0)).collect() if r.rule]


def test_shards_keep_equal_texts_together_and_balance(spark):
    rng = random.Random(4)
    texts = [None, "", "same"] * 3 + ["x" * rng.randint(1, 4000) + str(i) for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = shards.shard_documents(docs, block_groups=100).collect()
    by_shard, by_text = defaultdict(list), defaultdict(set)
    for r in rows:
        by_shard[r.shard].append(r)
        by_text[texts[r.doc_id] or ""].add(r.shard)
    assert len(rows) == len(texts) and all(len(s) == 1 for s in by_text.values())
    total = [sum(r.size for r in part) for part in by_shard.values()]
    assert len(total) == 16 and max(total) - min(total) <= 50
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in by_shard.values())
    assert shards.shard_documents(docs.limit(0)).count() == 0


def test_mix_follows_weights_and_hands_shortages_to_siblings(spark):
    rows = [(i, "a", "en", "s1", 10) for i in range(1000)] + [(5000 + i, "a", "de", "s1", 10) for i in range(50)]
    rows += [(9000 + i, "b", "en", "s2", 10) for i in range(2000)] + [(20000, None, None, None, 10)]
    docs = spark.createDataFrame(rows, "doc_id long, domain string, lang string, source string, tokens long")
    got = mixing.mix_sources(docs, {("a",): 1.0, ("b",): 1.0}, tokens=9010, max_epochs=2)
    tokens = {(r.domain, r.lang): r.t for r in got.groupBy("domain", "lang").agg(F.sum("tokens").alias("t")).collect()}
    # The nameless domain and German run out after two epochs; their siblings take over.
    assert tokens[(None, None)] == 20 and tokens[("a", "de")] == 1000
    assert abs(tokens[("a", "en")] - 3495) <= 10 and abs(tokens[("b", "en")] - 4495) <= 10
    assert got.exceptAll(mixing.mix_sources(docs, {("a",): 1.0, ("b",): 1.0}, tokens=9010, max_epochs=2)).count() == 0
    with pytest.raises(ValueError):
        mixing.mix_sources(docs, {("a",): 0.0})
    assert mixing.mix_sources(docs.limit(0), {}).count() == 0


def test_language_from_text_host_and_markup(spark):
    rng = random.Random(5)
    words = {"xa": ["thorn", "wish", "the", "north"], "xb": ["queso", "llano", "el", "zorro"]}
    rows = [(i, _sentence(rng, words[lang], 40), lang, f"www.{lang}.example") for i in range(200) for lang in [["xa", "xb"][i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, host string")
    profiles = language.learn_profiles(docs)
    odd = [(900, None, None, None), (901, "12 34 !!", None, None), (902, "Тихая река течёт мимо старого дома", None, None), (903, "el zorro llano", "xa", None)]
    both = docs.union(spark.createDataFrame(odd, docs.schema))
    got = {r.doc_id: r.language for r in language.identify(both, profiles, F.col("text"), F.col("host"), F.col("lang")).collect()}
    assert all(got[i] == lang for i, _, lang, _ in rows)
    assert got[900] == got[901] == got[902] == "und"


def test_rare_languages_have_profiles(spark):
    rng = random.Random(8)
    rare = ["Тихая река течёт мимо старого дома", "Старый дом стоит у тихой реки", "Мимо дома течёт река"]
    rows = [(i, _sentence(rng, ["thorn", "wish", "the", "north"], 20), "xa", None) for i in range(2000)]
    rows += [(5000 + i, text, "xr", None) for i, text in enumerate(rare)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, host string")
    profiles = language.learn_profiles(docs, most=50)
    assert set(profiles) == {"xa", "xr"}
    found = language.identify(docs, profiles, F.col("text"), F.col("host"), F.col("lang"))
    assert {(r.lang, r.language) for r in found.collect()} == {("xa", "xa"), ("xr", "xr")}


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(40, 16))
    vectors = np.concatenate([base + rng.normal(size=base.shape) * 0.1 * k for k in range(4)])
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    rows += [(500, rows[0][1], 0), (501, None, 0), (502, [0.0] * 16, 0), (503, [math.nan] * 16, 0), (504, [None] * 16, 0), (505, rows[0][1], None)]
    got = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, y in rows if i <= 500}
    label = {i: y for i, _, y in rows}
    near = {i: {j for j in unit if j != i and label[i] == label[j] and unit[i] @ unit[j] >= 0.98} for i in unit}
    assert {r.vec_id: r.n_links for r in got} == {i: len(near.get(i, ())) for i, *_ in rows}
    for r in got:
        reached, todo = {r.vec_id}, [r.vec_id]
        while todo:
            new = near.get(todo.pop(), set()) - reached
            reached |= new
            todo += new
        assert r.component_id == min(reached)
