"""Near copies against a comparison of all pairs of window sets."""

import random

from switchyard.llm.near_copies import near_copies


def _expected(rows, percent):
    sets = {}
    for doc, text in rows:
        words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}
    group = {d: d for d in sets}
    docs = sorted(sets)
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(docs):
            for b in docs[i + 1 :]:
                both = len(sets[a] & sets[b])
                if sets[a] and sets[b] and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {(d, len(sets[d]), group[d], group[d] == d) for d in docs}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(25):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(3, 150))]
        for _ in range(rng.choice([1, 2, 5])):
            words = list(base)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append(" ".join(words))
    hot = [rng.choice(vocabulary) for _ in range(200)]
    for i in range(60):
        words = list(hot)
        words[rng.randrange(200)] = f"x{i}"
        rows.append(" ".join(words))
    rows += [None, "", " \n\t", "one", "One", "ONE  ", "a b c d", "a\nb c\td", "É b c d e", "é b c d e", rows[0], rows[0].upper()]
    rows = list(enumerate(rows))
    rng.shuffle(rows)
    for percent in (80, 85):
        got = near_copies(spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, component_id string"), percent)
        assert {tuple(r) for r in got.collect()} == _expected(rows, percent)


def test_no_link_is_lost_among_documents_just_below_the_threshold(spark):
    # Pairs at 0.87 among others at 0.83: one long shared text, a few words of the pair, and more of its own.
    words = lambda name, n: [f"{name}w{i}" for i in range(n)]
    rows = [(2 * p + k, " ".join(words("t", 300) + words(f"p{p}", 7) + words(f"o{p}x{k}", 23))) for p in range(400) for k in (0, 1)]
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 85).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(d, d - d % 2) for d, _ in rows}


def test_empty_table_and_missing_id(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    rows = near_copies(spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")).collect()
    assert {tuple(r) for r in rows} == {(None, 2, None, True), (1, 2, 1, True)}


def test_copies_that_are_near_to_the_original_alone(spark):
    # Four changed words: 0.87 to the original, 0.76 to every other copy.
    rng = random.Random(5)
    original = [f"w{i}" for i in range(300)]
    rows = [(1000, " ".join(original))]
    for i in range(1500):
        words = list(original)
        for k, at in enumerate(rng.sample(range(10, 290, 5), 4)):
            words[at] = f"x{i}y{k}"
        rows.append((i + 2000, " ".join(words)))
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 85).collect()
    assert len(got) == len(rows) and {r.component_id for r in got} == {1000}
