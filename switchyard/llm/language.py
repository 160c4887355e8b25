"""Language identification by Bayesian fusion of text, markup, address and host.

The text gives a likelihood per language from byte trigrams.  Priors come from
where a document was found: its host, smoothed towards the host's domain, the
address suffix and the whole corpus.  What the markup declares is weighed by
how often such declarations prove right.  All three are counted by grouped
aggregation over the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.llm.text import byte_arrays
from switchyard.session import materialize, ship_package

# Labelled documents that the trigram profile of a language is learned from, about.
PROFILE_DOCUMENTS = 6000
GRAMS = 1 << 16
# Pseudo-documents by which a level of the host tree leans on the level above.
HOST_SMOOTHING = 10.0
# No language is named below this probability.
CERTAIN = 0.6
# The share of documents thought to be in none of the known languages.
UNKNOWN_PRIOR = 1e-3
UNKNOWN = "und"

_fold = np.arange(256, dtype=np.uint32)
_fold[ord("A") : ord("Z") + 1] += 32
_fold[[9, 10, 11, 12, 13]] = 32


def trigrams(text: np.ndarray) -> np.ndarray:
    """Slots of the byte trigrams of a text that hold a letter or a byte beyond ASCII."""
    folded = _fold[text]
    packed = folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]
    letter = (folded >= 97) & (folded <= 122) | (folded > 127)
    packed = packed[letter[:-2] | letter[1:-1] | letter[2:]]
    return (packed * np.uint32(2654435761)) >> np.uint32(16)


def learn_profiles(labelled: DataFrame, most: int = PROFILE_DOCUMENTS) -> dict[str, np.ndarray]:
    """Log-probability of every trigram slot per language, from about ``most`` documents of each.

    ``labelled`` has doc_id, text and lang.  A language with fewer documents
    gives all of them, so every label has a profile; of the others those with
    the smallest hashed ids are read, which are spread evenly over the corpus.
    """
    ship_package(labelled.sparkSession)
    known = labelled.filter("lang is not null and doc_id is not null").select("doc_id", F.col("lang").cast("string"), F.col("text").cast("string"))
    sizes = known.groupBy("lang").agg(F.count("*").alias("size"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), byte_arrays(batch.column(1))):
                if len(text) > 2:
                    totals.setdefault(lang, np.zeros(GRAMS, np.int64))
                    totals[lang] += np.bincount(trigrams(text), minlength=GRAMS)
        for lang, seen in totals.items():
            slots = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slots)), pa.array(slots), pa.array(seen[slots])], ["lang", "slot", "n"])

    rank = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * F.col("size")
    sample = known.join(F.broadcast(sizes), "lang").filter((F.col("size") <= most) | (rank < most)).select("lang", "text")
    counts = sample.mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    profiles = {}
    for lang, part in counts.groupby("lang"):
        seen = np.full(GRAMS, 0.5)
        seen[part["slot"]] += part["n"]
        profiles[str(lang)] = np.log(seen / seen.sum()).astype(np.float32)
    return profiles


def _text_evidence(docs: DataFrame, text: Column, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Adds ``_text``: log-likelihoods per language, the last one for none of them; null without letters."""
    table = np.stack([*profiles.values(), np.full(GRAMS, -np.log(GRAMS), np.float32)], axis=1) if profiles else np.zeros((GRAMS, 1), np.float32)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            rows = []
            for body in byte_arrays(batch.column("_body")):
                slots = trigrams(body) if len(body) > 2 else ()
                # Every byte lies in three trigrams.
                rows.append((np.bincount(slots, minlength=GRAMS) @ table if len(slots) > 60_000 else table[slots].sum(axis=0)).astype(float) / 3 if len(slots) else None)
            yield pa.RecordBatch.from_arrays([batch.column("_row"), pa.array(rows, pa.list_(pa.float64()))], ["_row", "_text"])

    whole = docs.select(F.struct("*").alias("_row"), text.cast("string").alias("_body"))
    kind = whole.schema["_row"].dataType.simpleString()
    return whole.mapInArrow(score, f"_row {kind}, _text array<double>")


def _normalized(logs: Column) -> Column:
    """Probabilities from logarithms."""
    powers = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(powers, lambda x: x / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], text: Column, host: Column, declared: Column) -> DataFrame:
    """Name the language of every row of ``docs``.

    ``docs`` has the key columns to return; ``text``, ``host`` and ``declared``
    are expressions over them.  Adds ``language`` ("und" if no language is
    certain enough, if the text fits none, or if it has no letters),
    ``probability``, and ``by_text``, the language by the text alone.  A missing
    host or declaration is no evidence.
    """
    ship_package(docs.sparkSession)
    names = [*profiles, UNKNOWN]
    n = len(names)
    lang_list = F.array(*(F.lit(x) for x in names))
    said = F.lower(F.substring_index(declared.cast("string"), "-", 1))
    place = F.lower(host.cast("string"))
    keyed = docs.select(
        F.struct("*").alias("_doc"),
        text.alias("_t"),
        F.coalesce(place, F.lit("")).alias("_host"),
        F.coalesce(F.substring_index(place, ".", -2), F.lit("")).alias("_domain"),
        F.coalesce(F.substring_index(place, ".", -1), F.lit("")).alias("_suffix"),
        F.when(said.isin(names[:-1]), said).otherwise("").alias("_said"),
    )
    keys = ["_host", "_domain", "_suffix", "_said"]
    evidence = _text_evidence(keyed.select("_doc", *keys, F.col("_t")), F.col("_t"), profiles).select(
        F.col("_row._doc").alias("_doc"), *(F.col(f"_row.{k}").alias(k) for k in keys), "_text"
    )
    evidence = materialize(evidence.withColumn("_alone", _normalized(F.col("_text"))), "language-evidence")

    share = lambda i: F.coalesce(F.sum(F.col("_alone")[i]), F.lit(0.0))
    sums = evidence.groupBy(*keys).agg(F.array(*(share(i) for i in range(n))).alias("_sums"))
    sums = materialize(sums, "language-counts")
    add_up = lambda by: sums.groupBy(*by).agg(F.array(*(F.sum(F.col("_sums")[i]) for i in range(n))).alias("_sums"))
    total = F.aggregate("_sums", F.lit(0.0), lambda a, b: a + b)
    lean = lambda above: F.transform("_sums", lambda x, i: (x + HOST_SMOOTHING * above[i]) / (total + HOST_SMOOTHING))

    corpus = np.array((add_up([]).first() or [None])[0] or [0.0] * n, float)
    overall = (corpus + 1) / (corpus.sum() + n)
    overall[-1] = UNKNOWN_PRIOR
    suffixes = add_up(["_suffix"]).select("_suffix", lean(F.array(*(F.lit(float(x)) for x in overall))).alias("_above"))
    domains = add_up(["_suffix", "_domain"]).join(suffixes, "_suffix").select("_domain", lean(F.col("_above")).alias("_above"))
    hosts = add_up(["_domain", "_host"]).join(domains, "_domain").select("_host", lean(F.col("_above")).alias("_prior"))

    # How often each language is declared as which: at most the square of the number of languages.
    trust = {r["_said"]: np.array(r["_sums"]) for r in add_up(["_said"]).collect()}
    spoken = sum((v for k, v in trust.items() if k), np.zeros(n))
    odds = {k: np.log((v + 0.1) / (spoken + 0.1 * n)) for k, v in trust.items() if k}
    said_log = F.array(*(F.lit(0.0) for _ in names))
    for name, row in odds.items():
        said_log = F.when(F.col("_said") == name, F.array(*(F.lit(float(x)) for x in row))).otherwise(said_log)

    fused = F.transform("_text", lambda x, i: x + F.log(F.greatest(F.col("_prior")[i], F.lit(1e-9))) + said_log[i])
    judged = evidence.join(hosts, "_host", "left").withColumn("_all", _normalized(fused))
    best = F.coalesce(F.array_max("_all"), F.lit(0.0))
    pick = lambda column: F.element_at(lang_list, F.array_position(column, F.array_max(column)).cast("int"))
    return judged.select(
        "_doc.*",
        F.when(best >= CERTAIN, pick(F.col("_all"))).otherwise(UNKNOWN).alias("language"),
        best.alias("probability"),
        F.coalesce(pick(F.col("_alone")), F.lit(UNKNOWN)).alias("by_text"),
    )


def visible_text(html: Column) -> Column:
    """The text of a web page without scripts, styles, comments and tags."""
    hidden = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
    return F.regexp_replace(html, hidden, " ")


def declared_language(html: Column) -> Column:
    """The language that the page's root element declares."""
    return F.regexp_extract(html, r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]{2,3})", 1)


def address_host(url: Column) -> Column:
    """The host name of a web address."""
    return F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1)
