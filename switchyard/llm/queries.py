"""Corpus jobs over a folder of tables, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm import embeddings, importance, language, line_chunks, mixing, near_copies, packing, passages, phrase_index, quality, shards, toxicity
from switchyard.sources.tables import load

# Target mix: weights among siblings, by path from the root of the tree.
MIX_WEIGHTS = {
    ("crawl",): 1.0,
    ("curated",): 2.0,
    ("crawl", "en"): 3.0,
    ("curated", "en"): 2.0,
}
# Sources gathered by crawling; all others were picked by hand.
CRAWLED = ("src0",)


def tokenizer_file() -> str:
    """The vocabulary that sequences are packed for, in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def source_domain(source: Column) -> Column:
    """The top level of the mixing tree that a source belongs to."""
    return F.when(source.isin(*CRAWLED), "crawl").otherwise("curated")


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page, from its text, markup, address and host."""
    profiles = language.learn_profiles(load(spark, tables_dir, "documents"))
    pages = load(spark, tables_dir, "pages").select("page_id", "url", "html")
    html = F.col("html")
    found = language.identify(pages, profiles, language.visible_text(html), language.address_host(F.col("url")), language.declared_language(html))
    return found.select("page_id", "url", "language", "probability", "by_text")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents, with repeats, that a training mix takes from every domain, language and source."""
    docs = load(spark, tables_dir, "documents")
    sized = docs.select("doc_id", source_domain(F.col("source")).alias("domain"), "lang", "source", mixing.word_count(F.col("text")).alias("tokens"))
    return mixing.mix_sources(sized, MIX_WEIGHTS)


def grouped_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return near_copies.near_copies(load(spark, tables_dir, "documents"), percent=85)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token piece of the documents with its training sequence and place there."""
    return packing.pack_documents(load(spark, tables_dir, "documents"), tokenizer_file())


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without passages of several lines that an earlier document has too."""
    return line_chunks.drop_repeated_chunks(load(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels is held out to measure accuracy."""
    docs = load(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = load(spark, tables_dir, "labels").filter(~held_out).select("doc_id", "toxic")
    scored = toxicity.score(docs, toxicity.learn(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its shard of nearly equal bytes and its place there."""
    placed = shards.shard_documents(load(spark, tables_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    judged = quality.judge_quality(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"))
    base = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*base, "rule")


def grouped_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates and the group it belongs to."""
    return embeddings.near_vectors(load(spark, tables_dir, "embeddings"), least=0.98)


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is cut from every document because an earlier one has it, and a digest of the rest."""
    cut = passages.repeated_passages(load(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the tenth of the documents drawn by it."""
    return importance.resample(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"), percent=10)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words and benchmark items of which it repeats ten words in a row."""
    found = phrase_index.find_phrases(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"), window=10)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["words"])
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "spans")
