"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the stage before it kept.  ``run`` writes
every stage's result as a Parquet table in the shared scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm import language, line_chunks, mixing, near_copies, packing
from switchyard.llm.queries import MIX_WEIGHTS, source_domain, tokenizer_file
from switchyard.session import discard, materialize, tune

# The share of all tokens that the mix keeps; documents are not repeated.
MIX_SHARE = 0.8


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is in a known language."""
    tune(spark)
    profiles = language.learn_profiles(docs)
    found = language.identify(docs.select(F.struct("*").alias("doc")), profiles, F.col("doc.text"), F.col("doc.source"), F.col("doc.lang"))
    return found.filter(F.col("language") != language.UNKNOWN).select("doc.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without repeated passages of lines; those of which nothing is left go."""
    tune(spark)
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("doc")
    cleaned = line_chunks.drop_repeated_chunks(docs.select("doc_id", "text", others)).filter("removed_bytes = 0 or trim(text) != ''")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")}
    return cleaned.select(*(new.get(c, F.col("doc")[c].alias(c)) for c in docs.columns))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    tune(spark)
    copies = near_copies.near_copies(docs).filter("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose tokens follow the target weights of the mix."""
    tune(spark)
    sized = docs.select("doc_id", "lang", "source", source_domain(F.col("source")).alias("domain"), mixing.word_count(F.col("text")).alias("tokens"))
    chosen = mixing.mix_sources(sized, MIX_WEIGHTS, share=MIX_SHARE, max_epochs=1).select(F.col("doc_id").alias("chosen"))
    return docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["chosen"]), "left_semi")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces with their places in training sequences."""
    tune(spark)
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        after = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
        discard(docs)
        docs = after
    return docs
