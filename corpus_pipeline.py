"""Prepare a corpus for training: filter, remove near-duplicates, mask secrets, mix, tokenize.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. Between stages the
documents are written out and read again, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import bpe, mixing, quality_rules, secrets, simhash
from marketlens.llm.storage import free_names, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves, or are far from their language."""
    return quality_rules.keep_good(docs, quality_rules.language_references(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints nearly agree."""
    return simhash.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace passwords, keys and random strings in the texts by a mask."""
    model = secrets.train(secrets.random_strings(spark).union(secrets.ordinary_strings(docs)))
    (spans,) = free_names(docs, "spans")
    found = secrets.find_secrets(docs, model, spans=spans)
    masked = found.withColumn("text", secrets.mask_secrets(F.col("text"), F.col(spans)))
    n_chars = F.when(F.size(spans) > 0, F.length("text")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source to its share of the mix, in random order."""
    return mixing.mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_documents(docs, bpe.read_vocabulary())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
