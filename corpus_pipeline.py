"""From raw documents to training ids: filter, deduplicate, mix and encode a corpus.

Each stage is a function of ``(spark, docs, root)`` that works on all documents the stage
before it kept; ``root`` is the folder of the raw tables. Every stage but the last returns
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.llm import bpe, exact_dedup, mixing, near_dedup, quality, storage
from campaignlens.llm.queries import tokenizer_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the co-trained classifier accepts."""
    return quality.drop_rejected(docs, spark.read.parquet(f"{root}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose five-word shingle sets are at least 80% alike."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out until their sources have their target weights."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    encoded = bpe.encode_documents(docs, tokenizer_path(), keep_text=True)
    return encoded.select(
        "doc_id", F.size("ids").alias("n_tokens"), "ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip")
    )


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_copies),
    ("MinHash near-dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each returns before the next reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = storage.materialize(stage(spark, docs, root), name.lower().replace(" ", "-"))
    return docs
