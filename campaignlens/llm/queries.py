"""The operators over their tables, with production parameters, as functions of ``(spark, root)``.

``root`` holds ``<table>.parquet``. Tokenizer files are taken from ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.llm import (
    bpe, exact_dedup, line_dedup, mixing, near_dedup, personal_data, quality, sentence_pieces, storage, token_alignment,
    token_store, topk_search, whitening,
)


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _digests(encoded: DataFrame) -> DataFrame:
    """Number and digest of ``ids``, and digest of ``decoded``."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_id_store(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token ids to a new store and check every document read back."""
    path = storage.run_folder(spark, "token-store")
    token_store.write_tokens(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_path(), path)
    return token_store.document_checksums(spark, path)


def source_mixing(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document by a mix with source weights 1, 2, 3 in turn, three epochs at most."""
    return mixing.mixing_plan(spark.read.parquet(f"{root}/documents.parquet"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents equal but for the case of A-Z, and the one kept of each."""
    return exact_dedup.exact_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return _digests(bpe.encode_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_path()))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose five-word shingle sets are at least 85% alike, directly or in a chain."""
    return near_dedup.near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by both views of the co-trained classifier, and whether it stays."""
    docs, labels = (spark.read.parquet(f"{root}/{table}.parquet") for table in ("documents", "labels"))
    return quality.classify_quality(docs, labels)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding with all others."""
    return topk_search.top_k(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0)


def site_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Text of all web pages without the lines that their site repeats."""
    return line_dedup.drop_site_boilerplate(spark.read.parquet(f"{root}/pages.parquet"), least_pages=2)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in every document: counts per kind and all spans."""
    return personal_data.find_personal_data(spark.read.parquet(f"{root}/documents.parquet"))


def token_alignment_figures(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of every document line up between the byte-level and the piece vocabulary."""
    return token_alignment.align_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_path(), piece_model_path())


def embedding_whitening(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their eight directions of largest variance, scaled to unit variance."""
    whitened = whitening.whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
    return whitened.withColumn("deviation", F.col("deviation").cast("long"))


def sentence_piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's ids under the piece vocabulary and of the text decoded from them."""
    return _digests(sentence_pieces.encode_documents(spark.read.parquet(f"{root}/documents.parquet"), piece_model_path()))
