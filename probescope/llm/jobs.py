"""Corpus jobs over a folder of stored tables: each reads whole tables and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probescope.llm import (archives, centroids, contamination, divergence, embedding_duplicates, fingerprints, licenses,
                            packing, quality_model, repetition, sharding, token_files)
from probescope.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _vocabulary() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def repetition_job(spark: SparkSession, root: str) -> DataFrame:
    """Repetition figures of every document, with the verdict of the quality rules."""
    return repetition.repetition_coverage(_table(spark, root, "documents")).drop("line_share", "ngram_share")


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    docs = _table(spark, root, "documents")
    return quality_model.quality_scores(docs, quality_model.train_quality_model(docs, _table(spark, root, "labels")))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates that it belongs to."""
    return fingerprints.near_duplicates(_table(spark, root, "documents"))


def leaked_items_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return contamination.leaked_items(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def archives_job(spark: SparkSession, root: str) -> DataFrame:
    """What the archives of all pages say about each page, after writing them."""
    return archives.archive_and_read(_table(spark, root, "pages"))


def token_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document in the corpus's token files, after writing them."""
    return token_files.tokens_by_document(_table(spark, root, "documents"), _vocabulary())


def packing_job(spark: SparkSession, root: str) -> DataFrame:
    """Place and checksum of every piece of every document in the training sequences."""
    pieces = packing.pack(_table(spark, root, "documents"), _vocabulary())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def licenses_job(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document names."""
    return licenses.license_notices(_table(spark, root, "documents"))


def shards_job(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document in a shuffled corpus."""
    return sharding.document_places(_table(spark, root, "documents"))


def duplicate_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Number of links of every embedding and the group of near duplicates that it belongs to."""
    return embedding_duplicates.near_duplicate_vectors(_table(spark, root, "embeddings"))


def divergence_job(spark: SparkSession, root: str) -> DataFrame:
    """How every source differs from the others of its language, and the words that it favours."""
    return divergence.source_divergence(_table(spark, root, "documents"))


def clusters_job(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding, with the distances to the centroids."""
    return centroids.cluster_vectors(_table(spark, root, "embeddings"))
