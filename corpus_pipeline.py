"""The corpus pipeline: from stored documents to packed training sequences.

Each stage reads what the one before it kept.  Quality rules and a quality
classifier drop poor texts, near duplicates shrink to one document each,
documents that hold benchmark items go, and the rest is packed into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from probescope.llm import contamination, fingerprints, packing, quality_model, repetition
from probescope.session import stored
from probescope.sources.tables import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are long and varied enough."""
    return repetition.keep_varied(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resemble those labelled as good."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    # Labels may name documents that earlier stages dropped; their texts still tell good from poor.
    every = spark.read.parquet(table_path(sf_dir, "documents"))
    return quality_model.keep_good(docs, quality_model.train_quality_model(every, labels))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return fingerprints.keep_first_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return contamination.keep_clean(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents, placed in training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, storing each result before the next stage reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
