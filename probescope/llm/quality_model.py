"""Quality scores for whole texts, learned from labelled documents.

A document is described by its make-up alone: lengths, kinds of characters,
and how varied its words are.  An additive model is trained on a bounded
sample of labelled documents and then scores every document inside the scan.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from probescope.llm.additive_model import AdditiveModel
from probescope.llm.arrow import per_text, rows_where

#: Labelled rows used for training, those with the smallest hashes of their ids.
SAMPLE_ROWS = 20_000
GOOD = 0.7
_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:", b"!?", b"'\"()-",
            b"#*$%&|<>", b"@/\\_=+~^`[]{}", b"\n", bytes(range(128, 256)))
_CLASS_OF_BYTE = np.array([[code in group for group in _CLASSES] for code in range(256)], float)


def describe(text: str | None) -> list[float]:
    """Features of one text; a null text counts as empty."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    n_bytes, n_words = max(1, len(raw)), max(1, len(words))
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _CLASS_OF_BYTE / n_bytes
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return [float(np.log1p(len(words))), n_bytes / n_words, *shares.tolist(), len(set(words)) / n_words,
            len(set(zip(words, words[1:]))) / max(1, n_words - 1), len(set(lines)) / max(1, len(lines)),
            n_words / max(1, len(lines))]


def held_out(id_column: str) -> Column:
    """Rows kept from training: a quarter of the ids, chosen by checksum."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_quality_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        label_column: str = "quality", sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit the model to at most ``sample_rows`` labelled documents outside the held-out quarter.

    Rows without an id or a label are left out; an id labelled both ways
    counts as label 0.
    """
    known = (labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull() & ~held_out(id_column))
             .groupBy(F.col(id_column).alias("_id")).agg(F.min(label_column).cast("double").alias("_label"))
             .orderBy(F.xxhash64("_id"), "_id").limit(sample_rows))
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    sample = texts.join(F.broadcast(known), "_id").dropDuplicates(["_id"])  # at most sample_rows ids are broadcast
    schema = StructType([StructField("features", ArrayType(DoubleType()))])
    rows = per_text(sample, ["_id", "_label"], "_text", schema, lambda texts: [(describe(t),) for t in texts]).orderBy("_id").collect()
    features = np.array([r.features for r in rows], float).reshape(len(rows), len(describe(None)))
    return AdditiveModel().fit(features, np.array([r._label for r in rows], float))


def _score(model: AdditiveModel, texts: list[str | None]) -> list[float]:
    return model.score(np.array([describe(t) for t in texts])).tolist()


def quality_scores(docs: DataFrame, model: AdditiveModel, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row per document: ``held_out``, ``score`` from 0 to 1, and ``predicted`` (1 from a score of 0.7).

    Null and empty texts are scored like any other; an empty table gives an
    empty result.
    """
    schema = StructType([StructField("score", DoubleType())])
    scored = per_text(docs, [id_column], text_column, schema, lambda texts: zip(_score(model, texts)))
    return scored.select(id_column, held_out(id_column).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, model: AdditiveModel, text_column: str = "text") -> DataFrame:
    """The documents that score at least 0.7, with all their columns; all of them if the model saw no labels."""
    if not model.tables:
        return docs
    return rows_where(docs, text_column,
                      lambda texts: [score >= GOOD for score in _score(model, texts)])
