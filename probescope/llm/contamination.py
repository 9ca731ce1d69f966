"""Benchmark items inside training documents.

An item counts as leaked when a document holds at least 80 % of its shingles
of five words.  Documents are far longer than items, so resemblance of whole
texts says little, and the search samples the items alone: each is kept as a
MinHash sketch, its shingles with the smallest hashes, and a document is a
candidate as soon as it holds one of them.  Items are partitioned by size, and
a partition's sketches are just long enough that a document holding the
required share can't miss them all, so the search loses nothing.  Candidates
are then verified by exact containment.

Everything runs as Spark SQL expressions.  Sketches and item shingles are
stored before they are joined, so Spark broadcasts them while they are small
and shuffles once they are not.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probescope.session import stored

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8


def _words(text: str) -> Column:
    """Runs of letters, marks and digits in lower case."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def _shingles(texts: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """``(key, shingle)``: the hash of every run of ``width`` words; a shorter text is one shingle.

    Texts without words drop out by an empty first word rather than by a null,
    for which Spark would cut every text twice.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))
    return (texts.select(key, _words(text).alias("words"))
            .select(key, "words", F.explode_outer(starts).alias("at"))
            .select(key, F.xxhash64(*[F.get("words", F.col("at") + i) for i in range(width)]).alias("shingle"),
                    F.coalesce(F.get("words", "at"), F.lit("")).alias("first"))
            .where("first <> ''").drop("first"))


def _needed(size: Column, min_containment: float) -> Column:
    """How many of ``size`` shingles make up the required share."""
    return F.ceil(size * min_containment - 1e-9)


def _sketches(shingles: DataFrame, min_containment: float) -> DataFrame:
    """The shingles of each item with the smallest hashes, as many as its size class needs."""
    by_class = Window.partitionBy(F.floor(F.log2("size")))
    by_hash = Window.partitionBy("item").orderBy(F.xxhash64("shingle", F.lit(1)))
    sizes = (shingles.groupBy("item", "size").agg(F.count("*").alias("count"))
             .withColumn("largest", F.max("size").over(by_class))
             .select("item", (F.col("largest") - _needed(F.col("largest"), min_containment) + 1).alias("length")))
    return (shingles.withColumn("rank", F.row_number().over(by_hash)).join(sizes, "item")
            .where("rank <= length").select("item", "shingle"))


def leaked_items(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 item_id_column: str = "item_id", item_text_column: str = "text",
                 shingle_words: int = SHINGLE_WORDS, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``(document, item, shared, size, containment)`` for each document that holds an item.

    ``size`` counts the item's different shingles and ``shared`` those found in
    the document.  Items with equal texts are all reported, also without an
    id.  An item of fewer than five words is one shingle, held by every
    document with these words in a row; texts without words match nothing.
    Rows that share a document id are taken as one document, and rows without
    one are not reported.  An empty table on either side gives an empty result.
    """
    texts = docs.select(F.col(id_column).alias("_doc"), F.col(text_column).alias("_text")).where("_doc is not null")
    named = items.select(F.col(item_id_column).alias("_id"), F.col(item_text_column).alias("_text"))
    named = named.withColumn("item", F.xxhash64("_text"))
    wanted = _shingles(named.dropDuplicates(["item"]), "item", "_text", shingle_words).distinct()
    wanted = stored(wanted.withColumn("size", F.count("*").over(Window.partitionBy("item"))), "item-shingles")
    sketches = stored(_sketches(wanted, min_containment), "item-sketches")

    # Documents are also cut into shingles as long as each shorter item, if there are any.
    n_words = named.select(F.size(_words("_text")).alias("n_words"))
    shorter = n_words.where(F.col("n_words").between(1, shingle_words - 1)).distinct().collect()
    widths = [shingle_words, *(row.n_words for row in shorter)]

    def cut(documents: DataFrame) -> DataFrame:
        return reduce(DataFrame.union, [_shingles(documents, "_doc", "_text", width) for width in widths])

    candidates = stored(cut(texts).join(sketches, "shingle")
                        .select("_doc", "item").distinct(), "leak-candidates")
    suspects = texts.join(candidates.select("_doc").distinct(), "_doc", "left_semi")
    held = (cut(suspects).join(wanted, "shingle").join(candidates, ["_doc", "item"])
            .groupBy("_doc", "item", "size").agg(F.countDistinct("shingle").alias("shared")))
    return (held.where(F.col("shared") >= _needed(F.col("size"), min_containment))
            .join(named.select("item", "_id"), "item")
            .select(F.col("_doc").alias(id_column), F.col("_id").alias(item_id_column), "shared", "size",
                    (F.col("shared") / F.col("size")).alias("containment")))


def keep_clean(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs``, with all columns, but for those that hold a benchmark item of five words or more.

    Shorter items, such as "Yes", stand in many texts that have nothing to do
    with the benchmark; ``leaked_items`` reports them.  Rows that share an id
    are judged as one document, rows without an id by their text.
    """
    name = F.concat(F.lit("id "), F.col(id_column).cast("string"))
    key = F.coalesce(name, F.concat(F.lit("text "), F.sha2(text_column, 256)), F.lit("no text"))
    keyed = docs.select(F.struct("*").alias("doc"), key.alias("key"))
    long = items.where(F.size(_words("text")) >= SHINGLE_WORDS)
    texts = keyed.select("key", F.col("doc").getField(text_column).alias("text"))
    leaked = stored(leaked_items(texts, long, "key", "text").select("key").distinct(), "leaked")
    return keyed.join(leaked, "key", "left_anti").select("doc.*")
