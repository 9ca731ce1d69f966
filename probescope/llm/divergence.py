"""Audit of how the sources of a corpus differ in their words.

In each language, every source is described by the smoothed share of each word
that enough documents hold.  Sources are compared with each other by the sum of
the differences, and with their whole language by the words that they favour
most.  Shares are whole numbers of billionths, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probescope.llm.terms import count_terms
from probescope.session import stored

MIN_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5
UNIT = 1_000_000_000
_GROUP = ["lang", "source"]
_GROUPS_AT_ONCE = 65_536
_CELLS_AT_ONCE = 4_000_000


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, documents)``: occurrences of each term in a group, and the documents that hold it."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _GROUPS_AT_ONCE):
                batch = whole.slice(at, _GROUPS_AT_ONCE)
                codes = [batch.column(name).dictionary_encode() for name in _GROUP]
                numbers = codes[0].indices.to_numpy().astype(np.int64) * len(codes[1].dictionary) + codes[1].indices.to_numpy()
                _, example, groups = np.unique(numbers, return_index=True, return_inverse=True)
                for group, term, n, documents in count_terms(batch.column("text"), groups):
                    rows = pa.array(example[group])
                    yield pa.RecordBatch.from_arrays([*(batch.column(name).take(rows) for name in _GROUP), term, pa.array(n),
                                                      pa.array(documents)], [*_GROUP, "term", "n", "documents"])

    parts = docs.select(*_GROUP, "text").mapInArrow(run, "lang string, source string, term string, n bigint, documents bigint")
    return parts.groupBy(*_GROUP, "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term, in billionths and never below one; decimals hold the large product."""
    part = (count + SMOOTHING).cast("decimal(19,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return 1 + F.call_function("div", part, (total + SMOOTHING * terms).cast("decimal(19,0)"))


def _differences(terms: DataFrame) -> DataFrame:
    """``(lang, one, two, value)``: summed differences between the shares of two sources, given by their numbers.

    Each row of ``terms`` has a term's shares in the sources that use it, and
    the share that a term has in each source that doesn't.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                rows = np.flatnonzero(langs.indices.to_numpy() == code)
                unused = batch.column("unused")[int(rows[0])].values.to_numpy()
                for some in np.array_split(rows, 1 + len(rows) * len(unused) // _CELLS_AT_ONCE):
                    used = batch.column("used").take(pa.array(some))
                    shares = np.tile(unused, (len(some), 1))
                    fields = used.flatten()
                    shares[np.repeat(np.arange(len(some)), used.value_lengths().to_numpy()),
                           fields.field("number").to_numpy()] = fields.field("share").to_numpy()
                    for one in range(len(unused) - 1):
                        value = np.abs(shares[:, one + 1:] - shares[:, one:one + 1]).sum(0)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([lang] * len(value), pa.string()), pa.array(np.full(len(value), one, np.int32)),
                             pa.array(np.arange(one + 1, len(unused), dtype=np.int32)), pa.array(value)],
                            ["lang", "one", "two", "value"])

    return (terms.select("lang", "used", "unused").mapInArrow(run, "lang string, one int, two int, value bigint")
            .groupBy("lang", "one", "two").agg(F.sum("value").alias("value")))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for each source of each language.

    Part ``pair`` has a row for every other source of the language, the most
    different first.  Part ``term`` has the words that the source uses more
    than its language does, ``top_terms`` at most.  Ties go by the bytes of the
    item.  A null text, language or source counts as an empty one; a source
    without words, or a language without words in ``min_documents`` documents,
    still has its pairs; repeated rows count each time; an empty table gives an
    empty result.  The pairs of a language grow with the square of its sources.
    """
    docs = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in [*_GROUP, "text"]])
    counts = stored(term_counts(docs), "term-counts")
    kept = stored(counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n_lang"))
                  .where(F.col("documents") >= min_documents).drop("documents"), "kept-terms")
    kept_counts = stored(counts.drop("documents").join(kept, ["lang", "term"]), "kept-term-counts")

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n_lang").alias("total_lang"))
    totals = kept_counts.groupBy(*_GROUP).agg(F.sum("n").alias("total"))
    groups = docs.select(*_GROUP).distinct().join(totals, _GROUP, "left").join(langs, "lang", "left").fillna(0)
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = stored(groups.withColumn("number", number), "sources")

    shares = stored(kept_counts.join(groups, _GROUP)
                    .select(*_GROUP, "number", "term", _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
                            _share(F.col("n_lang"), F.col("total_lang"), F.col("terms")).alias("share_lang")), "term-shares")
    favoured = shares.where("share > share_lang").select(*_GROUP, F.lit("term").alias("part"), F.col("term").alias("item"),
                                                         (F.col("share") - F.col("share_lang")).alias("value"))

    unused = _share(F.lit(0), F.col("total"), F.col("terms"))
    in_order = F.sort_array(F.collect_list(F.struct("number", "source", F.when(F.col("terms") > 0, unused).alias("unused"))))
    sources = stored(groups.groupBy("lang").agg(in_order.alias("sources")), "sources-of-languages")
    used = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("number", "share")).alias("used"))
    different = stored(_differences(used.join(sources, "lang").withColumn("unused", F.col("sources.unused"))), "differences")
    both = different.select("lang", F.inline(F.array(F.struct(F.col("one").alias("number"), F.col("two").alias("other"), "value"),
                                                     F.struct(F.col("two").alias("number"), F.col("one").alias("other"), "value"))))
    others = (groups.join(sources, "lang").select(*_GROUP, "number", F.posexplode("sources.source").alias("other", "item"))
              .where("number <> other"))
    pairs = (others.join(both, ["lang", "number", "other"], "left")
             .select(*_GROUP, F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    ranked = F.row_number().over(Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", ranked).unionByName(favoured.withColumn("rank", ranked).where(F.col("rank") <= top_terms))
