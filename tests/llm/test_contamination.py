"""Leaked benchmark items against brute force."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from probescope.llm.contamination import keep_clean, leaked_items
from tests.llm.conftest import prose


def shingles(text, width=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def slow_leaks(rows, items, share):
    """Shingles of rows with one id count together; they are as long as those of the item."""
    held = {}
    for i, text in rows:
        if i is not None:
            for width in range(1, 6):
                held.setdefault(i, set()).update(shingles(text, width))
    return {(i, item) for i, own in held.items() for item, text in items
            if shingles(text) and len(own & shingles(text)) >= share * len(shingles(text)) - 1e-9}


@pytest.mark.parametrize("share", [0.8, 0.5, 1.0])
def test_leaks(spark, documents, odd_rows, share):
    item = prose(40, 3)
    words = item.split()
    items = [(1, item), (2, item), (None, prose(30, 5)), (3, None), (4, ""), (5, "one"), (6, "two words"), (7, prose(9, 8)), (1, prose(17, 2)),
             (8, "Which four words, here?"), (9, "一个问题。三个词")]
    rows = odd_rows + [
        (20, prose(900) + " " + item.upper().replace(" ", ", ") + " " + prose(900, 4)),
        (21, prose(50) + " " + " ".join(words[:34]) + " " + prose(50, 4)),
        (22, prose(50) + " " + " ".join(words[:22]) + " " + prose(50, 4)),
        (23, " ".join(words[:20] + ["changed"] + words[21:])),
        (24, "x " + prose(30, 5)), (25, "Two  WORDS!"), (26, "two words more"), (27, prose(17, 2)), (28, prose(9, 8)),
        (29, prose(60) + " which four words here " + prose(60, 2)), (30, "which four other words here " + prose(9)),
        (31, "前文，一个问题，三个词，后文，" + prose(9)),
    ]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    docs = documents(rows)
    found = leaked_items(docs, benchmark, min_containment=share).collect()
    assert {(r.doc_id, r.item_id) for r in found} == slow_leaks(rows, items, share)
    assert {(26, 6), (29, 8), (31, 9)} <= {(r.doc_id, r.item_id) for r in found} and 30 not in {r.doc_id for r in found}
    assert all(r.containment == r.shared / r.size >= share - 1e-9 for r in found)
    if share == 0.8:
        long = [(i, text) for i, text in items if len(re.findall(r"[^\W_]+", text or "")) >= 5]
        leaked = {i for i, _ in slow_leaks(rows, long, share)}
        kept = keep_clean(docs, benchmark)
        assert kept.columns == docs.columns
        assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(i) for i, _ in rows if i not in leaked)


def test_documents_without_an_id_are_searched(spark, documents):
    item = prose(40, 3)
    words = item.split()
    rows = [(None, prose(50) + " " + item), (None, item), (None, prose(50)), (None, None), (None, ""), (1, item), (2, prose(50)),
            (3, " ".join(words[:22])), (3, " ".join(words[18:]))]
    kept = keep_clean(documents(rows), spark.createDataFrame([(1, item)], "item_id bigint, text string")).collect()
    assert sorted(str((r.doc_id, r.text)) for r in kept) == sorted(str(r) for r in [*rows[2:5], rows[6]])


def test_empty_tables(spark, documents):
    nothing = spark.createDataFrame([], "item_id bigint, text string")
    assert leaked_items(documents([(1, prose(20))]), nothing).count() == 0
    assert leaked_items(documents([]), spark.createDataFrame([(1, "a b")], nothing.schema)).count() == 0
    assert keep_clean(documents([(1, "a"), (None, None)]), nothing).count() == 2


def test_short_items_drop_nothing(spark, documents):
    docs = documents([(1, "Yes, of course"), (2, "no"), (3, "oh yes")]).withColumn("_key", F.lit("own")).withColumn("key", F.lit("own"))
    benchmark = spark.createDataFrame([(1, "Yes")], "item_id bigint, text string")
    assert leaked_items(docs, benchmark).count() == 2
    kept = keep_clean(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == 3
