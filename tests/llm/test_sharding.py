"""Shuffled shards: a true permutation, equal counts and the same places every time."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from probescope.llm.sharding import document_places, permuted, shuffle_into_shards


@pytest.mark.parametrize("n_rows", [1, 2, 3, 5, 24, 101, 9973])
def test_every_place_is_taken_once(spark, n_rows):
    places = [[r[0] for r in spark.range(n_rows).select(permuted(F.col("id"), n_rows, seed)).collect()] for seed in (1, 2)]
    assert sorted(places[0]) == sorted(places[1]) == list(range(n_rows))
    if n_rows > 100:
        assert places[0] != places[1] and sum(p == i for i, p in enumerate(places[0])) < 10


def test_documents(documents, odd_rows):
    rows = odd_rows + [(9, "repeated")] * 300 + [(100 + i, "x" * i) for i in range(200)]
    docs = documents(rows)
    found = document_places(docs, 24).collect()
    assert sorted((str(r.doc_id), r.size, r.text_crc32) for r in found) == sorted(
        (str(i), len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in rows)
    counts = Counter(r.shard for r in found)
    assert max(counts.values()) - min(counts.values()) <= 1 and set(counts) == set(range(24))
    assert {(r.shard, r.slot) for r in found} == {(s, k) for s, n in counts.items() for k in range(n)}
    again = document_places(docs.repartition(7), 24).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_fewer_rows_than_shards(spark, documents):
    assert document_places(documents([])).count() == 0
    assert [(r.shard, r.slot) for r in document_places(documents([(1, None)])).collect()] == [(0, 0)]
    assert shuffle_into_shards(spark.createDataFrame([("a",), (None,)], "name string"), 5).count() == 2
