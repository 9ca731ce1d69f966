"""Fingerprints and their groups against brute force."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from probescope.llm import fingerprints
from probescope.llm.fingerprints import fingerprint, keep_first_of_each, linked_fingerprints, near_duplicates
from tests.llm.conftest import prose
from tests.test_components import components_of


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", "\x1c", "One", "ONE two Three", "ÉTÉ été a b c", prose(200), "go " * 50])
def test_fingerprint(text):
    assert fingerprint(text) % (1 << 64) == slow_fingerprint(text)


def near_links(values, distance):
    return [(a, b) for a in values for b in values if (a ^ b).bit_count() <= distance]


@pytest.mark.parametrize("distance, block", [(4, 100_000), (4, 5), (0, 5), (2, 100_000), (7, 20)])
def test_links_connect_what_is_close(spark, distance, block):
    """A ball of fingerprints around one value, chains that lead away from it, and values on their own."""
    picks = random.Random(distance)
    hub, values = picks.getrandbits(64), set()
    for _ in range(60):
        values.add(hub ^ sum(1 << b for b in picks.sample(range(64), picks.randrange(5))))
    for _ in range(25):
        at = picks.getrandbits(64)
        for _ in range(picks.randrange(1, 5)):
            values.add(at)
            at ^= sum(1 << b for b in picks.sample(range(64), picks.choice([distance, distance + 1])))
    signed = {v: v - (v >> 63 << 64) for v in values}
    table = spark.createDataFrame([(s,) for s in signed.values()], "fingerprint bigint")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in linked_fingerprints(table, distance, block).collect()]
    assert all((a ^ b).bit_count() <= distance * 64 for a, b in links)
    own = [(v, v) for v in values]
    assert components_of(links + own) == components_of(near_links(values, distance) + own)


def test_groups_on_odd_rows(documents, odd_rows):
    base = prose(300)
    rows = odd_rows + [(20, base), (21, base + " end"), (22, prose(300, 9)), (None, base)]
    docs = documents(rows)
    result = near_duplicates(docs).collect()
    assert len(result) == len(rows)
    prints = {(i, fingerprint(t) % (1 << 64)) for i, t in rows}
    groups = components_of(near_links({p for _, p in prints}, fingerprints.MAX_DISTANCE))
    smallest = {}
    for i, p in prints:
        if i is not None:
            smallest[groups[p]] = min(i, smallest.get(groups[p], i))
    for r in result:
        assert (r.doc_id, int(r.fingerprint, 16)) in prints
        assert r.component_id == smallest.get(groups[int(r.fingerprint, 16)])
    kept = keep_first_of_each(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 20 in ids and 21 not in ids and ids.count(None) == 1
    assert near_duplicates(documents([])).count() == 0


def test_one_row_of_each_group_stays(documents):
    """Rows that repeat, lack an id, or share one with another text."""
    texts = [prose(300, start) for start in range(5)]
    rows = [(1, texts[0]), (1, texts[0]), (1, texts[0] + " end"), (None, texts[0]), (None, texts[1]), (None, texts[1]),
            (2, texts[2]), (3, texts[2]), (3, texts[3]), (None, texts[4]), (4, texts[4])]
    kept = keep_first_of_each(documents(rows)).collect()
    groups = sorted((next(i for i, t in enumerate(texts) if r.text.startswith(t)), r.doc_id) for r in kept)
    assert groups == [(0, 1), (1, None), (2, 2), (3, 3), (4, 4)]


def test_a_large_component_is_split_over_tasks(spark):
    """With thresholds low enough for a small table, the final plan shows a split join."""
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
               "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
               "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    before = {k: spark.conf.get(k, None) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        rooted = spark.range(60_000).selectExpr("xxhash64(id) as fingerprint", "id as first", "if(id % 10 < 8, 7, id) as component")
        joined = fingerprints._with_smallest_id(rooted.repartition(8))
        assert sum(r.component_id == 0 for r in joined.collect()) == 48_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
