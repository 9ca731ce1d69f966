"""Terms and differences between sources against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from probescope.llm import terms
from probescope.llm.divergence import source_divergence

SCHEMA = "doc_id bigint, text string, lang string, source string, term string, n int, number string, value int"


def terms_of(text):
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def made_up_texts(picks, n):
    """Words of every length up to 40 bytes that share beginnings, with letters of several bytes."""
    stems = ["".join(picks.choice("abAZé中") for _ in range(40)) for _ in range(4)]
    words = [stem[:size] for stem in stems for size in range(1, 40)]
    return [picks.choice([" ", "_1", "\n", "\x00", ", "]).join(picks.choices(words, k=picks.randrange(30))) for _ in range(n)]


@pytest.mark.parametrize("at_once", [8_000_000, 50])
def test_count_terms(monkeypatch, at_once):
    monkeypatch.setattr(terms, "_BYTES_AT_ONCE", at_once)
    texts = [None, "", "x", "endswith", "startswith", "...", *made_up_texts(random.Random(1), 300), "", None, "É" * 5000, "z"]
    groups = np.arange(len(texts)) % 3
    n, documents = Counter(), Counter()
    column = pa.array(["cut off", *texts])[1:]
    for group, term, count, held in terms.count_terms(column, groups):
        for key, c, d in zip(zip(group.tolist(), term.to_pylist()), count.tolist(), held.tolist()):
            n[key] += c
            documents[key] += d
    assert n == Counter((g, t) for g, text in zip(groups.tolist(), texts) for t in terms_of(text))
    assert documents == Counter((g, t) for g, text in zip(groups.tolist(), texts) for t in set(terms_of(text)))


def slow_divergence(rows, min_documents, top):
    rows = [(text or "", lang or "", source or "") for text, lang, source in rows]
    out = []
    for lang in {r[1] for r in rows}:
        mine = [(terms_of(text), source) for text, its, source in rows if its == lang]
        held = Counter(t for words, _ in mine for t in set(words))
        kept = [t for t, d in held.items() if d >= min_documents]
        counts = defaultdict(Counter)
        for words, source in mine:
            counts[source].update(words)

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 5) // total for t in kept}

        whole = shares(sum(counts.values(), Counter()))
        by_source = {source: shares(count) for source, count in counts.items()}
        for source, p in by_source.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other.encode()) for other, q in by_source.items() if other != source]
            favoured = [(whole[t] - p[t], t.encode()) for t in kept if counts[source][t] and p[t] > whole[t]]
            for part, found in [("pair", sorted(pairs)), ("term", sorted(favoured)[:top])]:
                out += [(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("min_documents, top", [(1, 50), (8, 5), (1000, 50)])
def test_sources(spark, min_documents, top):
    """A hot source, missing values, sources without words, ties and repeated rows."""
    picks = random.Random(min_documents)
    rows = [(text, picks.choice(["en", "en", "de", None]), picks.choice(["a", "a", "b", "é", "Z", None]))
            for text in made_up_texts(picks, 200)]
    rows += rows[:10] + [(None, "en", "wordless"), ("123", "en", "digits"), ("alone", "fr", "one"), ("", None, None)]
    table = spark.createDataFrame([(i, *r, "x", 1, "y", 2) for i, r in enumerate(rows)], SCHEMA)
    assert sorted(map(tuple, source_divergence(table, min_documents, top).collect())) == slow_divergence(rows, min_documents, top)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
