"""Repetition rules against brute force, and the additive model's held-out accuracy."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest

from probescope.llm.additive_model import AdditiveModel
from probescope.llm.arrow import rows_where
from probescope.llm.quality_model import describe, keep_good, quality_scores, train_quality_model
from probescope.llm.repetition import keep_varied, measure, repetition_coverage
from tests.llm.conftest import prose


def counted(text):
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, the slow way."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


@pytest.mark.parametrize("text", [
    None, "", " \n ", "a b c", "a b c a b c", "a a a a", "x\n\nx\n \nx", "a b c d a b c d e f \x1c g", "#|< éé\n" * 5,
    prose(400), (prose(40) + "\n") * 4 + prose(300),
])
def test_figures_equal_a_slow_count(text):
    assert measure(text)[:5] == counted(text)


def test_verdicts():
    assert measure(prose(60)).kept
    assert measure(prose(49)).base_failed and not measure(prose(49)).kept
    assert measure(prose(20) + " " + (prose(15, 5) + " ") * 8).base_failed
    copied = measure(prose(100) + " " + prose(45, 3) + " " + prose(45, 3) + " " + prose(45, 3))  # 45 of its words come three times
    assert not copied.kept and copied.ngram_share > 0.3
    assert not measure(" ".join(w + "$$$" for w in prose(80).split())).kept


def test_odd_rows_and_filter(documents, odd_rows):
    docs = documents(odd_rows)
    rows = repetition_coverage(docs).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, *r[1:6]) for r in rows) == sorted(
        (i is None, i or 0, *counted(t)) for i, t in odd_rows)
    assert [r.doc_id for r in keep_varied(docs).collect()] == [i for i, t in odd_rows if measure(t).kept]
    assert keep_varied(docs).columns == docs.columns
    assert repetition_coverage(documents([])).count() == keep_varied(documents([])).count() == 0


def test_tables_learn_shapes_and_interactions():
    picks = np.random.default_rng(3)
    features = picks.uniform(-1, 1, (6000, 4))
    labels = ((features[:, 0] * features[:, 1] > 0) ^ (np.abs(features[:, 2]) > 0.9)).astype(float)
    model = AdditiveModel().fit(features[:4000], labels[:4000])
    assert (1, 0) in model.pairs
    assert ((model.score(features[4000:]) > 0.5) == labels[4000:]).mean() > 0.85
    assert AdditiveModel(n_pairs=0).fit(features[:4000], labels[:4000]).pairs == {}


def test_held_out_accuracy(spark, data_dir):
    docs, labels = (spark.read.parquet(os.path.join(data_dir, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    model = train_quality_model(docs, labels)
    rows = quality_scores(docs, model).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 500
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.97


def test_model_on_odd_rows(spark, documents, odd_rows):
    docs = documents(odd_rows + [(100 + i, prose(80, i)) for i in range(40)] + [(200 + i, "LOUD!! " * 60) for i in range(40)])
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(100, 240)] + [(None, 1), (1, None), (101, 1)],
                                   "doc_id bigint, quality int")
    model = train_quality_model(docs, labels)
    scores = quality_scores(docs, model).collect()
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
    kept = {r.doc_id for r in keep_good(docs, model).collect()}
    assert set(range(100, 140)) <= kept and not kept & set(range(200, 240))


def test_without_labels_every_document_stays(spark, documents):
    docs = documents([(1, "a"), (2, None)])
    model = train_quality_model(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert keep_good(docs, model).count() == 2
    assert {r.score for r in quality_scores(docs, model).collect()} == {0.5}
    assert quality_scores(documents([]), model).count() == 0
    assert len(describe(None)) == len(describe("some words"))


def test_workers_take_few_texts_at_a_time(documents):
    """A large batch isn't turned into Python strings whole."""
    docs = documents([(i, "amber basin") for i in range(2500)]).coalesce(1)
    assert rows_where(docs, "text", lambda texts: [len(texts) <= 1000] * len(texts)).count() == 2500
