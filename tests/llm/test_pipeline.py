"""The corpus pipeline on small documents made up for the test."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import prose


def test_every_stage_takes_effect(spark, scratch, odd_rows):
    item = " ".join(f"question{i}" for i in range(30))
    rows = odd_rows + [(100 + i, prose(120, i)) for i in range(60)] + [(200 + i, prose(5, i) + " LOUD!! WORDS!! ABOUND!!" * 40) for i in range(20)]
    rows += [(300, prose(120, 3)), (301, prose(120, 50) + " " + item + " " + prose(90, 51)), (302, "short")]
    tables = {
        "documents": (rows, "doc_id bigint, text string"),
        "labels": ([(i, int(i < 200)) for i, _ in rows if i and 100 <= i < 300], "doc_id bigint, quality int"),
        "benchmark": ([(1, item)], "item_id bigint, text string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{scratch}/{name}.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    left = [sorted(str(i) for i, _ in rows)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text"]
        left.append(sorted(str(r.doc_id) for r in docs.collect()))
    assert "302" not in left[1] and not {str(i) for i in range(200, 220)} & set(left[2])
    assert {"103", "300", "301"} <= set(left[2])
    assert "103" in left[3] and "300" not in left[3] and "301" in left[3]
    assert "301" not in left[4] and len(left[4]) == len(left[3]) - 1
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {str(r.doc_id) for r in packed} == set(left[4])
