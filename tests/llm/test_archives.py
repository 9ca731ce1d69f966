"""Archives: every page comes back, and equal payloads are stored once."""

from __future__ import annotations

import hashlib

import pytest
import zstandard

from probescope.llm import archives, storage


@pytest.mark.parametrize("page_id", [0, 7, -1, 2 ** 63 - 1, -2 ** 63, None])
def test_record_names_hold_page_ids(page_id):
    assert archives.page_of(archives.record_id(page_id)) == page_id


def test_round_trip(spark, scratch):
    """Pages made up for the test, with odd addresses and payloads."""
    long = "<p>é" * 600
    rows = [(i, f"http://site.example/{i}", f"<html><body class='page'>{'text of page %d ' % i * (i % 40)}</body></html>") for i in range(300)]
    rows += [(1000, "a b\r\nX: y", long), (1001, None, long), (1002, "", long), (1002, "", long), (None, "x", long), (None, None, None),
             (1003, "x", "short"), (1004, "x", "short"), (1005, "x", ""), (1006, "x", "é" * 500), (1007, "x", "é" * 500)]
    pages = spark.createDataFrame([(*r, "z", 1) for r in rows], "page_id bigint, url string, html string, digest string, kept int")
    files = archives.write_archives(pages.repartition(2), scratch)
    found = archives.read_archives(files).collect()

    def expected(page_id, html):
        payload = (html or "").encode()
        kept = max((i for i, _, h in rows if i is not None and h == html), default=None) if len(payload) >= 1000 else None
        refers_to = None if kept == page_id else kept
        return str((page_id, len(payload), hashlib.sha1(payload).hexdigest(), "response" if refers_to is None else "revisit", refers_to))

    assert sorted(str(tuple(r)) for r in found) == sorted(expected(i, h) for i, _, h in rows)
    texts = {r.page_id: payload for f in files.collect() for r, payload in archives.read_archive(f.file) if r.record_type == "response"}
    assert texts[17].decode() == rows[17][2]
    with storage.read(files.first().file) as file:  # the dictionary leads, in a frame that other readers skip
        assert int.from_bytes(file.read(4), "little") == archives.DICTIONARY_FRAME


def test_dictionary_helps_and_few_records_do_without(scratch):
    records = [archives.format_record(i, "u", b"<html><head><title>t</title></head>%d</html>" % i, None, False, "d") for i in range(500)]
    dictionary = archives.train(records)
    plain, trained = (sum(len(zstandard.ZstdCompressor(dict_data=d).compress(r)) for r in records) for d in (None, dictionary))
    assert trained < plain / 2
    assert archives.train(records[:1]) is None
    name = archives.write_archive(scratch, iter(records[:1]))
    assert [r.page_id for r, _ in archives.read_archive(name)] == [0]


@pytest.mark.parametrize("n_short", [0, 500])
def test_long_first_page_leaves_a_dictionary(scratch, n_short):
    """Pages made up for the test; the first alone is as long as all that a dictionary is trained on."""
    rows = "".join(f"<tr><td class='name'>{i * i}</td></tr>" for i in range(70_000)).encode()
    pages = [rows] + [b"<html><head><title>short page</title></head>%d</html>" % i for i in range(n_short)]
    assert len(rows) >= archives.SAMPLE_BYTES
    name = archives.write_archive(scratch, (archives.format_record(i, "u", page, None, False, "d") for i, page in enumerate(pages)))
    with storage.read(name) as file:
        assert int.from_bytes(file.read(4), "little") == archives.DICTIONARY_FRAME
        dictionary = file.read(int.from_bytes(file.read(4), "little"))
    assert (b"short page" in dictionary) == (n_short > 0)
    assert [payload for _, payload in archives.read_archive(name)] == pages


def test_no_pages(spark, scratch):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert archives.read_archives(archives.write_archives(pages, scratch)).count() == 0
