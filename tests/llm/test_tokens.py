"""Token ids: the encoder, token files and packed sequences against the plain tokenizer."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from probescope.llm import token_files, tokens
from probescope.llm.packing import pack
from probescope.llm.tokens import Encoder
from probescope.llm.wavelet import WaveletMatrix
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def plain(tokenizer):
    library = Tokenizer.from_file(tokenizer)

    def ids(text):
        return np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
    return ids


def test_encoding_by_pieces_changes_nothing(tokenizer, plain):
    """Random mixes of white space, marks and words, made up for the test."""
    picks = random.Random(5)
    parts = ["a", "bc", " ", " ", " ", "\n", "\t", "'s", "'", "1", "é", "\xa0", "　", "\r", "\x1c", "!", "\x85", "<|endoftext|>", "\0",
             "é", "B", "22", "<|", "|>", "_", "¼", "µ", "ǃ", "ß", "."]
    texts = ["".join(picks.choices(parts, k=picks.randrange(14))) for _ in range(8000)] + [None, prose(500)]
    assert Encoder(tokenizer).encode(texts) == [plain(t) for t in texts]


def test_repeated_pieces_are_looked_up_once(tokenizer, plain):
    """However often texts repeat their words, only different ones cost a search for their ids."""
    class Counted(dict):
        lookups = 0

        def __getitem__(self, key):
            self.lookups += 1
            return super().__getitem__(key)

        def __missing__(self, key):
            self[key] = encoder._find(key)
            return super().__getitem__(key)

    encoder = Encoder(tokenizer)
    encoder._ids = Counted()
    texts = ["amber basin, cedar\ndelta " + "ember fjord. " * 50 + "grove"] * 40
    assert encoder.encode(texts) == [plain(t) for t in texts]
    assert encoder._ids.lookups < 50


def test_only_words_and_marks_are_kept(tokenizer, plain):
    """Pieces that join known words and marks in another way take no memory of their own."""
    encoder = Encoder(tokenizer)
    words = ["amber", "basin", "cedar"]
    texts = [" ".join(["so", *(word + mark for word in words for mark in ["", *",.;:!?"])]),
             " ".join(f"{a}-{b}" for a in words for b in words)]
    assert encoder.encode(texts) == [plain(t) for t in texts]
    assert len(encoder._ids) < 20


def test_a_full_table_forgets_and_finds_again(tokenizer, plain, monkeypatch):
    monkeypatch.setattr(tokens, "_KEPT", 10)
    encoder = Encoder(tokenizer)
    for seed in range(20):
        text = prose(60, seed)
        assert encoder.encode([text, "amber, basin"]) == [plain(text), plain("amber, basin")]
        assert len(encoder._ids) <= 10


@pytest.mark.parametrize("group", [1, 40, 5000])
def test_grouping_of_texts_changes_nothing(tokenizer, plain, monkeypatch, group):
    monkeypatch.setattr(tokens, "_GROUP", group)
    texts = ["", None, "a", " ", "two  spaces", "wide   space\n\n\n", prose(30), "", "\n", "Été, déjà!", "a\0b", None]
    for own in (texts, texts[:1], texts[5:6], []):
        assert Encoder(tokenizer).encode(own) == [plain(t) for t in own]


@pytest.mark.parametrize("n_ids, length", [(1, 0), (1, 1), (1, 700), (2, 700), (3, 5000), (300, 5000), (70_000, 200_000)])
def test_wavelet_matrix(n_ids, length):
    ids = np.random.default_rng(length).integers(0, n_ids, length)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids).to_bytes())
    assert (matrix.ids() == ids).all()
    for at in range(0, length, max(1, length // 50)):
        token = int(ids[at])
        places = np.flatnonzero(ids == token)
        assert matrix[at] == token
        assert matrix.count(token) == len(places)
        assert matrix.count(token, at // 2, at) == ((places >= at // 2) & (places < at)).sum()
        assert matrix.find(token, len(places) // 2) == places[len(places) // 2]
        assert matrix.find(token, len(places)) is None
    assert matrix.count(n_ids + 5) == 0 and matrix.find(n_ids + 5, 0) is None


def test_token_files_round_trip(documents, odd_rows, tokenizer, plain, scratch):
    rows = odd_rows + [(100 + i, prose(50, i)) for i in range(60)]
    shards = token_files.write_tokens(documents(rows), tokenizer, scratch, shard_tokens=900)
    assert shards.count() > 5
    found = token_files.read_documents(shards, documents([]).schema["doc_id"]).orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_crc32) for r in found) == sorted(
        (str(i), len(plain(t)) // 4, zlib.crc32(plain(t))) for i, t in rows)
    stops = np.cumsum([r.n_tokens for r in found])
    assert [r.start for r in found] == [0, *stops[:-1]]
    documents_table, tokens = token_files.read_shard(shards.first().file)
    assert tokens.count(0) == documents_table.num_rows  # one end id for each document
    empty = token_files.write_tokens(documents([]), tokenizer, scratch)
    assert token_files.read_documents(empty, documents([]).schema["doc_id"]).count() == 0


@pytest.mark.parametrize("capacity", [1024, 100, 7, 1])
def test_packing(documents, odd_rows, tokenizer, plain, capacity):
    size = 300 if capacity > 50 else 20
    rows = [(i, t if t is None or len(t) < 10_000 or capacity > 50 else "cut") for i, t in odd_rows]
    rows = [r for n, r in enumerate(rows) if r not in rows[:n]] + [(100 + i, prose(i * 7 % size, i)) for i in range(80)]
    pieces = pack(documents(rows).repartition(3), tokenizer, capacity=capacity).collect()
    texts = {}
    for p in sorted(pieces, key=lambda p: p.start):
        texts.setdefault((str(p.doc_id), p.doc_tokens), []).append(p)
        assert p.length == len(p.ids) // 4
    expected = {(str(i), len(plain(t)) // 4): plain(t) for i, t in rows}
    assert {k: b"".join(p.ids for p in own) for k, own in texts.items()} == expected
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= capacity
    padding = sum(0 if n & (n - 1) == 0 else capacity - n for n in sequences.values())
    assert padding <= 0.07 * sum(sequences.values())


def test_packing_nothing(documents, tokenizer):
    assert pack(documents([]), tokenizer).count() == 0
