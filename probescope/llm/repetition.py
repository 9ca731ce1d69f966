"""Quality rules on repetition: how much of a text lies inside repeated passages and lines.

Each text is cut into words, every word is hashed once, and rolling hashes
give the n-grams of several lengths.  Sorting the hashes finds the n-grams
that occur before, and a running sum marks the words that such repeats cover,
so overlapping repeats count once.  Longer n-grams catch copied passages,
shorter ones word loops.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from probescope.llm.arrow import per_text, rows_where

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
# Share of a text's word characters that repeated n-grams may cover, by n-gram length.
NGRAM_LIMITS = {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}
# Length of the windows whose repeats are counted in words.
WINDOW = 3
MAX_LINE_SHARE = 0.30
MAX_SYMBOLS_PER_WORD = 0.10
MIN_WORDS = 50
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Repetition(NamedTuple):
    """What one text holds; shares are of the characters in words."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    base_failed: bool
    kept: bool
    line_share: float
    ngram_share: float


SCHEMA = StructType([StructField(name, {int: LongType(), bool: BooleanType(), float: DoubleType()}[kind])
                     for name, kind in (("n_words", int), ("word_chars", int), ("n_symbols", int),
                                        ("n_dup_lines", int), ("n_repeat_words", int), ("base_failed", bool),
                                        ("kept", bool), ("line_share", float), ("ngram_share", float))])


def _covered(starts: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Which words lie in a window of ``length`` words that begins at one of ``starts`` (a mask)."""
    steps = np.zeros(n_words + 1, np.int64)
    steps[:len(starts)] += starts
    steps[length:length + len(starts)] -= starts
    return np.cumsum(steps[:-1]) > 0


def _repeats(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the n-grams found twice or more, and of those that occur earlier in the text."""
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    later = np.zeros(len(grams), bool)
    later[order[1:]] = same
    shared = later.copy()
    shared[order[:-1]] |= same
    return shared, later


def measure(text: str | None) -> Repetition:
    """Repetition figures and verdict of one text; a null or empty text has no words and fails."""
    text = text or ""
    words = WORD.findall(text)
    n_words = len(words)
    lengths = np.fromiter(map(len, words), np.int64, n_words)
    word_chars = int(lengths.sum())
    n_symbols = sum(map(text.count, SYMBOLS))

    seen: set[str] = set()
    n_dup_lines = line_chars = 0
    for line in text.split("\n"):
        if line in seen:
            n_dup_lines += 1
            line_chars += sum(map(len, WORD.findall(line)))
        elif WORD.search(line):
            seen.add(line)
    line_share = line_chars / max(1, word_chars)

    n_repeat_words, ngram_share, over = 0, 0.0, False
    hashes = np.fromiter(map(hash, words), np.int64, n_words).view(np.uint64)
    grams = hashes
    for length in range(2, max(NGRAM_LIMITS) + 1):
        if n_words <= length:
            break
        grams = grams[:-1] * _MULTIPLIER + hashes[length - 1:]
        if length != WINDOW and length not in NGRAM_LIMITS:
            continue
        shared, later = _repeats(grams)
        if not later.any():
            break  # a repeated longer n-gram would hold a repeated shorter one
        if length == WINDOW:
            n_repeat_words = int(_covered(shared, length, n_words).sum())
        if length in NGRAM_LIMITS:
            share = float(lengths[_covered(later, length, n_words)].sum() / word_chars)
            ngram_share = max(ngram_share, share)
            over |= share > NGRAM_LIMITS[length]

    base_failed = n_words < MIN_WORDS or 100 * n_repeat_words > 50 * n_words
    kept = not (base_failed or over or line_share > MAX_LINE_SHARE or n_symbols > MAX_SYMBOLS_PER_WORD * n_words)
    return Repetition(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
                      line_share, ngram_share)


def repetition_coverage(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its repetition figures and whether the rules keep it.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words
    in three-word windows found twice or more), ``base_failed`` (fewer than 50
    words, or over half of them in such windows), ``kept``, and the shares of
    word characters in repeated lines and in repeats of 5 to 10 words, first
    occurrences left out.  Null texts count as empty; repeated rows are judged
    one by one; an empty table gives an empty result.
    """
    return per_text(docs, [id_column], text_column, SCHEMA, lambda texts: map(measure, texts))


def keep_varied(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that the repetition rules keep, with all their columns."""
    return rows_where(docs, text_column, lambda texts: [measure(t).kept for t in texts])
