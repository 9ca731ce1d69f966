"""Licence notices in texts, exact and with small errors.

A text is reduced to its words in lower case.  Known phrases are counted where
their words stand one after another.  Longer notices are also found when a few
letters differ: a notice that may have k errors is split into k + 1 seeds, one
of which must then occur unchanged.  Only around such a seed does the regex
library look for the notice with up to k errors, and tells where it stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import (ArrayType, DoubleType, LongType, StringType, StructField, StructType)

from probescope.llm.arrow import per_text

# Phrases counted exactly, and the licence each one names.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Notices searched with errors, and the licence each one names.
NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "apache license": "apache",
    "licensed under the apache license": "apache",
    "mit license": "mit",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by nd": "cc-by-nd",
    "all rights reserved": "reserved",
}
LETTERS_PER_ERROR = 12
#: Bytes of the longest letter in UTF-8.
LONGEST_LETTER = 4
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


class Notice:
    """A phrase to be found with up to one error in every twelve letters.

    A shorter phrase may have one error too, but not in the letters of its
    first word: "it license" and "omit license" don't name a licence.  A code of
    two letters at the end tells one licence from another and must be exact.
    """

    def __init__(self, phrase: str, label: str):
        self.phrase, self.label, self.errors = phrase, label, max(1, len(phrase) // LETTERS_PER_ERROR)
        whole = rf"(?=\W*{phrase.split()[0]}\b)" if len(phrase) < LETTERS_PER_ERROR else ""
        cuts = [len(phrase) * i // (self.errors + 1) for i in range(self.errors + 2)]
        self.seeds = [(phrase[a:b].encode(), a) for a, b in zip(cuts, cuts[1:])]
        words = regex.escape(phrase, literal_spaces=True)
        code = rf"(?<= {phrase[-2:]})" if phrase[-3] == " " else ""
        self.pattern = regex.compile(rf"(?e)(?<= ){whole}(?:{words}){{e<={self.errors}}}{code}(?= )")

    def windows(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Parts of ``text`` that may hold the notice, in order and apart from each other."""
        slack, spans = LONGEST_LETTER * self.errors + 1, []  # every error may add a letter; a space stands on either side
        for seed, offset in self.seeds:
            at = text.find(seed)
            while at >= 0:
                spans.append((max(0, at - offset - slack), at - offset + len(self.phrase) + slack))
                at = text.find(seed, at + 1)
        start = stop = 0
        for a, b in sorted(spans):
            if a > stop:
                if stop:
                    yield start, stop
                start = a
            stop = max(stop, b)
        if stop:
            yield start, stop


_NOTICES = [Notice(phrase, label) for phrase, label in NOTICES.items()]


class Found(NamedTuple):
    """A notice in a text: its licence, its first word's number, its words as they stand, and the errors in them."""

    label: str
    first_word: int
    words: str
    errors: int


def notices(text: bytes) -> Iterator[tuple[Found, float]]:
    """Notices in the words of a text, joined by single spaces, each with its likeness from 0 to 1."""
    for notice in _NOTICES:
        counted = words = 0
        for start, stop in notice.windows(text):
            # A window may begin or end inside a letter of several bytes; what is left of it can't belong to a notice.
            while text[start] & 0xC0 == 0x80:
                start += 1
            part = text[start:stop].decode("utf-8", "ignore")
            for match in notice.pattern.finditer(part):
                at = start + len(part[:match.start()].encode())
                words += text.count(b" ", counted, at)
                counted = at
                errors = sum(match.fuzzy_counts)
                yield Found(notice.label, words - 1, match[0], errors), 1 - errors / len(notice.phrase)


def scan(text: str | None) -> tuple:
    """The fields of one text, in the order of ``SCHEMA``."""
    words = (text or "").encode("utf-8", "replace").translate(_WORDS).split()
    joined = b" ".join([b"", *words, b""])
    n_base, starts, base = 0, [], set()
    for phrase, label in PHRASES.items():
        wanted = f" {phrase} ".encode()
        at, counted, before = joined.find(wanted), 0, 0
        while at >= 0:
            before += joined.count(b" ", counted, at)
            counted = at
            n_base += 1
            starts.append(before)
            base.add(label)
            at = joined.find(wanted, at + 1)
    found = list(notices(joined))
    labels = base | {notice.label for notice, _ in found}
    score = 1.0 if base else max((likeness for _, likeness in found), default=0.0)
    return (len(words), n_base, min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
            ",".join(sorted(labels)), score, [notice._asdict() for notice, _ in found])


SCHEMA = StructType([
    StructField("n_words", LongType()), StructField("n_base", LongType()), StructField("first_word", LongType()),
    StructField("last_word", LongType()), StructField("base_labels", StringType()), StructField("labels", StringType()),
    StructField("score", DoubleType()),
    StructField("notices", ArrayType(StructType([
        StructField("label", StringType()), StructField("first_word", LongType()), StructField("words", StringType()),
        StructField("errors", LongType())]))),
])


def license_notices(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the licences that it names.

    ``n_base`` counts the places of the exact phrases, ``first_word`` and
    ``last_word`` the smallest and largest number of the word where one begins
    (from 0; null without any), ``base_labels`` their licences.  ``labels``
    adds those of the notices found with errors, which ``notices`` lists, also
    where one is part of another; ``score`` is 1 for an exact phrase, else the
    likeness of the closest notice, else 0.  Null texts count as empty;
    repeated rows are scanned one by one; an empty table gives an empty result.
    """
    return per_text(docs, [id_column], text_column, SCHEMA, lambda texts: map(scan, texts))
