"""Licence notices against a word-by-word search, and notices with errors."""

from __future__ import annotations

import re

import pytest

from probescope.llm.licenses import PHRASES, license_notices, scan


def counted(text):
    text = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


@pytest.mark.parametrize("text", [
    None, "", "...", "MIT License", "mit license mit license", "CC-BY-NC 4.0", "the (GNU) general\npublic  LICENSE, gnu general public licenses",
    "é cc by é apache license", "mit license", "emit license", "Apache License " * 400,
])
def test_exact_phrases(text):
    assert scan(text)[:5] == counted(text)


@pytest.mark.parametrize("text, label, first_word, errors", [
    ("see the GNU General Public Licence", "gpl", 2, 1),
    ("é é mozila public license é", "mpl", 2, 1),
    ("Permission is hereby granted, free of charge, to any persn obtaining a coppy of", "mit", 0, 2),
    ("x redistribution and use in sources and binary forms", "bsd", 1, 1),
    ("available under the Apache Licence 2.0", "apache", 3, 1),
    ("this project uses the MIT Licence", "mit", 4, 1),
    ("the “MIT License, and", "mit", 1, 1),
])
def test_notices_with_errors(text, label, first_word, errors):
    *_, labels, score, found = scan(text)
    assert labels == label and 0.9 < score < 1
    assert [(f["label"], f["first_word"], f["errors"]) for f in found] == [(label, first_word, errors)]


@pytest.mark.parametrize("text, label, first_word, errors", [
    ("the “GNU General Public License” says", "gpl", 1, 2),
    ("© 2020. All rights reserved…", "reserved", 2, 1),
    ("see “the Mozilla Public License”", "mpl", 2, 1),
    ("x \U0001f600All rights reserved", "reserved", 1, 1),
    ("one \U0001f600\U0001f600\U0001f600 all rights reservd", "reserved", 2, 1),
    ("one ééé all rights reservd", "reserved", 2, 1),
    ("one aéé all rights reservd", "reserved", 2, 1),
])
def test_notices_beside_letters_of_several_bytes(text, label, first_word, errors):
    *_, labels, score, found = scan(text)
    assert labels == label and 0.9 < score < 1
    assert [(f["label"], f["first_word"], f["errors"]) for f in found] == [(label, first_word, errors)]


@pytest.mark.parametrize("text", ["an IT license", "omit license headers", "emit license", "a fit license", "mité license"])
def test_other_words_are_no_short_notice(text):
    assert scan(text)[5:] == ("", 0.0, [])


def test_too_many_errors_are_no_notice():
    assert scan("mozzilla pubic lizense and all writes deserved")[5:] == ("", 0.0, [])


def test_odd_rows(documents, odd_rows):
    rows = odd_rows + [(50, "word " * 50_000 + "Released under the MIT license")]
    found = license_notices(documents(rows)).collect()
    assert sorted(str(tuple(r)[:6]) for r in found) == sorted(str((i, *counted(t))) for i, t in rows)
    assert license_notices(documents([])).count() == 0


@pytest.mark.parametrize("code", ["nc", "sa", "nd"])
def test_short_codes_are_exact(code):
    for text in (f"Licensed under CC BY-{code.upper()} 4.0", f"licenced under cc by {code}"):
        assert scan(text)[5] == f"cc-by,cc-by-{code}"
