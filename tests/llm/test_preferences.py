"""Preference records.  All chat turns here are made up for the tests."""

from __future__ import annotations

from probescope.llm.preferences import preference_segments

SCHEMA = "pair_id bigint, side string, turn int, role string, text string, part string, masked int"


def segments(spark, turns):
    table = spark.createDataFrame([(*t, "z", 1) for t in turns], SCHEMA)
    return sorted((tuple(r)[:3] + (r.masked + r.trained, r.trained) for r in preference_segments(table).collect()), key=str)


def turn(role, text):
    return f"<|im_start|>{role}\n{text}<|im_end|>\n"


def test_prompt_ends_where_the_sides_part(spark):
    both = [(0, "system", "be brief"), (1, "user", "hi"), (2, "assistant", "hello")]
    turns = [(1, side, *t) for side in ("chosen", "rejected") for t in both]
    turns += [(1, "chosen", 3, "user", "why?"), (1, "rejected", 3, "user", "how?"), (1, "chosen", 4, "assistant", "so"), (1, "rejected", 4, "assistant", "so")]
    assert segments(spark, turns) == sorted([
        (1, "prompt", 0, turn("system", "be brief"), ""), (1, "prompt", 1, turn("user", "hi"), ""),
        (1, "prompt", 2, turn("assistant", "hello"), ""),
        (1, "chosen", 3, turn("user", "why?"), ""), (1, "rejected", 3, turn("user", "how?"), ""),
        (1, "chosen", 4, turn("assistant", "so"), "so<|im_end|>\n"), (1, "rejected", 4, turn("assistant", "so"), "so<|im_end|>\n"),
    ], key=str)


def test_odd_turns(spark):
    alike = [(2, s, 0, "user", "same") for s in ("chosen", "rejected", "chosen", "rejected")]  # repeated alike: still common
    uneven = [(3, "chosen", 0, "user", "x"), (3, "chosen", 0, "user", "x"), (3, "rejected", 0, "user", "x")]
    one_sided = [(4, "chosen", 0, None, None), (5, "rejected", None, "assistant", "")]
    ignored = [(None, "chosen", 0, "user", "x"), (6, None, 0, "user", "x"), (6, "other", 0, "user", "x")]
    found = segments(spark, alike + uneven + one_sided + ignored)
    assert [f[:2] for f in found] == [(2, "prompt")] * 2 + [(3, "chosen")] * 2 + [(3, "rejected"), (4, "chosen"), (5, "rejected")]
    assert found[-2][3:] == (turn("user", ""), "") and found[-1][3:] == (turn("assistant", ""), "<|im_end|>\n")
    assert segments(spark, []) == []
