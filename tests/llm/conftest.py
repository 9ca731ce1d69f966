from __future__ import annotations

import os

import pytest

# Prose made up for the tests: twelve words that share no part with one another.
WORDS = "amber basin cedar delta ember fjord grove haven islet jetty knoll lagoon".split()


def prose(n_words: int, start: int = 0) -> str:
    """Text without repeated passages: the words follow a pattern that takes long to return."""
    return " ".join(WORDS[(i * i + start * 7 + i // 12) % 12] + str((i * 31 + start) % 997) for i in range(n_words))


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture()
def documents(spark):
    """Build a documents table, with columns named like the results of operators."""
    def build(rows):
        return spark.createDataFrame([(i, t, "x", 1.5, "y", 3) for i, t in rows],
                                     "doc_id bigint, text string, fingerprint string, score double, item string, shard int")
    return build


@pytest.fixture()
def odd_rows():
    """Nulls, empty and blank texts, a very long one, repeated rows and ties."""
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (None, "no id here"), (None, None), (5, prose(30_000)),
            (6, "same text"), (6, "same text"), (7, "same text"), (8, "\x00é \U0001f600 　wide")]
