"""Documents for the corpus operators. All texts and credentials are made up for the tests."""

from __future__ import annotations

import random

import pytest

WORDS = "the of and river stone market over light der und que la été ñandú 2024 x-ray".split()
SHARED = "A line that very many documents carry at their end, word for word."
#: Rows that every operator must take: nulls, empty and odd texts, ties, one very long word.
ODD = [
    (900, None, None, None, None),
    (901, "", "en", "a", 0),
    (902, " \t\n ", "en", "a", 4),
    (903, "\U0001f600 \x00   K", None, "a", 7),
    (904, "x" * 70_000, "en", "a", 70_000),
    (None, "a text without an id, made of a few plain words", "en", "a", 47),
]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n)) + str(rng.random())


@pytest.fixture(scope="session")
def rows():
    """Made-up documents with copies, near copies, shared lines and shared passages."""
    rng = random.Random(5)
    passage = prose(rng, 70)
    found = []
    for i in range(120):
        text = "\n".join(prose(rng, rng.randint(1, 60)) for _ in range(rng.randint(1, 6)))
        if i % 4 == 0:
            text += "\n  " + (SHARED.upper() if i % 8 else SHARED) + "\t"
        if i % 5 == 0:
            text += f"\n{passage} {i}"
        found.append((i, text, "en" if i % 2 else "fr", "a", len(text)))
    for i, source in enumerate(range(0, 60, 6)):
        text = found[source][1]
        found.append((200 + i, text if i % 2 else text + " end", "en", "b", len(text)))
    return found + ODD


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows in several partitions, with a column whose name clashes with results."""
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    frame = spark.createDataFrame(rows, schema).repartition(3)
    return frame.selectExpr("*", "'own' AS score", "'own' AS fingerprint", "0 AS n_lines")
