"""Small document tables, made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="session")
def rows():
    """Texts with copies, near copies, a shared passage, odd white space, nulls and repeated rows."""
    rng = random.Random(5)
    passage, base = sentence(rng, 40), sentence(rng, 120).split(" ")
    texts = [sentence(rng, rng.randint(6, 90)) for _ in range(40)]
    texts += [passage + " " + sentence(rng, 30) for _ in range(15)]
    for _ in range(25):
        words = list(base)
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = sentence(rng, 1)
        texts.append(" ".join(words))
    texts += [texts[0]] * 6 + [texts[0].upper(), "", " \t\n", None, None, "one", "one", "a  b\n c\n\nd ", "x" * 30_000,
                               "line\n" * 50, "日本語 \U0001F600 text."]
    out = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, len(t or "")) for i, t in enumerate(texts)]
    return out + [out[3], (7, "another text under a known id", "de", "s1", 29), (None, "no id", "en", "s2", 5)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
