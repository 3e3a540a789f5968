"""Randomised texts: both native scorers equal a direct Python reading of the rules."""

from __future__ import annotations

import random
import re

import pytest

from wirelens.functions.sentiment import with_sentiment

# A lexicon whose values are multiples of 1/16 (so sums are exact).
WORDS = {"good": (0.5, 0.625), "great": (0.75, 0.75), "bad": (-0.5, 0.625), "weak": (-0.375, 0.625),
         "flat": (0.0, 0.125), "surge": (0.6875, 0.25), "crash": (-0.5, 0.8125)}
MODIFIERS = {"very": 1.5, "slightly": 0.5, "extremely": 2.0}
NEGATORS = ("not", "no", "never")
FILLER = ["gold", "market", "rally's", "Ünïcode", "x2", "_", "it", "NOT", "Very", "GOOD"]
SEPARATORS = [" ", "  ", ", ", " ", "\n", "-", "—", "'", ".", " (", ") "]


def python_score(text: str) -> tuple[float, float]:
    toks = re.findall(r"[^\W]+", text.lower())
    hits = []
    for i, t in enumerate(toks):
        if t not in WORDS:
            continue
        p, s = WORDS[t]
        prev = toks[i - 1] if i >= 1 else None
        slot = prev
        if prev in MODIFIERS:
            f = MODIFIERS[prev]
            p, s = max(-1.0, min(1.0, p * f)), max(0.0, min(1.0, s * f))
            slot = toks[i - 2] if i >= 2 else None
        if slot in NEGATORS:
            p = p * -0.5
        hits.append((p, s))
    if not hits:
        return 0.0, 0.0
    return sum(h[0] for h in hits) / len(hits), sum(h[1] for h in hits) / len(hits)


def random_text(rng: random.Random) -> str:
    vocab = list(WORDS) + list(MODIFIERS) + list(NEGATORS) + FILLER
    n = rng.randint(0, 14)
    parts = []
    for _ in range(n):
        parts.append(rng.choice(vocab))
        parts.append(rng.choice(SEPARATORS))
    return "".join(parts)


@pytest.mark.parametrize("method", ["regex", "tokens"])
def test_scorers_match_python_reading(spark, method):
    rng = random.Random(20260601)
    texts = [random_text(rng) for _ in range(600)]
    lex_rows = ([(w, "JJ", p, s, None) for w, (p, s) in WORDS.items()]
                + [(w, "RB", 0.0, 0.0, f) for w, f in MODIFIERS.items()])
    lex = spark.createDataFrame(lex_rows, "word string, pos string, polarity double, subjectivity double, "
                                          "intensity double")
    df = spark.createDataFrame(list(enumerate(texts)), "i int, title string")
    out = with_sentiment(df, lex, text_cols=("title",), method=method).orderBy("i").collect()
    for r, text in zip(out, texts):
        p, s = python_score(text)
        assert (r.sentiment_polarity, r.sentiment_subjectivity) == pytest.approx((p, s), abs=1e-6), text
