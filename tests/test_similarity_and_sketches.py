"""Near duplicates, stories and sketches against brute force on rows built here."""

from __future__ import annotations

import itertools
import re

import pytest
from pyspark.sql import functions as F
from wirelens.operators import sketches as SK
from wirelens.operators.graph import pagerank

BASE = "gold prices rose sharply on monday as traders weighed central bank comments and a weaker dollar"
TEXTS = [
    ("u1", BASE), ("u2", BASE), ("u3", BASE),                  # exact copies
    ("u4", BASE + " analysts said"),                           # lightly edited copy
    ("u5", BASE.replace("monday", "tuesday")),                 # one word changed
    ("u6", "silver slipped as industrial demand cooled in asia"),
    ("u7", "silver slipped as industrial demand cooled in europe"),
    ("u8", "short text"),                                      # fewer than three tokens after cleaning
    ("u9", "bitcoin miners expand capacity despite higher power costs across texas"),
]


def shingle_set(text):
    toks = re.findall(r"[^\W_]+", text.lower())
    return {" ".join(toks[i:i + 3]) for i in range(len(toks) - 2)}


def brute_pairs(threshold=0.8):
    sets = {u: shingle_set(t) for u, t in TEXTS}
    sets = {u: s for u, s in sets.items() if s}
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= threshold:
            out[(a, b)] = j
    return out


def texts_df(spark):
    return spark.createDataFrame(TEXTS, "url string, text string")


def test_pagerank_sums_to_one_and_favours_hubs(spark):
    edges = spark.createDataFrame([("A", "B", 3), ("A", "C", 1), ("A", "D", 1), ("C", "D", 1)], "a string, b string, w long")
    ranks = {r.node: r.pagerank for r in pagerank(edges).collect()}
    assert abs(sum(ranks.values()) - 1.0) < 1e-9
    assert ranks["A"] == max(ranks.values())


def test_hll_is_exact_for_small_groups(spark, sf001):
    from wirelens.sources.tables import read_table
    raw = read_table(spark, sf001, "raw_articles")
    approx = SK.approx_distinct_articles_daily(raw)
    from wirelens.functions.timefeatures import leading_date
    exact = raw.groupBy(leading_date("published_at").alias("publish_date"), "topic").agg(
        F.count_distinct("url").alias("exact"))
    on = approx["publish_date"].eqNullSafe(exact["publish_date"]) & (approx["topic"] == exact["topic"])
    rows = approx.join(exact, on).select("approx_urls", "exact").collect()
    assert len(rows) == approx.count()
    assert all(r.approx_urls == r.exact for r in rows if r.exact <= 100)


def test_quantiles_are_within_rank_error(spark):
    df = spark.range(10_000).select(F.lit("t").alias("topic"), (F.col("id") * 0.5).alias("impact_score"))
    r = SK.impact_quantiles(df).first()
    for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
        rank = v / 0.5 + 1
        assert abs(rank - q * 10_000) <= 100


def test_approx_top_tickers_match_exact_heavy_hitters(spark):
    rows = [("AAA",)] * 500 + [("BBB",)] * 300 + [("CCC",)] * 200 + [(f"T{i:03d}",) for i in range(400)]
    m = spark.createDataFrame(rows, "ticker string")
    got = {r.ticker: r.mentions for r in SK.approx_top_tickers(m, k=3).collect()}
    assert got == {"AAA": 500, "BBB": 300, "CCC": 200}
