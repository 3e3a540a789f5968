"""Results do not depend on how the input is partitioned; invariants of the summaries hold."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from wirelens.operators import gold as G
from wirelens.operators.enrich import enrich_articles
from wirelens.sources.tables import read_table


@pytest.fixture(scope="module")
def inputs(spark, odd):
    return read_table(spark, odd, "raw_articles"), read_table(spark, odd, "sentiment_lexicon")


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_gold_independent_of_partitioning(spark, inputs, parts):
    raw, lex = inputs
    base = enrich_articles(raw, lex)
    moved = enrich_articles(raw.repartition(parts), lex)
    for build in (G.daily_sentiment, G.commodity_analysis, G.dedup_title_date):
        assert_same_rows(build(moved).collect(), build(base).collect())
    assert_same_rows(G.top_by_impact(moved).collect(), G.top_by_impact(base).collect(), ordered=True)


def test_summary_invariants(spark, inputs):
    raw, lex = inputs
    silver = enrich_articles(raw, lex).cache()
    assert silver.count() == raw.count()
    assert silver.agg(F.min("impact_score")).first()[0] >= 0.7
    daily = G.daily_sentiment(silver)
    bad = daily.where(F.col("positive_count") + F.col("negative_count") + F.col("neutral_count")
                      != F.col("article_count")).count()
    assert bad == 0
    mentions = G.commodity_analysis(silver).agg(F.sum("mention_count")).first()[0]
    assert mentions == silver.agg(F.sum("commodity_count")).first()[0]
    top = G.high_impact_articles(silver, top_n=100)
    assert top.count() <= 100
    assert top.select("title", "publish_date").distinct().count() == top.count()
    silver.unpersist()
