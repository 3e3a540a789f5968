"""Enrichment against an independent DuckDB formulation over the input tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck
from wirelens.operators.enrich import enrich_articles
from wirelens.plans.common import SILVER_CTE_SQL
from wirelens.sources.tables import read_table

COLS = ["url", "topic", "extracted_at", "sentiment_polarity", "sentiment_subjectivity", "sentiment_label",
        "mentioned_commodities", "mentioned_tickers", "commodity_count", "ticker_count", "impact_score",
        "publish_timestamp", "publish_date", "publish_hour", "publish_day_of_week", "is_market_hours",
        "clean_title", "clean_content"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_silver_matches_sql(spark, which, request):
    data_dir = request.getfixturevalue(which)
    silver = enrich_articles(read_table(spark, data_dir, "raw_articles"),
                             read_table(spark, data_dir, "sentiment_lexicon"))
    got = silver.select(*COLS).collect()
    want = duck(data_dir).execute(SILVER_CTE_SQL + f" SELECT {', '.join(COLS)} FROM silver_rows").fetchall()
    assert_same_rows(got, want)
