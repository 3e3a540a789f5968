"""Physical plans: no Python evaluation on the hot path, pruned scans."""

from __future__ import annotations

import pytest

from wirelens.operators import gold as G
from wirelens.operators.enrich import enrich_articles
from wirelens.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [lambda s: s, G.daily_sentiment, G.commodity_analysis,
                                   G.high_impact_articles, G.dedup_title_date])
def test_no_python_evaluation(spark, sf0001, build):
    silver = enrich_articles(read_table(spark, sf0001, "raw_articles"),
                             read_table(spark, sf0001, "sentiment_lexicon"))
    plan = plan_text(build(silver))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_daily_sentiment_scan_reads_only_needed_columns(spark, sf0001):
    silver = enrich_articles(read_table(spark, sf0001, "raw_articles"),
                             read_table(spark, sf0001, "sentiment_lexicon"))
    scan = next(line for line in plan_text(G.daily_sentiment(silver)).split("\n") if "FileScan" in line)
    columns = {c.split("#")[0] for c in scan.split("[", 1)[1].split("]")[0].split(",")}
    assert "topic" in columns
    assert not columns & {"author", "url", "ingestion_timestamp"}
