"""Inputs of unusual but valid form: tables as folders, odd JSON fields, empty days."""

from __future__ import annotations

import pytest

from wirelens.functions.timefeatures import leading_date, parse_instant
from wirelens.operators import trends as TR
from wirelens.operators.dashboard import articles_today
from wirelens.schemas import BRONZE
from wirelens.sources.responses import parse_payloads
from wirelens.sources.tables import read_table
from wirelens.streaming.jobs import table_stream


@pytest.mark.parametrize("parts", [0, 3])
def test_stream_reads_a_file_or_a_folder(spark, sf0001, tmp_path, parts):
    raw = read_table(spark, sf0001, "raw_articles")
    folder = sf0001
    if parts:
        folder = str(tmp_path)
        raw.repartition(parts).write.parquet(f"{folder}/raw_articles.parquet")
    query = (table_stream(spark, folder, "raw_articles", BRONZE).writeStream.format("parquet")
             .option("path", str(tmp_path / "out")).option("checkpointLocation", str(tmp_path / "state"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == raw.count()


def test_a_field_of_unexpected_type_costs_only_itself(spark):
    # Response bodies made up for the test.
    bodies = ['{"totalResults":"many","articles":[{"title":"a"}]}', '{"articles":[{"source":"Reuters","title":"b"}]}',
              '{"articles":{}}', '{"articles":[{"title":"c"}]} junk', '{"articles":[{"title":"d"}]', '[1]', None]
    rows = [(i, "s", "t", 200, b) for i, b in enumerate(bodies)]
    got = parse_payloads(spark.createDataFrame(
        rows, "response_id long, source string, topic string, status_code int, body string"))
    assert sorted((r.response_id, r.title) for r in got.collect()) == [(0, "a"), (1, "b")]


def test_a_day_without_articles_has_a_total(spark, sf0001):
    got = articles_today(read_table(spark, sf0001, "raw_articles"), "1999-01-01").collect()
    assert [tuple(r) for r in got] == [(None, 0, 0)]


def test_times_end_where_the_text_ends(spark):
    row = spark.createDataFrame([("2026-07-01\n", "2026-07-01")], "a string, b string").select(
        parse_instant("a"), leading_date("a"), leading_date("b").isNotNull()).first()
    assert tuple(row) == (None, None, True)


def test_trending_terms_pair_terms_with_articles_only_where_fetches_differ(spark):
    rows = [("a", "gold rises"), ("a", "gold rises"), ("b", "gold falls"), ("b", "gold slips"), ("c", "gold falls")]
    bronze = spark.createDataFrame([(url, "2026-07-01T10:00:00Z", title, None) for url, title in rows],
                                   "url string, published_at string, title string, content string")
    trends = TR.trending_terms(bronze, min_df=1)
    assert {r.term: r.df for r in trends.collect()} == {"gold": 3, "falls": 2, "rises": 1, "slips": 1}
    pairs = trends._jdf.queryExecution().optimizedPlan().toString().split("Aggregate [url#")[1:]
    assert len(pairs) == 1 and "NOT (least#" in pairs[0]
