"""Ingestion: landing, reporting, empty batches and the distributed fetch path."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import assert_same_rows, duck
from wirelens.plans import ingest
from wirelens.plans.common import new_table
from wirelens.plans.ingest import ingest_to_bronze
from wirelens.schemas import BRONZE_PARTITIONS
from wirelens.sources import fetch as FE
from wirelens.sources.responses import bronze_rows
from wirelens.sources.tables import read_table

SCHEMA = ("response_id bigint, source string, topic string, requested_at timestamp, status_code int, "
          "body string, error string")


def test_empty_batch_writes_nothing(spark):
    bronze = new_table(spark, "test_ingest_empty", "bronze", BRONZE_PARTITIONS)
    # Made-up failed responses for the test.
    rows = [(1, "s", "gold", dt.datetime(2026, 6, 1), 429, '{"status":"error"}', None),
            (2, "s", "gold", dt.datetime(2026, 6, 1), None, None, "ReadTimeout")]
    report = ingest_to_bronze(spark.createDataFrame(rows, SCHEMA), bronze)
    assert report.count() == 0
    assert not bronze.exists()


def test_ingest_lands_every_article_and_reports_per_topic(spark, sf001):
    landed = read_table(spark, sf001, "news_responses")
    bronze = new_table(spark, "test_ingest", "bronze", BRONZE_PARTITIONS)
    report = {(r.source, r.topic): r.articles for r in ingest_to_bronze(landed, bronze).collect()}
    cols = ["source", "topic", "title", "url", "published_at", "extracted_at", "extraction_date"]
    assert_same_rows(bronze.read().select(*cols).collect(), bronze_rows(landed).select(*cols).collect())
    assert sum(report.values()) == bronze.read().count()


def test_fetch_runs_on_executors_and_isolates_failures(spark):
    sources = spark.createDataFrame(
        [("alpha", "https://alpha.invalid/api", True), ("beta", "https://beta.invalid/api", True),
         ("gamma", "https://gamma.invalid/api", False)], "source string, endpoint string, active boolean")

    def fake_fetch(endpoint, topic, page):
        # Made-up API behaviour for the test: beta is rate limited, gold has two pages.
        if "beta" in endpoint:
            return 429, '{"status":"error"}', None
        return 200, '{"status":"ok","totalResults":%d,"articles":[{"title":"%s news %d","url":"%s/%s"}]}' % (
            2 if topic == "gold" else 1, topic, page, endpoint, topic), None

    requests = FE.request_table(sources, topics=["gold", "silver"])
    landed = FE.fetch_responses(requests, fake_fetch, concurrency=2)
    rows = landed.collect()
    assert sorted((r.source, r.topic, r.status_code) for r in rows) == [
        ("alpha", "gold", 200), ("alpha", "gold", 200), ("alpha", "silver", 200), ("beta", "gold", 429), ("beta", "silver", 429)]
    parsed = bronze_rows(landed.withColumn("response_id", landed["status_code"].cast("bigint")))
    assert sorted(r.title for r in parsed.collect()) == ["gold news 1", "gold news 2", "silver news 1"]


def test_offline_fetch_lands_failures(spark, sf0001):
    from wirelens.plans.ingest import fetch_articles
    rows = fetch_articles(spark, sf0001).collect()
    assert rows and all(r.status_code is None and r.error for r in rows)


def test_each_request_is_made_once_also_after_a_stop(spark, odd, tmp_path, monkeypatch):
    landed = read_table(spark, odd, "news_responses")
    requests = landed.select("response_id", "source", "topic", "requested_at")
    made = []

    def api(due):
        made.append(due.count())
        return ingest.stored_answers(landed)(due)

    early = requests.where("requested_at < '2026-07-01'")
    with monkeypatch.context() as stop:  # the answers are stored, then the run ends
        stop.setattr(ingest.R, "bronze_rows", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            ingest.ingest_requests(early, api, str(tmp_path))
    added = [ingest.ingest_requests(due, api, str(tmp_path)) for due in (early, requests, requests)]
    assert made == [early.count(), requests.count() - early.count()]
    assert added[0]["responses"] == 0 < added[0]["articles"] and added[2] == {"responses": 0, "articles": 0}
    assert added[0]["articles"] + added[1]["articles"] == bronze_rows(landed).count()
    assert_same_rows(ingest.ingest_report(spark, str(tmp_path)).collect(), duck(odd).execute(ingest.EXTRACT_TO_BRONZE_SQL).fetchall())


def test_repeated_json_keys_cost_no_articles(spark):
    # Made-up responses for the test.
    bodies = ['{"status":"ok","status":"ok","articles":[{"title":"a","title":"b","url":"u"}]}', '{"articles":[{"url":"u"}]}}',
              "{'articles':[{'url':'u'}]}", '{"articles":[]},{}', '{"articles":[{"url":"v"}]}\n']
    rows = [(i, "s", "gold", dt.datetime(2026, 6, 1), 200, b, None) for i, b in enumerate(bodies)]
    got = bronze_rows(spark.createDataFrame(rows, SCHEMA)).select("title", "url").collect()
    assert sorted(map(tuple, got), key=str) == [("b", "u"), (None, "v")]
