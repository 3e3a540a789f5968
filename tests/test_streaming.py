"""Streams stopped and restarted from their checkpoints equal the batch results."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from wirelens.functions.sentiment import score_by_join
from wirelens.operators.enrich import enrich_articles
from wirelens.operators.gold import daily_sentiment
from wirelens.schemas import BRONZE, SILVER_PARTITIONS
from wirelens.sources.tables import read_table
from wirelens.streaming import jobs as J
from wirelens.tables import Table

COLS = ["source", "topic", "url", "extracted_at", "sentiment_label", "impact_score", "publish_date"]


def land_in_parts(raw, folder: str, parts: int) -> list[str]:
    """Write Bronze rows in stored order into ``parts`` separate landing folders."""
    ordered = raw.withColumn("_n", F.monotonically_increasing_id())
    paths = []
    for i in range(parts):
        p = f"{folder}/part{i}"
        ordered.where(F.col("_n") % parts == i).drop("_n").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_stream_enrich_restarts_without_loss_or_repeat(spark, sf0001):
    raw = read_table(spark, sf0001, "raw_articles")
    lex = read_table(spark, sf0001, "sentiment_lexicon")
    root = tempfile.mkdtemp(prefix="wirelens-stream-")
    landing = f"{root}/landing"
    os.makedirs(landing)
    staged = land_in_parts(raw, f"{root}/staged", 3)
    run = J.StreamRun(output=f"{root}/silver", checkpoint=f"{root}/ckpt")
    for i, part in enumerate(staged):
        # Files arrive one part at a time; the stream restarts after each.
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(f"{part}/{name}", f"{landing}/{i}-{name}")
        stream = J.file_stream(spark, landing, BRONZE, max_files_per_trigger=1)
        J._drain(J.to_file_sink(J.enrich_stream(stream, lex), run, SILVER_PARTITIONS))
    # Running again with nothing new adds nothing.
    J._drain(J.to_file_sink(J.enrich_stream(J.file_stream(spark, landing, BRONZE), lex), run, SILVER_PARTITIONS))
    got = spark.read.parquet(run.output).select(*COLS).collect()
    assert_same_rows(got, enrich_articles(raw, lex).select(*COLS).collect())


def test_stream_daily_sentiment_equals_batch(spark, sf0001):
    raw = read_table(spark, sf0001, "raw_articles")
    lex = read_table(spark, sf0001, "sentiment_lexicon")
    root = tempfile.mkdtemp(prefix="wirelens-stream-")
    landing = f"{root}/landing"
    os.makedirs(landing)
    staged = land_in_parts(raw, f"{root}/staged", 2)
    gold = Table(spark, f"{root}/gold")
    for i, part in enumerate(staged):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(f"{part}/{name}", f"{landing}/{i}-{name}")
        silver = J.enrich_stream(J.file_stream(spark, landing, BRONZE), lex)
        J._drain(J.run_daily_sentiment_stream(silver, gold, f"{root}/ckpt"))
    assert_same_rows(gold.read().collect(), daily_sentiment(enrich_articles(raw, lex)).collect())


def test_registered_stream_jobs_match_batch(spark, sf0001):
    raw = read_table(spark, sf0001, "raw_articles")
    lex = read_table(spark, sf0001, "sentiment_lexicon")
    from wirelens.operators.dashboard import high_impact_alerts
    assert_same_rows(J.stream_high_impact_alerts(spark, sf0001).collect(),
                     high_impact_alerts(enrich_articles(raw, lex)).collect())


def test_stream_dedup_keeps_first_fetch_per_key(spark, odd):
    from pyspark.sql import Window

    from wirelens.streaming import dedup as D
    raw = read_table(spark, odd, "raw_articles")
    got = J.stream_dedup_articles(spark, odd).collect()
    keyed = raw.where(F.col("url").isNotNull())
    w = Window.partitionBy("url", "topic").orderBy(
        *[F.col(c).asc_nulls_first() for c in ("extracted_at", "source", "title", "description", "published_at")])
    firsts = keyed.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(*D.OUT_COLS)
    nulls = raw.where(F.col("url").isNull()).select(*D.OUT_COLS)
    assert_same_rows(got, firsts.unionByName(nulls).collect())


def test_late_first_fetch_replaces_the_stored_one(spark):
    from wirelens.streaming import dedup as D
    root = tempfile.mkdtemp(prefix="wirelens-stream-")
    # Made-up fetches for the test: the earliest one of "a" comes last, months behind the others.
    batches = [[("a", "t", "s", "x", None, "2026-06-02", None), (None, "t", "s", "x", None, "2026-06-02", None)],
               [("b", "t", "s", "x", None, "2026-09-01", None), (None, "t", "s", "x", None, "2026-06-02", None)],
               [("a", "t", "s", "y", None, "2026-01-01", None), ("b", "t", "s", "y", None, "2026-09-02", None)]]
    assert D.first_fetch_table(spark, f"{root}/table").count() == 0
    for rows in batches:
        spark.createDataFrame(rows, D.OUT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        stream = spark.readStream.schema(D.OUT_SCHEMA).parquet(f"{root}/landing")
        J._drain(D.keep_first_fetches(stream, f"{root}/table", f"{root}/checkpoint"))
    assert_same_rows(D.first_fetch_table(spark, f"{root}/table").collect(),
                     [batches[2][0], batches[1][0], batches[0][1], batches[1][1]])


def test_stream_ingest_restarts_exactly_once(spark, sf001):
    from wirelens.schemas import BRONZE_PARTITIONS, NEWS_RESPONSES
    from wirelens.sources.responses import bronze_rows
    landed = read_table(spark, sf001, "news_responses")
    root = tempfile.mkdtemp(prefix="wirelens-stream-")
    landing = f"{root}/landing"
    os.makedirs(landing)
    staged = land_in_parts(landed, f"{root}/staged", 3)
    run = J.StreamRun(output=f"{root}/bronze", checkpoint=f"{root}/ckpt")
    for i, part in enumerate(staged):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(f"{part}/{name}", f"{landing}/{i}-{name}")
        stream = J.file_stream(spark, landing, NEWS_RESPONSES, max_files_per_trigger=1)
        J._drain(J.to_file_sink(bronze_rows(stream), run, BRONZE_PARTITIONS))
    cols = ["source", "topic", "title", "url", "published_at", "extracted_at", "extraction_date"]
    # Read with the declared schema: inference would turn the extraction_date
    # partition folders into a DATE column.
    got = J._read_output(spark, run, bronze_rows(landed).schema).select(*cols).collect()
    assert_same_rows(got, bronze_rows(landed).select(*cols).collect())


def test_a_lexicon_of_any_usual_size_scores_alike_in_batch_and_stream(spark, sf0001, tmp_path):
    raw, lex = read_table(spark, sf0001, "raw_articles"), read_table(spark, sf0001, "sentiment_lexicon")
    more = spark.range(50_001).selectExpr("concat('w', id) as word", "'NN' as pos", "0.5D as polarity", "0.5D as subjectivity",
                                          "cast(null as double) as intensity")
    large = lex.unionByName(more)
    cols = ["url", "extracted_at", "sentiment_polarity", "sentiment_subjectivity", "sentiment_label"]
    want = score_by_join(raw, large).select(*cols).collect()
    assert_same_rows(enrich_articles(raw, large).select(*cols).collect(), want)
    run = J.StreamRun(f"{tmp_path}/out", f"{tmp_path}/progress")
    J._drain(J.to_file_sink(J.enrich_stream(J._bronze_stream(spark, sf0001), large).select(*cols), run))
    assert_same_rows(spark.read.parquet(run.output).select(*cols).collect(), want)
