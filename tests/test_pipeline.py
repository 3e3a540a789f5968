"""Table maintenance: re-runs, restarts, reprocessing, merges, compaction, evolution."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from wirelens import tables
from wirelens.operators.enrich import enrich_articles
from wirelens.operators.gold import daily_sentiment
from wirelens.plans import pipeline as P
from wirelens.plans.common import new_table
from wirelens.schemas import BRONZE_PARTITIONS, SILVER_PARTITIONS
from wirelens.sources.tables import read_table

KEY_COLS = ["source", "topic", "url", "extracted_at", "sentiment_label", "impact_score", "publish_date"]


def inputs(spark, data_dir):
    return read_table(spark, data_dir, "raw_articles"), read_table(spark, data_dir, "sentiment_lexicon")


def test_incremental_runs_never_duplicate(spark, odd):
    raw, lex = inputs(spark, odd)
    silver = new_table(spark, "test_incremental", "silver", SILVER_PARTITIONS)
    first = raw.where(F.col("extraction_date") <= "2026-07-15")
    rest = raw.where(F.col("extraction_date") > "2026-07-15")
    reports = [P.incremental_enrich_run(b, lex, silver) for b in (first, first, rest, rest)]
    assert reports[1]["rows_written"] == 0 and reports[3]["rows_written"] == 0
    want = enrich_articles(raw, lex).select(*KEY_COLS).collect()
    assert_same_rows(silver.read().select(*KEY_COLS).collect(), want)


def test_restart_after_a_partial_run_adds_only_the_rest(spark, sf0001):
    raw, lex = inputs(spark, sf0001)
    silver = new_table(spark, "test_restart", "silver", SILVER_PARTITIONS)
    # A run that stopped after writing part of its batch.
    silver.append(enrich_articles(raw.where(F.col("topic") == "gold"), lex))
    P.incremental_enrich_run(raw, lex, silver)
    want = enrich_articles(raw, lex).select(*KEY_COLS).collect()
    assert_same_rows(silver.read().select(*KEY_COLS).collect(), want)


def test_reprocess_rewrites_only_touched_partitions(spark, sf0001):
    raw, lex = inputs(spark, sf0001)
    silver = new_table(spark, "test_reprocess", "silver", SILVER_PARTITIONS)
    silver.append(enrich_articles(raw, lex))
    touched = P.reprocess_dates(silver, raw, lex, ["2026-07-01", "2026-07-02"])
    all_parts = silver.read().select(*SILVER_PARTITIONS).distinct().count()
    assert 0 < len(touched) <= all_parts
    want = enrich_articles(raw, lex).select(*KEY_COLS).collect()
    assert_same_rows(silver.read().select(*KEY_COLS).collect(), want)


def test_incremental_daily_equals_full_daily(spark, odd):
    raw, lex = inputs(spark, odd)
    gold = new_table(spark, "test_daily_inc", "gold", P.DAILY_KEYS)
    early, late = (enrich_articles(raw.where(F.col("extraction_date") <= "2026-07-15"), lex),
                   enrich_articles(raw.where(F.col("extraction_date") > "2026-07-15"), lex))
    everything = enrich_articles(raw.where(F.col("extraction_date").isNotNull()), lex)
    P.refresh_daily_groups(gold, early, early)
    for _ in range(2):  # a batch that comes again changes nothing
        P.refresh_daily_groups(gold, everything, late)
        assert_same_rows(gold.read().collect(), daily_sentiment(everything).collect())


def test_upsert_is_idempotent_and_batch_independent(spark, sf0001):
    raw, lex = inputs(spark, sf0001)
    enriched = enrich_articles(raw, lex).cache()
    table = new_table(spark, "test_upsert", "latest")
    dates = sorted(r[0] for r in enriched.select("extraction_date").distinct().collect())
    half = len(dates) // 2
    early = enriched.where(F.col("extraction_date").isin(dates[:half]))
    late = enriched.where(F.col("extraction_date").isin(dates[half:]))
    assert P.upsert_batch(table, "early", early)
    assert P.upsert_batch(table, "late", late)
    assert not P.upsert_batch(table, "late", late)
    P._record_batches(table, {"early", "late", "unfinished"})  # a stop before the batch's rows were written
    assert P._applied_batches(table) == ["early", "late"]
    assert_same_rows(table.read().collect(), P.latest_per_key(enriched).collect())
    enriched.unpersist()


def test_upserts_write_a_batch_without_rewriting_the_table(spark, monkeypatch):
    monkeypatch.setattr(tables, "MERGED_AT_ONCE", 3)
    table = new_table(spark, "test_upserts", "latest")
    columns = "url string, topic string, extracted_at string, description string, sentiment_label string, impact_score double"
    batches = [spark.createDataFrame([(f"u{k}", "t", f"{b}", None if b % 2 else "d", "neutral", float(b)) for k in range(b, b + 4)],
                                     columns) for b in range(10)]
    stored = []
    for b, batch in enumerate(batches):
        assert P.upsert_batch(table, str(b), batch)
        stored.append(spark.read.parquet(f"{table.path}/{table.current_version()}").count())
    assert stored == [4, 4, 6, 4, 4, 6, 4, 4, 12, 4]
    everything = P.latest_per_key(reduce(DataFrame.unionByName, batches))
    assert_same_rows(table.read().collect(), everything.collect())
    table.erase_old_versions()
    assert_same_rows(table.read().collect(), everything.collect())


def test_compaction_keeps_rows_and_cuts_files(spark, sf0001):
    raw, lex = inputs(spark, sf0001)
    silver = new_table(spark, "test_compact", "silver", SILVER_PARTITIONS)
    enriched = enrich_articles(raw, lex, as_of=None)
    for topic in [r[0] for r in raw.select("topic").distinct().collect()]:
        silver.append(enriched.where(F.col("topic") == topic).repartition(3))
    before_rows = silver.read().collect()
    before = silver.file_counts()
    silver.compact()
    after = silver.file_counts()
    assert sum(after.values()) < sum(before.values())
    assert set(after) == set(before)
    assert_same_rows(silver.read().collect(), before_rows)


def test_schema_evolution_reads_new_columns_as_null(spark, sf0001):
    bronze = new_table(spark, "test_evolution", "bronze", BRONZE_PARTITIONS)
    bronze.append(read_table(spark, sf0001, "raw_articles"))
    bronze.add_columns(P.FEED_EXTRA_COLUMNS)
    feed = read_table(spark, sf0001, "feed_items")
    bronze.append(feed)
    out = bronze.read()
    assert out.columns[-2:] == ["language", "symbols"]
    n_raw = read_table(spark, sf0001, "raw_articles").count()
    assert out.count() == n_raw + feed.count()
    assert out.where(F.col("description").isNotNull() & F.col("language").isNotNull()).count() == 0


def test_replace_is_atomic_for_readers(spark):
    table = new_table(spark, "test_replace", "gold")
    table.replace(spark.range(5).withColumnRenamed("id", "x"))
    old = table.current_version()
    table.replace(spark.range(7).withColumnRenamed("id", "x"))
    assert table.current_version() != old
    assert table.read().count() == 7
    assert table.read(old).count() == 5


def test_quarantine_reasons(spark):
    import datetime as dt
    rows = [("s", "gold", "t", None, "c", None, None, "2026-06-01T00:00:00Z", "2026-06-01T01:00:00.000000+00:00",
             "2026-06-01", dt.datetime(2026, 6, 1), dt.date(2026, 6, 1)),
            ("s", "gold", "[Removed]", None, "c", "u2", None, "2026-06-01T00:00:00Z",
             "2026-06-01T01:00:00.000000+00:00", "2026-06-01", dt.datetime(2026, 6, 1), dt.date(2026, 6, 1)),
            ("s", "gold", " \xa0", None, "c", "u3", None, "2026-06-01T00:00:00Z",
             "2026-06-01T01:00:00.000000+00:00", "2026-06-01", dt.datetime(2026, 6, 1), dt.date(2026, 6, 1)),
            ("s", "gold", "t", None, "c", "u4", None, "N/A", "2026-06-01T01:00:00.000000+00:00", "2026-06-01",
             dt.datetime(2026, 6, 1), dt.date(2026, 6, 1)),
            ("s", "gold", "t", None, "c", "u5", None, "2026-06-02T00:00:00Z", "2026-06-01T01:00:00.000000+00:00",
             "2026-06-01", dt.datetime(2026, 6, 1), dt.date(2026, 6, 1)),
            ("s", "gold", "t", None, "c", "u6", None, "2026-06-01T00:00:00Z", "2026-06-01T01:00:00.000000+00:00",
             "2026-06-01", dt.datetime(2026, 6, 1), dt.date(2026, 6, 1))]
    from wirelens.operators.quality import quarantine_reason
    from wirelens.schemas import BRONZE
    df = spark.createDataFrame(rows, BRONZE)
    got = [r.reason for r in quarantine_reason(df).collect()]
    assert got == ["missing_url", "removed", "missing_title", "bad_published_at", "published_after_fetch", None]


def test_summaries_can_read_a_stored_silver(spark, sf0001):
    from wirelens.plans import gold as PG
    raw, lex = inputs(spark, sf0001)
    silver = new_table(spark, "test_stored_silver", "silver", SILVER_PARTITIONS)
    silver.append(enrich_articles(raw, lex))
    want = PG.top_by_impact(spark, sf0001).collect()
    spark.conf.set("spark.wirelens.silverPath", silver.path)
    try:
        got = PG.top_by_impact(spark, sf0001).collect()
    finally:
        spark.conf.unset("spark.wirelens.silverPath")
    assert_same_rows(got, want, ordered=True)
