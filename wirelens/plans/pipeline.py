"""Table maintenance jobs: incremental enrichment, reprocessing, merges, compaction.

These keep Silver and Gold correct across re-runs and restarts without full
rebuilds: a Bronze row enters Silver once (identity anti-join), reprocessing
rewrites only the partitions it touches, and Gold merges only the groups a
batch touched.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wirelens.operators import quality as Q
from wirelens.operators.enrich import enrich_articles
from wirelens.operators.gold import daily_sentiment
from wirelens.plans.common import SILVER_CTE_SQL, bronze, lexicon, log, new_table
from wirelens.plans.gold import write_silver
from wirelens.schemas import BRONZE_PARTITIONS, FETCH_IDENTITY, SILVER_PARTITIONS
from wirelens.sources.tables import read_table
from wirelens.tables import Table

FIRST_BATCH_LAST_DATE = "2026-07-15"


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def new_bronze_rows(batch: DataFrame, silver: Table) -> DataFrame:
    """Rows of ``batch`` whose fetch identity is not yet in Silver (NULLs equal).

    Silver is first narrowed to the batch's fetch-time range, which Parquet
    statistics on ``extracted_at`` turn into skipped row groups, so a small
    batch does not scan all of Silver's history.
    """
    if not silver.exists():
        return batch
    bounds = batch.agg(F.min("extracted_at").alias("lo"), F.max("extracted_at").alias("hi")).first()
    if bounds["lo"] is None:
        return batch
    seen = (silver.read().select(*FETCH_IDENTITY)
            .where(F.col("extracted_at").between(bounds["lo"], bounds["hi"])).distinct())
    return batch.join(seen, _null_safe_on(batch, seen, FETCH_IDENTITY), "left_anti")


def incremental_enrich_run(batch: DataFrame, lexicon_df: DataFrame, silver: Table,
                           as_of: dt.datetime | None = None) -> dict[str, int]:
    """Enrich the Bronze rows of ``batch`` not yet in Silver and append them.

    Safe to repeat and to restart after a stop: rows already appended are
    recognised by their fetch identity and skipped. Exact repeats inside one
    batch are all kept.
    """
    read = Observation("incremental_rows_read")
    fresh = new_bronze_rows(batch.observe(read, F.count(F.lit(1)).alias("rows")), silver)
    report = write_silver(enrich_articles(fresh, lexicon_df, as_of=as_of), silver, compact=False)
    report["rows_skipped"] = int(read.get["rows"]) - report["rows_written"]
    log.info("incremental enrich: %s", report)
    return report


def incremental_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver Bronze in two batches, run after each and once more; return Silver."""
    silver = new_table(spark, "incremental_enrich", "silver", SILVER_PARTITIONS)
    raw, lex = bronze(spark, data_dir), lexicon(spark, data_dir)
    first = raw.where(F.col("extraction_date") <= FIRST_BATCH_LAST_DATE)
    rest = raw.where(F.col("extraction_date") > FIRST_BATCH_LAST_DATE)
    for batch in (first, rest, rest):
        incremental_enrich_run(batch, lex, silver)
    return silver.read().select("source", "topic", "url", "extracted_at", "sentiment_label", "impact_score",
                                "publish_date", "transformation_timestamp")


def reprocess_dates(silver: Table, raw: DataFrame, lexicon_df: DataFrame, dates: list[str]) -> list[str]:
    """Re-enrich Bronze rows of the given extraction dates and replace their Silver rows.

    Only Silver partitions that hold affected rows, plus the partitions the new
    rows land in, are rewritten; every other partition keeps its files. Returns the
    partitions that were rewritten.
    """
    hit = F.coalesce(F.col("extraction_date").isin(dates), F.lit(False))
    fresh = enrich_articles(raw.where(hit), lexicon_df).checkpoint()
    old = silver.read().where(hit).select(*SILVER_PARTITIONS)
    folders = silver.partitions_with(old.unionByName(fresh.select(*SILVER_PARTITIONS)))
    silver.rewrite(folders, silver.read_partitions(folders).where(~hit).unionByName(fresh))
    log.info("reprocessed %d extraction dates, rewrote %d partitions", len(dates), len(folders))
    return folders


def reprocess_extraction_dates(spark: SparkSession, data_dir: str,
                               first: str = "2026-07-01", last: str = "2026-07-07") -> DataFrame:
    silver = new_table(spark, "reprocess_extraction_dates", "silver", SILVER_PARTITIONS)
    raw, lex = bronze(spark, data_dir), lexicon(spark, data_dir)
    write_silver(enrich_articles(raw, lex), silver, compact=False)
    days = [str(d.date()) for d in _date_range(first, last)]
    reprocess_dates(silver, raw, lex, days)
    return silver.read().select("url", "topic", "extracted_at", "extraction_date", "sentiment_label",
                                "impact_score")


def _date_range(first: str, last: str):
    d0, d1 = dt.datetime.fromisoformat(first), dt.datetime.fromisoformat(last)
    return [d0 + dt.timedelta(days=i) for i in range((d1 - d0).days + 1)]


# --- incremental Gold ------------------------------------------------------------
DAILY_KEYS = ["publish_date", "topic"]


def refresh_daily_groups(gold: Table, silver: DataFrame, batch: DataFrame) -> None:
    """Recompute the daily groups that ``batch`` touches from all of ``silver``.

    Gold has one small folder per group, and only those of touched groups are
    rewritten. ``silver`` includes the batch, so refreshing again changes nothing.
    """
    touched = batch.select(F.col("publish_date").alias("_date"), F.col("topic").alias("_topic")).distinct()
    same = F.col("publish_date").eqNullSafe(F.col("_date")) & F.col("topic").eqNullSafe(F.col("_topic"))
    groups = daily_sentiment(silver.join(touched, same, "left_semi"), ordered=False)
    if not gold.exists():
        gold.replace(groups)
        return
    (groups.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*DAILY_KEYS)
     .parquet(f"{gold.path}/{gold.current_version()}"))


def daily_sentiment_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold from the first batch, then refresh the groups that the second batch touches."""
    gold = new_table(spark, "daily_sentiment_incremental", "daily_sentiment", DAILY_KEYS)
    raw, lex = bronze(spark, data_dir), lexicon(spark, data_dir)
    early = F.col("extraction_date") <= FIRST_BATCH_LAST_DATE
    gold.replace(daily_sentiment(enrich_articles(raw.where(early), lex), ordered=False))
    late = raw.where(~F.coalesce(early, F.lit(False)))
    refresh_daily_groups(gold, enrich_articles(raw, lex), enrich_articles(late, lex))
    return gold.read().orderBy(F.col("publish_date").asc_nulls_first(), "topic")


# --- keyed upsert ------------------------------------------------------------------
UPSERT_KEYS = ["url", "topic"]


def _latest_order(prefix: str = "") -> Column:
    """Ordering struct: later extracted_at wins, then greater description (NULL lowest)."""
    return F.struct(F.col(prefix + "extracted_at"), F.col(prefix + "description").isNotNull(),
                    F.col(prefix + "description"))


def latest_per_key(rows: DataFrame) -> DataFrame:
    """One row per (url, topic): the latest fetch and the number of fetches."""
    best = F.max(F.struct(_latest_order().alias("o"), F.col("sentiment_label"), F.col("impact_score")))
    agg = rows.where(F.col("url").isNotNull()).groupBy(*UPSERT_KEYS).agg(
        best.alias("b"), F.count(F.lit(1)).alias("fetches"))
    return agg.select("url", "topic", F.col("b.o.extracted_at").alias("extracted_at"),
                      F.col("b.o.description").alias("description"),
                      F.col("b.sentiment_label").alias("sentiment_label"),
                      F.col("b.impact_score").alias("impact_score"), "fetches")


def upsert_batch(table: Table, batch_key: str, enriched_batch: DataFrame) -> bool:
    """Merge one batch into the keyed table; a batch already merged is skipped.

    The keys of applied batches are noted under the name of the version that holds
    them, before that version is written. Both therefore take effect at once, and
    re-running a batch changes nothing. Returns whether the batch was applied.
    """
    applied = set(_applied_batches(table))
    if batch_key in applied:
        return False
    _record_batches(table, applied | {batch_key})
    table.upsert(latest_per_key(enriched_batch), UPSERT_KEYS, latest=["extracted_at", "description"], sums=["fetches"])
    return True


def _applied_batches(table: Table) -> list[str]:
    text = table.fs.read_text(f"{table.path}/_batches_{table.current_version()}.txt")
    return [x for x in (text or "").split("\n") if x]


def _record_batches(table: Table, batches: set[str]) -> None:
    table.fs.write_text(f"{table.path}/_batches_{table.next_version()}.txt", "\n".join(sorted(batches)))


def upsert_latest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge Bronze into the keyed latest-article table one extraction date at a time."""
    table = new_table(spark, "upsert_latest_articles", "latest")
    enriched = enrich_articles(bronze(spark, data_dir), lexicon(spark, data_dir))
    snapshot = new_table(spark, "upsert_latest_articles", "enriched", ["extraction_date"])
    snapshot.replace(enriched.select("url", "topic", "extracted_at", "description", "sentiment_label",
                                     "impact_score", "extraction_date"))
    source = snapshot.read()
    dates = [r[0] for r in source.select("extraction_date").distinct().orderBy("extraction_date").collect()]
    for d in dates:
        upsert_batch(table, d, source.where(F.col("extraction_date") == d))
    return table.read()


# --- compaction, evolution, quarantine ---------------------------------------------
def compact_silver(spark: SparkSession, data_dir: str, appends: int = 8) -> DataFrame:
    """Write Silver in many small appends, compact it, and report rows per partition."""
    silver = new_table(spark, "compact_silver", "silver", SILVER_PARTITIONS)
    raw, lex = bronze(spark, data_dir), lexicon(spark, data_dir)
    enriched = enrich_articles(raw, lex).withColumn("_slice", F.abs(F.xxhash64("url", "extracted_at")) % appends)
    for i in range(appends):
        silver.append(enriched.where(F.col("_slice") == i).drop("_slice"))
    before = silver.file_counts()
    silver.compact()
    after = silver.file_counts()
    log.info("compaction: %d files in %d partitions -> %d files", sum(before.values()), len(before),
             sum(after.values()))
    return silver.read().groupBy(*SILVER_PARTITIONS).agg(F.count(F.lit(1)).alias("rows"))


FEED_EXTRA_COLUMNS = [T.StructField("language", T.StringType()),
                      T.StructField("symbols", T.ArrayType(T.StringType()))]


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze from raw articles, then feed items appended with their two extra columns."""
    bronze_table = new_table(spark, "bronze_schema_evolution", "bronze", BRONZE_PARTITIONS)
    bronze_table.append(read_table(spark, data_dir, "raw_articles"))
    bronze_table.add_columns(FEED_EXTRA_COLUMNS)
    bronze_table.append(read_table(spark, data_dir, "feed_items"))
    return bronze_table.read()


def quarantine_invalid_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divert failing Bronze rows to a quarantine table; enrich the rest into Silver."""
    job = "quarantine_invalid_articles"
    # The rule check is a cheap per-row expression: evaluating it in both
    # writes costs less than materialising all of Bronze in between.
    checked = Q.quarantine_reason(bronze(spark, data_dir))
    quarantine = new_table(spark, job, "quarantine")
    quarantine.replace(checked.where(F.col("reason").isNotNull())
                       .select("url", "topic", "extracted_at", "published_at", "reason"))
    silver = new_table(spark, job, "silver", SILVER_PARTITIONS)
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    write_silver(enrich_articles(valid, lexicon(spark, data_dir)), silver, compact=False)
    return quarantine.read()



# Reference SQL (DuckDB) for the jobs above whose results do not depend on run time.
REPROCESS_EXTRACTION_DATES_SQL = SILVER_CTE_SQL + """
SELECT url, topic, extracted_at, extraction_date, sentiment_label, impact_score FROM silver_rows"""

DAILY_SENTIMENT_INCREMENTAL_SQL = SILVER_CTE_SQL + """
SELECT publish_date, topic, avg(CAST(sentiment_polarity AS DOUBLE)) AS avg_sentiment,
       count(*) AS article_count,
       count(*) FILTER (WHERE sentiment_label = 'positive') AS positive_count,
       count(*) FILTER (WHERE sentiment_label = 'negative') AS negative_count,
       count(*) FILTER (WHERE sentiment_label = 'neutral') AS neutral_count,
       avg(impact_score) AS avg_impact_score, max(impact_score) AS max_impact_score
FROM silver_rows GROUP BY publish_date, topic"""

UPSERT_LATEST_ARTICLES_SQL = SILVER_CTE_SQL + """,
k AS (SELECT url, topic, extracted_at, description, sentiment_label, impact_score,
             row_number() OVER (PARTITION BY url, topic
                                ORDER BY extracted_at DESC, description DESC NULLS LAST,
                                         sentiment_label DESC, impact_score DESC) AS rn,
             count(*) OVER (PARTITION BY url, topic) AS fetches
      FROM silver_rows WHERE url IS NOT NULL)
SELECT url, topic, extracted_at, description, sentiment_label, impact_score, fetches FROM k WHERE rn = 1"""

BRONZE_SCHEMA_EVOLUTION_SQL = """
SELECT source, topic, title, description, content, url, author, published_at, extracted_at, extraction_date,
       ingestion_timestamp AT TIME ZONE 'UTC' AS ingestion_timestamp, ingestion_date,
       CAST(NULL AS VARCHAR) AS language, CAST(NULL AS VARCHAR[]) AS symbols
FROM raw_articles
UNION ALL
SELECT source, topic, title, NULL, content, url, NULL, published_at, extracted_at, extraction_date,
       ingestion_timestamp AT TIME ZONE 'UTC', ingestion_date, language, symbols
FROM feed_items"""

QUARANTINE_INVALID_ARTICLES_SQL = SILVER_CTE_SQL + r""",
q AS (
  SELECT url, topic, extracted_at, published_at,
         CASE WHEN url IS NULL OR regexp_full_match(url, '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') THEN 'missing_url'
              WHEN title = '[Removed]' OR content = '[Removed]' THEN 'removed'
              WHEN title IS NULL OR regexp_full_match(title, '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') THEN 'missing_title'
              WHEN ts IS NULL THEN 'bad_published_at'
              WHEN ts > try_cast(extracted_at AS TIMESTAMPTZ) THEN 'published_after_fetch' END AS reason
  FROM silver_rows)
SELECT * FROM q WHERE reason IS NOT NULL"""
