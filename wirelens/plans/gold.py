"""Silver and Gold jobs: enrichment with its writes, and the Gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wirelens.operators import enrich as E
from wirelens.operators import gold as G
from wirelens.plans.common import SILVER_CTE_SQL, bronze, lexicon, log, new_table, silver
from wirelens.schemas import SILVER_PARTITIONS
from wirelens.tables import Table


def write_silver(enriched: DataFrame, table: Table, compact: bool = True) -> dict[str, int]:
    """Append enriched rows to Silver, then compact it; returns row counts."""
    written = Observation("silver_rows_written")
    table.append(enriched.observe(written, F.count(F.lit(1)).alias("rows")))
    report = {"rows_written": int(written.get["rows"])}
    if compact:
        table.compact()
    log.info("silver append: %s", report)
    return report


def enrich_to_silver(spark: SparkSession, bronze_df: DataFrame, lexicon_df: DataFrame,
                     table: Table, compact: bool = True) -> dict[str, int]:
    """Read the whole Bronze table, enrich it and append it to Silver.

    Returns the rows read from Bronze and the rows written to Silver, both
    observed during the single write job (no extra counting pass).
    """
    read = Observation("bronze_rows_read")
    observed = bronze_df.observe(read, F.count(F.lit(1)).alias("rows"))
    report = write_silver(E.enrich_articles(observed, lexicon_df), table, compact)
    report["rows_read"] = int(read.get["rows"])
    return report


def enrich_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all of Bronze into a new Silver table and return Silver's rows."""
    table = new_table(spark, "enrich_articles", "silver", SILVER_PARTITIONS)
    enrich_to_silver(spark, bronze(spark, data_dir), lexicon(spark, data_dir), table)
    return table.read()


def article_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.article_sentiment(bronze(spark, data_dir), lexicon(spark, data_dir))


def publish_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.publish_time_features(bronze(spark, data_dir))


def _replace_gold(spark: SparkSession, job: str, name: str, df: DataFrame) -> Table:
    table = new_table(spark, job, name)
    table.replace(df)
    return table


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sentiment per topic, stored as a Gold table and read back sorted."""
    table = _replace_gold(spark, "daily_sentiment", "daily_sentiment",
                          G.daily_sentiment(silver(spark, data_dir), ordered=False))
    return table.read().orderBy(F.col("publish_date").asc_nulls_first(), "topic")


def commodity_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _replace_gold(spark, "commodity_analysis", "commodity_analysis",
                          G.commodity_analysis(silver(spark, data_dir), ordered=False))
    return table.read().orderBy(F.desc("mention_count"), "commodity",
                                F.col("publish_date").asc_nulls_first())


def high_impact_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _replace_gold(spark, "high_impact_articles", "high_impact_articles",
                          G.high_impact_articles(silver(spark, data_dir)))
    return table.read().orderBy(F.desc("impact_score"), F.col("url").asc_nulls_first(),
                                F.col("topic").asc_nulls_first())


def top_by_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.top_by_impact(silver(spark, data_dir))


def dedup_title_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.dedup_title_date(silver(spark, data_dir))


def commodity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.commodity_mentions(silver(spark, data_dir))


def refresh_gold_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three Gold tables from one Silver snapshot.

    Silver is enriched once and checkpointed to the shared work folder, so the
    three summaries read the same rows and enrichment is not repeated. Each
    table is replaced by a new committed version; readers keep seeing the old
    version until the new one is complete.
    """
    job = "refresh_gold_tables"
    snapshot = new_table(spark, job, "silver_snapshot", SILVER_PARTITIONS)
    snapshot.replace(silver(spark, data_dir))
    s = snapshot.read()
    counts = []
    for name, build in (("daily_sentiment", lambda df: G.daily_sentiment(df, ordered=False)),
                        ("commodity_analysis", lambda df: G.commodity_analysis(df, ordered=False)),
                        ("high_impact_articles", G.high_impact_articles)):
        table = new_table(spark, job, name)
        table.replace(build(s))
        counts.append((name, table.read().count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# Reference SQL (DuckDB, over the input tables registered as views) for the
# queries above whose result is fully determined by their inputs.
ARTICLE_SENTIMENT_SQL = SILVER_CTE_SQL + """
SELECT url, topic, extracted_at, sentiment_polarity, sentiment_subjectivity, sentiment_label
FROM silver_rows"""

PUBLISH_TIME_FEATURES_SQL = SILVER_CTE_SQL + """
SELECT published_at, publish_timestamp, publish_date, publish_hour, publish_day_of_week, is_market_hours
FROM silver_rows"""

DAILY_SENTIMENT_SQL = SILVER_CTE_SQL + """
SELECT publish_date, topic, avg(CAST(sentiment_polarity AS DOUBLE)) AS avg_sentiment,
       count(*) AS article_count,
       count(*) FILTER (WHERE sentiment_label = 'positive') AS positive_count,
       count(*) FILTER (WHERE sentiment_label = 'negative') AS negative_count,
       count(*) FILTER (WHERE sentiment_label = 'neutral') AS neutral_count,
       avg(impact_score) AS avg_impact_score, max(impact_score) AS max_impact_score
FROM silver_rows GROUP BY publish_date, topic
ORDER BY publish_date ASC NULLS FIRST, topic"""

COMMODITY_MENTIONS_SQL = SILVER_CTE_SQL + """
SELECT publish_date, topic, unnest(mentioned_commodities) AS commodity, sentiment_polarity, impact_score
FROM silver_rows"""

COMMODITY_ANALYSIS_SQL = SILVER_CTE_SQL + """,
m AS (SELECT publish_date, unnest(mentioned_commodities) AS commodity, sentiment_polarity, impact_score
      FROM silver_rows)
SELECT commodity, publish_date, count(*) AS mention_count,
       avg(CAST(sentiment_polarity AS DOUBLE)) AS avg_sentiment, avg(impact_score) AS avg_impact
FROM m GROUP BY commodity, publish_date"""

TOP_BY_IMPACT_SQL = SILVER_CTE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY impact_score DESC, url ASC NULLS FIRST, topic ASC NULLS FIRST,
                               extracted_at ASC NULLS FIRST) AS INTEGER) AS rank,
       url, topic, extracted_at, title, impact_score
FROM silver_rows
ORDER BY impact_score DESC, url ASC NULLS FIRST, topic ASC NULLS FIRST, extracted_at ASC NULLS FIRST
LIMIT 100"""

DEDUP_TITLE_DATE_SQL = SILVER_CTE_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY title, publish_date
                               ORDER BY impact_score DESC, url ASC NULLS FIRST, topic ASC NULLS FIRST,
                                        extracted_at ASC NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY title, publish_date) AS copies
  FROM silver_rows)
SELECT title, publish_date, url, topic, extracted_at, impact_score, copies FROM ranked WHERE rn = 1"""

HIGH_IMPACT_ARTICLES_SQL = SILVER_CTE_SQL + """,
top AS (
  SELECT title, url, topic, sentiment_label, sentiment_polarity, impact_score, mentioned_commodities,
         mentioned_tickers, publish_date, publish_timestamp
  FROM silver_rows
  ORDER BY impact_score DESC, url ASC NULLS FIRST, topic ASC NULLS FIRST, title ASC NULLS FIRST,
           publish_timestamp ASC NULLS FIRST
  LIMIT 100),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY title, publish_date
                               ORDER BY impact_score DESC, url ASC NULLS FIRST, topic ASC NULLS FIRST,
                                        title ASC NULLS FIRST, publish_timestamp ASC NULLS FIRST) AS rn
  FROM top)
SELECT title, url, topic, sentiment_label, sentiment_polarity, impact_score, mentioned_commodities,
       mentioned_tickers, publish_date, publish_timestamp
FROM ranked WHERE rn = 1"""
