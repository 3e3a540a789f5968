"""Single enrichment steps as jobs over the whole Bronze table.

Each returns the fetch identity (url, topic, extracted_at) with the columns
one step adds, so a step can be inspected or checked on its own. They are
thin projections of ``enrich_articles``; Catalyst prunes the other steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelens.functions.sentiment import sentiment_text
from wirelens.functions.text import joined_text
from wirelens.plans.common import SILVER_CTE_SQL, bronze, silver
from wirelens.sources.responses import with_payload
from wirelens.sources.tables import read_table
from wirelens.functions.timefeatures import utc_iso_text

ID = ["url", "topic", "extracted_at"]


def _steps(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return silver(spark, data_dir).select(*ID, *cols)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole Bronze table as stored."""
    return read_table(spark, data_dir, "raw_articles")


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows entering enrichment and rows leaving it (they must be equal)."""
    rows_in = bronze(spark, data_dir).agg(F.count(F.lit(1)).alias("n")).withColumn("k", F.lit("in"))
    rows_out = silver(spark, data_dir).agg(F.count(F.lit(1)).alias("n")).withColumn("k", F.lit("out"))
    both = rows_in.unionByName(rows_out)
    return both.agg(F.max(F.when(F.col("k") == "in", F.col("n"))).alias("rows_read"),
                    F.max(F.when(F.col("k") == "out", F.col("n"))).alias("rows_enriched"))


def extraction_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per good response: its fetch time as ISO-8601 UTC text and the date prefix of it."""
    good = with_payload(read_table(spark, data_dir, "news_responses")).where("ok")
    stamp = utc_iso_text("requested_at")
    return good.select("response_id", stamp.alias("extracted_at"), F.substring(stamp, 1, 10).alias("extraction_date"))


def transformation_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return _steps(spark, data_dir, "transformation_timestamp", "transformation_date")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _steps(spark, data_dir, "clean_title", "clean_content")


def article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two texts the scorers read: all three fields lower-cased, and title with content."""
    return bronze(spark, data_dir).select(*ID, sentiment_text().alias("sentiment_text"),
                                          joined_text("title", "content").alias("mention_text"))


def extract_commodities(spark: SparkSession, data_dir: str) -> DataFrame:
    return _steps(spark, data_dir, "mentioned_commodities")


def extract_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _steps(spark, data_dir, "mentioned_tickers")


def mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _steps(spark, data_dir, "commodity_count", "ticker_count")


def impact_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _steps(spark, data_dir, "sentiment_polarity", "commodity_count", "ticker_count", "impact_score")


def market_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return _steps(spark, data_dir, "published_at", "publish_hour", "is_market_hours")


# Reference SQL (DuckDB).
TABLE_SCAN_SQL = """
SELECT source, topic, title, description, content, url, author, published_at, extracted_at, extraction_date,
       ingestion_timestamp AT TIME ZONE 'UTC' AS ingestion_timestamp, ingestion_date
FROM raw_articles"""

ROW_COUNTS_SQL = "SELECT count(*) AS rows_read, count(*) AS rows_enriched FROM raw_articles"

EXTRACTION_STAMPS_SQL = """
SELECT response_id, strftime(requested_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS extracted_at,
       strftime(requested_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS extraction_date
FROM news_responses
WHERE CASE WHEN status_code = 200 AND json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END"""

CLEAN_TEXT_SQL = SILVER_CTE_SQL + " SELECT url, topic, extracted_at, clean_title, clean_content FROM silver_rows"

ARTICLE_TEXT_SQL = """
SELECT url, topic, extracted_at,
       lower(concat_ws(' ', coalesce(title, ''), coalesce(description, ''), coalesce(content, ''))) AS sentiment_text,
       concat_ws(' ', coalesce(title, ''), coalesce(content, '')) AS mention_text
FROM raw_articles"""

EXTRACT_COMMODITIES_SQL = SILVER_CTE_SQL + " SELECT url, topic, extracted_at, mentioned_commodities FROM silver_rows"

EXTRACT_TICKERS_SQL = SILVER_CTE_SQL + " SELECT url, topic, extracted_at, mentioned_tickers FROM silver_rows"

MENTION_COUNTS_SQL = SILVER_CTE_SQL + " SELECT url, topic, extracted_at, commodity_count, ticker_count FROM silver_rows"

IMPACT_SCORE_SQL = SILVER_CTE_SQL + """
SELECT url, topic, extracted_at, sentiment_polarity, commodity_count, ticker_count, impact_score FROM silver_rows"""

MARKET_HOURS_SQL = SILVER_CTE_SQL + """
SELECT url, topic, extracted_at, published_at, publish_hour, is_market_hours FROM silver_rows"""
