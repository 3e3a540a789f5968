"""Streaming jobs over landed files.

Sources are Parquet file streams with declared schemas. Every job keeps its
progress in a checkpoint folder under the shared work root, so a stopped job
restarts where it left off:

* row-level outputs (Bronze ingest, Silver enrichment, alerts) use the
  Parquet file sink, whose commit log makes each micro-batch land exactly
  once even when a batch is replayed after a failure;
* the daily Gold table is a streaming aggregation whose state lives in the
  checkpoint; each micro-batch replaces the Gold table with the complete,
  updated result, so late articles update their day and a replayed batch
  writes the same table again.

``trigger(availableNow=True)`` drains whatever has landed and stops, which
suits scheduled runs; a continuous deployment uses a processing-time trigger
with the same code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wirelens.operators import dashboard as DB
from wirelens.operators.enrich import enrich_articles
from wirelens.plans.common import SILVER_CTE_SQL, lexicon
from wirelens.schemas import BRONZE, BRONZE_PARTITIONS, NEWS_RESPONSES, SILVER_PARTITIONS
from wirelens.session import job_folder
from wirelens.sources.responses import bronze_rows
from wirelens.sources.tables import table_path
from wirelens.streaming.dedup import first_fetch_table, keep_first_fetches
from wirelens.tables import Table


@dataclass
class StreamRun:
    """Where one streaming job keeps its output and its checkpoint."""
    output: str
    checkpoint: str

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> StreamRun:
        root = job_folder(spark, job)
        return cls(output=f"{root}/output", checkpoint=f"{root}/checkpoint")


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``folder`` (optionally only those matching a glob)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _drain(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def to_file_sink(df: DataFrame, run: StreamRun, partition_by: list[str] | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet folder with exactly-once commits."""
    w = df.writeStream.format("parquet").option("path", run.output).option("checkpointLocation", run.checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.outputMode("append").start()


def enrich_stream(bronze_stream: DataFrame, lexicon_df: DataFrame) -> DataFrame:
    """Silver rows of a Bronze stream (enrichment is per row, so it streams as is)."""
    return enrich_articles(bronze_stream, lexicon_df)


def daily_state_stream(silver_stream: DataFrame) -> DataFrame:
    """The daily sentiment aggregation as a stateful streaming aggregation (no lateness cutoff)."""
    label = F.col("sentiment_label")
    return (silver_stream.groupBy("publish_date", "topic")
            .agg(F.avg(F.col("sentiment_polarity").cast("double")).alias("avg_sentiment"),
                 F.count(F.lit(1)).alias("article_count"),
                 F.count_if(label == "positive").alias("positive_count"),
                 F.count_if(label == "negative").alias("negative_count"),
                 F.count_if(label == "neutral").alias("neutral_count"),
                 F.avg("impact_score").alias("avg_impact_score"),
                 F.max("impact_score").alias("max_impact_score")))


def run_daily_sentiment_stream(silver_stream: DataFrame, gold: Table, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Keep the Gold daily table equal to the aggregate of everything seen so far."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        gold.replace(batch)

    w = (daily_state_stream(silver_stream).writeStream.outputMode("complete")
         .option("checkpointLocation", checkpoint).foreachBatch(publish))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


# --- jobs over an input folder -----------------------------------------------------
def _bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, "raw_articles", BRONZE)


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """A stream of a whole input table, be it one Parquet file or a folder of part files.

    The table's name is written as a pattern because a stream accepts a plain
    path only if it is a folder.
    """
    return file_stream(spark, f"{table_path(data_dir, name)[:-1]}[t]", schema)


def _read_output(spark: SparkSession, run: StreamRun, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(run.output)


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the Bronze stream into Silver, then return Silver."""
    run = StreamRun.fresh(spark, "stream_enrich")
    silver = enrich_stream(_bronze_stream(spark, data_dir), lexicon(spark, data_dir))
    _drain(to_file_sink(silver, run, SILVER_PARTITIONS))
    return _read_output(spark, run, silver.schema).select(
        "source", "topic", "url", "extracted_at", "sentiment_polarity", "sentiment_label",
        "mentioned_commodities", "mentioned_tickers", "impact_score", "publish_date")


def stream_ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stream of landed responses into Bronze, then return Bronze."""
    run = StreamRun.fresh(spark, "stream_ingest_responses")
    responses = table_stream(spark, data_dir, "news_responses", NEWS_RESPONSES)
    rows = bronze_rows(responses)
    _drain(to_file_sink(rows, run, BRONZE_PARTITIONS))
    return _read_output(spark, run, rows.schema).select(
        "source", "topic", "title", "url", "published_at", "extracted_at", "extraction_date",
        "ingestion_timestamp")


def stream_high_impact_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append an alert for each streamed article with impact >= 2.5, once; return the alerts."""
    run = StreamRun.fresh(spark, "stream_high_impact_alerts")
    alerts = DB.high_impact_alerts(enrich_stream(_bronze_stream(spark, data_dir), lexicon(spark, data_dir)))
    _drain(to_file_sink(alerts, run))
    return _read_output(spark, run, alerts.schema)


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily sentiment from the Bronze stream; return the Gold table."""
    root = job_folder(spark, "stream_daily_sentiment")
    gold = Table(spark, f"{root}/daily_sentiment")
    silver = enrich_stream(_bronze_stream(spark, data_dir), lexicon(spark, data_dir))
    _drain(run_daily_sentiment_stream(silver, gold, f"{root}/checkpoint"))
    return gold.read().orderBy(F.col("publish_date").asc_nulls_first(), "topic")


def stream_dedup_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first fetch per (url, topic) of the Bronze stream in a table; return the table."""
    run = StreamRun.fresh(spark, "stream_dedup_articles")
    _drain(keep_first_fetches(_bronze_stream(spark, data_dir), run.output, run.checkpoint))
    return first_fetch_table(spark, run.output)


# Reference SQL (DuckDB): once caught up, each stream equals its batch query.
STREAM_ENRICH_SQL = SILVER_CTE_SQL + """
SELECT source, topic, url, extracted_at, sentiment_polarity, sentiment_label, mentioned_commodities,
       mentioned_tickers, impact_score, publish_date
FROM silver_rows"""

STREAM_HIGH_IMPACT_ALERTS_SQL = SILVER_CTE_SQL + """
SELECT url, topic, title, extracted_at, publish_timestamp, sentiment_label, impact_score
FROM silver_rows WHERE impact_score >= 2.5"""

STREAM_DAILY_SENTIMENT_SQL = SILVER_CTE_SQL + """
SELECT publish_date, topic, avg(CAST(sentiment_polarity AS DOUBLE)) AS avg_sentiment,
       count(*) AS article_count,
       count(*) FILTER (WHERE sentiment_label = 'positive') AS positive_count,
       count(*) FILTER (WHERE sentiment_label = 'negative') AS negative_count,
       count(*) FILTER (WHERE sentiment_label = 'neutral') AS neutral_count,
       avg(impact_score) AS avg_impact_score, max(impact_score) AS max_impact_score
FROM silver_rows GROUP BY publish_date, topic"""

STREAM_DEDUP_ARTICLES_SQL = """
WITH k AS (
  SELECT url, topic, source, title, description, extracted_at, published_at,
         row_number() OVER (PARTITION BY url, topic
                            ORDER BY extracted_at NULLS FIRST, source NULLS FIRST, title NULLS FIRST,
                                     description NULLS FIRST, published_at NULLS FIRST) AS rn
  FROM raw_articles WHERE url IS NOT NULL)
SELECT url, topic, source, title, description, extracted_at, published_at FROM k WHERE rn = 1
UNION ALL
SELECT url, topic, source, title, description, extracted_at, published_at FROM raw_articles WHERE url IS NULL"""
