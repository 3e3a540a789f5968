"""Data-quality checks and volume reports over raw articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirelens.functions.common import is_blank, strip_ws
from wirelens.functions.timefeatures import leading_date, parse_instant
from wirelens.schemas import BRONZE_COLUMNS

REMOVED_MARKER = "[Removed]"
LATE_AFTER_S = 86400


def quarantine_reason(bronze: DataFrame) -> DataFrame:
    """Add ``reason``: the first rule a row fails, or NULL when it passes.

    Rules in order: missing_url, removed, missing_title, bad_published_at,
    published_after_fetch.
    """
    ts = parse_instant("published_at")
    fetched = parse_instant("extracted_at")
    removed = (F.coalesce(F.col("title") == REMOVED_MARKER, F.lit(False))
               | F.coalesce(F.col("content") == REMOVED_MARKER, F.lit(False)))
    reason = (F.when(is_blank("url"), F.lit("missing_url"))
              .when(removed, F.lit("removed"))
              .when(is_blank("title"), F.lit("missing_title"))
              .when(ts.isNull(), F.lit("bad_published_at"))
              .when(F.coalesce(ts > fetched, F.lit(False)), F.lit("published_after_fetch")))
    return bronze.withColumn("reason", reason)


def quarantined(bronze: DataFrame) -> DataFrame:
    return (quarantine_reason(bronze).where(F.col("reason").isNotNull())
            .select("url", "topic", "extracted_at", "published_at", "reason"))


def valid_rows(bronze: DataFrame) -> DataFrame:
    return quarantine_reason(bronze).where(F.col("reason").isNull()).drop("reason")


def lag_seconds() -> F.Column:
    """Seconds from publication to fetch; NULL when either time is unknown."""
    return ((F.unix_micros(parse_instant("extracted_at")) - F.unix_micros(parse_instant("published_at")))
            / F.lit(1e6))


def extraction_lag_report(bronze: DataFrame, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    """Per source: timed rows, late (> a day) and early (< 0) rows, mean and max lag."""
    lagged = bronze.select("source", lag_seconds().alias("lag")).where(F.col("lag").isNotNull())
    return (lagged.groupBy("source")
            .agg(F.count(F.lit(1)).alias("timed_rows"),
                 F.count_if(F.col("lag") > late_after_s).alias("late_rows"),
                 F.count_if(F.col("lag") < 0).alias("early_rows"),
                 F.avg("lag").alias("mean_lag_s"), F.max("lag").alias("max_lag_s")))


def late_arrivals(bronze: DataFrame, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    """Rows fetched more than ``late_after_s`` seconds after publication."""
    lagged = bronze.select("url", "topic", "source", leading_date("published_at").alias("publish_date"),
                           "extraction_date", lag_seconds().alias("lag"))
    return (lagged.where(F.col("lag") > late_after_s)
            .select("url", "topic", "source", "publish_date", "extraction_date",
                    (F.col("lag") / F.lit(86400.0)).alias("lag_days")))


def source_quality_report(bronze: DataFrame) -> DataFrame:
    """Per source: volume, missing fields, bad times, removed rows and exact repeats.

    Exact repeats need distinct whole rows, so the first aggregation groups by
    every column (one shuffle; repeats combine map-side) and the per-source
    figures are sums over those groups.
    """
    groups = bronze.groupBy(*BRONZE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")

    def rows_where(cond):
        return F.sum(F.when(cond, n).otherwise(0))

    return (groups.groupBy("source")
            .agg(F.sum(n).alias("rows"),
                 F.count_distinct("url").alias("distinct_urls"),
                 rows_where(F.col("title").isNull()).alias("null_title"),
                 rows_where(F.col("content").isNull()).alias("null_content"),
                 rows_where(F.col("author").isNull()).alias("null_author"),
                 rows_where(parse_instant("published_at").isNull()).alias("bad_time"),
                 rows_where(F.coalesce(F.col("title") == REMOVED_MARKER, F.lit(False))).alias("removed"),
                 (F.sum(n) - F.count(F.lit(1))).alias("exact_repeats")))


def inactive_source_articles(bronze: DataFrame, sources: DataFrame) -> DataFrame:
    """Bronze sources absent from the registry or marked inactive, with their volume."""
    per_source = bronze.groupBy("source").agg(F.count(F.lit(1)).alias("rows"),
                                              F.max("extracted_at").alias("last_extracted_at"))
    reg = sources.select("source", "active")
    joined = per_source.join(reg, "source", "left")
    status = (F.when(F.col("active").isNull(), F.lit("unknown"))
              .when(~F.col("active"), F.lit("inactive")))
    return (joined.withColumn("status", status).where(F.col("status").isNotNull())
            .select("source", "status", "rows", "last_extracted_at"))


def refetch_history(bronze: DataFrame) -> DataFrame:
    """Per (url, topic): fetches, distinct fetch times, first and last fetch, description versions."""
    return (bronze.where(F.col("url").isNotNull()).groupBy("url", "topic")
            .agg(F.count(F.lit(1)).alias("fetches"),
                 F.count_distinct("extracted_at").alias("distinct_fetches"),
                 F.min("extracted_at").alias("first_extracted_at"),
                 F.max("extracted_at").alias("last_extracted_at"),
                 F.count_distinct("description").alias("description_versions")))


def cross_topic_articles(bronze: DataFrame) -> DataFrame:
    """Urls fetched under two or more topics, with their sorted topics and row count."""
    return (bronze.where(F.col("url").isNotNull()).groupBy("url")
            .agg(F.array_sort(F.collect_set("topic")).alias("topics"), F.count(F.lit(1)).alias("rows"))
            .where(F.size("topics") >= 2))


def source_topic_volume(bronze: DataFrame, sources: DataFrame) -> DataFrame:
    """Per (source, topic): registry provider and country, rows, urls, share of the source."""
    per = bronze.groupBy("source", "topic").agg(F.count(F.lit(1)).alias("rows"),
                                               F.count_distinct("url").alias("distinct_urls"))
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy("source"))
    per = per.withColumn("share_of_source", share)
    joined = per.join(sources.select("source", "provider", "country"), "source", "left")
    return joined.select("source", "topic", "provider", "country", "rows", "distinct_urls", "share_of_source")


def multi_source_union(bronze: DataFrame, feed: DataFrame) -> DataFrame:
    """Bronze rows and feed items in the Bronze schema, tagged with their feed."""
    a = bronze.select(*BRONZE_COLUMNS).withColumn("feed", F.lit("raw_articles"))
    b = feed.select(*[c for c in BRONZE_COLUMNS if c in feed.columns]).withColumn("feed", F.lit("feed_items"))
    return a.unionByName(b, allowMissingColumns=True).select("feed", *BRONZE_COLUMNS)


def normalised_authors(author_col: str = "author") -> F.Column:
    """Normalised author names of a value: trimmed, white space collapsed, lower-cased, split on commas."""
    from wirelens.functions.text import WHITESPACE_PATTERN
    norm = F.lower(F.regexp_replace(strip_ws(author_col), WHITESPACE_PATTERN, " "))
    names = F.transform(F.split(norm, ","), lambda x: strip_ws(x))
    return F.array_distinct(F.filter(names, lambda x: x != ""))


def author_activity(silver: DataFrame, top: int = 5) -> DataFrame:
    """Most active authors per source: distinct urls, rows, mean polarity, rank <= top."""
    rows = (silver.where(~is_blank("author"))
            .select("source", "url", "sentiment_polarity", F.explode(normalised_authors()).alias("author")))
    per = (rows.groupBy("source", "author")
           .agg(F.count_distinct("url").alias("articles"), F.count(F.lit(1)).alias("rows"),
                F.avg("sentiment_polarity").alias("avg_sentiment")))
    w = Window.partitionBy("source").orderBy(F.desc("articles"), F.asc("author"))
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("source", "author", "rank", "articles", "rows", "avg_sentiment"))
