"""Dashboard tiles and feeds over Silver and the daily Gold table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirelens.functions.timefeatures import leading_date

TRACKED_TOPICS = ("bitcoin", "gold", "silver")
ALERT_THRESHOLD = 2.5
SIGNAL_THRESHOLD = 0.1


def articles_today(bronze: DataFrame, day: dt.date | str) -> DataFrame:
    """Articles published on ``day`` per topic, plus a NULL-topic total row, also on a day without articles."""
    on_day = bronze.where(leading_date("published_at") == F.lit(str(day)).cast("date"))
    counts = F.count(F.lit(1)).alias("articles"), F.count_distinct("url").alias("distinct_urls")
    total = on_day.agg(*counts).select(F.lit(None).cast("string").alias("topic"), "articles", "distinct_urls")
    return on_day.groupBy("topic").agg(*counts).unionByName(total)


def average_sentiment(silver: DataFrame) -> DataFrame:
    """Row count and mean polarity over all enriched rows."""
    return silver.agg(F.count(F.lit(1)).alias("articles"),
                      F.avg("sentiment_polarity").alias("avg_sentiment"))


def high_impact_alerts(silver: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Every enriched row whose impact score reaches ``threshold``."""
    return (silver.where(F.col("impact_score") >= threshold)
            .select("url", "topic", "title", "extracted_at", "publish_timestamp",
                    "sentiment_label", "impact_score"))


def sentiment_over_time(daily: DataFrame, topics: Sequence[str] = TRACKED_TOPICS) -> DataFrame:
    """Mean daily sentiment, one column per tracked topic."""
    rows = daily.where(F.col("publish_date").isNotNull() & F.col("topic").isin(list(topics)))
    return (rows.groupBy("publish_date").pivot("topic", list(topics))
            .agg(F.first("avg_sentiment")).orderBy("publish_date"))


def commodity_distribution(silver: DataFrame) -> DataFrame:
    """Mentions per commodity, share of all mentions, mean polarity of mentioning rows."""
    per = (silver.select(F.explode_outer("mentioned_commodities").alias("commodity"), "sentiment_polarity")
           .where(F.col("commodity").isNotNull())
           .groupBy("commodity")
           .agg(F.count(F.lit(1)).alias("mentions"), F.avg("sentiment_polarity").alias("avg_sentiment")))
    # One row per commodity keyword: the total is a window over a handful of rows.
    total = F.sum("mentions").over(Window.partitionBy())
    return per.select("commodity", "mentions", (F.col("mentions") / total).alias("share"), "avg_sentiment")


def recent_headlines(silver: DataFrame, n: int = 20) -> DataFrame:
    """The n newest articles with their label, ranked 1..n."""
    order = [F.col("publish_timestamp").desc(), F.col("url").asc_nulls_first(),
             F.col("topic").asc_nulls_first(), F.col("extracted_at").asc_nulls_first()]
    top = (silver.where(F.col("publish_timestamp").isNotNull())
           .select("clean_title", "url", "topic", "source", "publish_timestamp", "sentiment_label",
                   "sentiment_polarity", "extracted_at")
           .orderBy(*order).limit(n))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "clean_title", "url", "topic", "source", "publish_timestamp",
                         "sentiment_label", "sentiment_polarity")


def trading_signal(daily: DataFrame, threshold: float = SIGNAL_THRESHOLD) -> DataFrame:
    """bullish above +threshold, bearish below -threshold, else neutral, per day and topic."""
    s = F.col("avg_sentiment")
    signal = (F.when(s > threshold, F.lit("bullish")).when(s < -threshold, F.lit("bearish"))
              .otherwise(F.lit("neutral")))
    return (daily.where(F.col("publish_date").isNotNull())
            .select("publish_date", "topic", "avg_sentiment", "article_count", signal.alias("signal")))
