"""Tables for research and review that combine versions of an article, feeds or weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirelens.functions.common import is_blank
from wirelens.functions.sentiment import with_sentiment
from wirelens.functions.text import WHITESPACE_PATTERN, joined_text, tickers
from wirelens.functions.timefeatures import parse_instant
from wirelens.operators.dashboard import ALERT_THRESHOLD

REMOVED = "[Removed]"
LOOKBACK_DAYS = 7
CONFIRM_SECONDS = 24 * 3600


def author_sentiment_drift(silver: DataFrame) -> DataFrame:
    """How each author's mean sentiment moved from one week to the next, largest move first.

    An author value may list several names, separated by commas. Case and extra
    white space in names don't matter. A week without articles breaks the chain.
    """
    names = F.transform(F.split(F.lower("author"), ","),
                        lambda n: F.trim(F.regexp_replace(n, WHITESPACE_PATTERN, " ")))
    weekly = (silver.where(F.col("publish_date").isNotNull() & F.col("author").isNotNull())
              .select(F.explode(F.array_distinct(F.array_remove(names, ""))).alias("author"),
                      F.trunc("publish_date", "week").alias("week_start"), "sentiment_polarity")
              .groupBy("author", "week_start")
              .agg(F.count(F.lit(1)).alias("articles"), F.avg("sentiment_polarity").alias("mean_sentiment")))
    by_week = Window.partitionBy("author").orderBy("week_start")
    return (weekly.withColumn("before", F.lag(F.struct("week_start", "articles", "mean_sentiment")).over(by_week))
            .where(F.col("before.week_start") == F.date_sub("week_start", 7))
            .select("author", "week_start", "articles", F.col("before.articles").alias("previous_articles"),
                    "mean_sentiment", F.col("before.mean_sentiment").alias("previous_sentiment"),
                    (F.col("mean_sentiment") - F.col("before.mean_sentiment")).alias("shift"))
            .orderBy(F.abs("shift").desc()))


def backtest_features(silver: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Sentiment per topic and day, from only what had been fetched by the end of that day.

    Each version of an article counts from the day it was fetched until a later
    version replaces it, and only on the ``days`` days from its publication on.
    So a version yields at most ``days`` rows, however long the history is.
    """
    day = F.col("extraction_date").try_cast("date")
    known = silver.where(F.col("url").isNotNull()).withColumn("day", day).where("day IS NOT NULL")
    order = ["extracted_at", "description", "title", "content", "published_at"]
    latest = known.groupBy("topic", "url", "day").agg(
        F.max(F.struct(*order, "publish_date", "sentiment_polarity", "impact_score")).alias("v"))
    following = Window.partitionBy("topic", "url").orderBy("day")
    versions = latest.select("topic", "day", F.lead("day").over(following).alias("replaced"),
                             "v.publish_date", "v.sentiment_polarity", "v.impact_score")
    first = F.greatest("day", "publish_date")
    last = F.least(F.date_sub("replaced", 1), F.date_add("publish_date", days - 1))
    counted = versions.where(F.col("publish_date").isNotNull() & (first <= last)).select(
        "topic", F.explode(F.sequence(first, last)).alias("as_of_date"), "publish_date", "sentiment_polarity",
        "impact_score")
    today = F.col("publish_date") == F.col("as_of_date")
    features = counted.groupBy("topic", "as_of_date").agg(
        F.count_if(today).alias("articles_1d"), F.avg(F.when(today, F.col("sentiment_polarity"))).alias("sentiment_1d"),
        F.count(F.lit(1)).alias("articles_7d"), F.avg("sentiment_polarity").alias("sentiment_7d"),
        F.avg("impact_score").alias("impact_7d"))
    calendar = known.groupBy("topic").agg(F.min("day").alias("a"), F.max("day").alias("b")).select(
        "topic", F.explode(F.sequence("a", "b")).alias("as_of_date"))
    return calendar.join(features, ["topic", "as_of_date"], "left").na.fill(0, ["articles_1d", "articles_7d"])


def corroborated_alerts(silver: DataFrame, feed: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """For each high-impact article, which other sources of the feed named one of its tickers within a day.

    Alerts and feed items meet by ticker and calendar day, so only items of
    the days around an alert are compared with it.
    """
    alerts = silver.where((F.col("impact_score") >= threshold) & F.col("url").isNotNull()).groupBy("url").agg(
        F.min("publish_timestamp").alias("alert_time"), F.collect_set("source").alias("sources"),
        F.array_distinct(F.flatten(F.collect_set("mentioned_tickers"))).alias("tickers"))
    seconds_a_day = 24 * 3600
    at = F.unix_micros("alert_time") / 1e6
    near = F.sequence(F.floor((at - CONFIRM_SECONDS) / seconds_a_day), F.floor((at + CONFIRM_SECONDS) / seconds_a_day))
    asked = (alerts.where("alert_time IS NOT NULL").withColumn("ticker", F.explode("tickers"))
             .select("url", "alert_time", "sources", "ticker", F.explode(near).alias("day")))
    items = (feed.select(F.col("source").alias("by"), F.col("url").alias("item_url"),
                         parse_instant("published_at").alias("seen_at"), F.explode("symbols").alias("symbol"))
             .where("seen_at IS NOT NULL AND symbol IS NOT NULL")
             .select("by", "item_url", "seen_at", F.upper("symbol").alias("ticker"),
                     F.floor(F.unix_micros("seen_at") / 1e6 / seconds_a_day).alias("day")).distinct())
    apart = F.abs(F.unix_micros("seen_at") - F.unix_micros("alert_time"))
    confirmed = (asked.join(items, ["ticker", "day"])
                 .where((apart <= CONFIRM_SECONDS * 1_000_000) & ~F.array_contains("sources", F.col("by"))
                        & (F.col("item_url").isNull() | (F.col("item_url") != F.col("url"))))
                 .groupBy("url").agg(F.collect_set("by").alias("by"), F.min("seen_at").alias("first_confirmed_at"),
                                     F.sort_array(F.collect_set("ticker")).alias("confirmed_tickers")))
    return alerts.select("url", "alert_time").join(confirmed, "url", "left").select(
        "url", "alert_time", F.coalesce(F.size("by"), F.lit(0)).cast("long").alias("confirming_sources"),
        "first_confirmed_at",
        F.coalesce("confirmed_tickers", F.array().cast("array<string>")).alias("confirmed_tickers"))


def article_master(bronze: DataFrame, feed: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One record per url from both feeds, with the newest title and the fullest text, scored on that text."""
    both = bronze.withColumn("symbols", F.lit(None).cast("array<string>")).unionByName(feed, allowMissingColumns=True)

    def counted(name: str):
        return F.when(~is_blank(name) & (F.col(name) != REMOVED), F.col(name))

    rows = both.where("url IS NOT NULL").select(
        "url", "topic", "source", "extracted_at", parse_instant("published_at").alias("published"),
        *[counted(c).alias(c) for c in ("title", "description", "content")],
        F.transform(F.array_compact("symbols"), F.upper).alias("symbols"))

    def best(name: str, rank):
        return F.max(F.when(F.col(name).isNotNull(), F.struct(rank.alias("rank"), name)))[name].alias(name)

    merged = rows.groupBy("url").agg(
        best("title", F.col("extracted_at")), best("description", F.col("extracted_at")),
        best("content", F.length("content")), F.sort_array(F.collect_set("topic")).alias("topics"),
        F.sort_array(F.collect_set("source")).alias("sources"), F.min("published").alias("first_published"),
        F.flatten(F.collect_set("symbols")).alias("symbols"))
    named = F.array_sort(F.array_union(tickers(joined_text("title", "content")), F.col("symbols")))
    return with_sentiment(merged.withColumn("tickers", named), lexicon).select(
        "url", "title", "description", "content", "topics", "sources", "first_published", "tickers",
        "sentiment_polarity", "sentiment_label")
