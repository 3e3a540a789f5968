"""Time-series views: rolling means, z-scores, signal changes, volume profiles.

Rolling windows run on per-day aggregates (one row per key and day), never on
raw articles, so each window partition holds at most one row per day.
Calendar ranges use day numbers with ``rangeBetween``, so missing days simply
contribute nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirelens.functions.common import day_number
from wirelens.functions.text import clean_text
from wirelens.functions.timefeatures import parse_instant, utc_date, utc_day_of_week, utc_hour

ZSCORE_LOOKBACK_DAYS = 30
ZSCORE_MIN_DAYS = 5
ZSCORE_THRESHOLD = 2.0


def _rolling(daily_sums: DataFrame, key: str, days: int, count_name: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy(day_number("publish_date")).rangeBetween(-(days - 1), 0)
    n = F.sum("n").over(w)
    return daily_sums.select(key, "publish_date", n.alias(count_name),
                             (F.sum("sp").over(w) / n).alias("rolling_sentiment"))


def rolling_sentiment_7d(silver: DataFrame, days: int = 7) -> DataFrame:
    """Per (topic, day): articles over the last ``days`` days and their mean polarity."""
    daily = (silver.where(F.col("publish_date").isNotNull())
             .groupBy("topic", "publish_date")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("sentiment_polarity").cast("double")).alias("sp")))
    return _rolling(daily, "topic", days, "articles_7d")


def commodity_sentiment_trend(mentions: DataFrame, days: int = 7) -> DataFrame:
    """Per (commodity, day): mentions over the last ``days`` days and their mean polarity."""
    daily = (mentions.where(F.col("publish_date").isNotNull())
             .groupBy("commodity", "publish_date")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("sentiment_polarity").cast("double")).alias("sp")))
    return _rolling(daily, "commodity", days, "mentions_7d")


def sentiment_zscore_alerts(daily: DataFrame, lookback_days: int = ZSCORE_LOOKBACK_DAYS,
                            min_days: int = ZSCORE_MIN_DAYS,
                            threshold: float = ZSCORE_THRESHOLD) -> DataFrame:
    """Topic-days whose mean sentiment is >= threshold sample deviations from the prior days."""
    w = (Window.partitionBy("topic").orderBy(day_number("publish_date"))
         .rangeBetween(-lookback_days, -1))
    base = daily.where(F.col("publish_date").isNotNull()).select(
        "topic", "publish_date", "avg_sentiment",
        F.count("avg_sentiment").over(w).alias("n"),
        F.avg("avg_sentiment").over(w).alias("baseline_mean"),
        F.stddev_samp("avg_sentiment").over(w).alias("baseline_std"))
    z = (F.col("avg_sentiment") - F.col("baseline_mean")) / F.col("baseline_std")
    return (base.where((F.col("n") >= min_days) & (F.col("baseline_std") > 0))
            .withColumn("zscore", z)
            .where(F.abs("zscore") >= threshold)
            .select("topic", "publish_date", "avg_sentiment", "baseline_mean", "baseline_std", "zscore"))


def signal_changes(signals: DataFrame) -> DataFrame:
    """Rows whose signal differs from the topic's previous day with articles."""
    w = Window.partitionBy("topic").orderBy("publish_date")
    prev = signals.select("topic", "publish_date", "signal",
                          F.lag("publish_date").over(w).alias("previous_date"),
                          F.lag("signal").over(w).alias("previous_signal"))
    return (prev.where(F.col("previous_date").isNotNull() & (F.col("signal") != F.col("previous_signal")))
            .select("topic", "publish_date", "previous_date", "previous_signal", "signal"))


def cumulative_sentiment_index(daily: DataFrame) -> DataFrame:
    """Running sum of each topic's daily mean sentiment."""
    w = Window.partitionBy("topic").orderBy("publish_date").rowsBetween(Window.unboundedPreceding, 0)
    return (daily.where(F.col("publish_date").isNotNull())
            .select("topic", "publish_date", "avg_sentiment",
                    F.sum("avg_sentiment").over(w).alias("sentiment_index")))


def sentiment_volatility_weekly(silver: DataFrame) -> DataFrame:
    """Per (topic, ISO week starting Monday): count, mean, sample std, min, max polarity."""
    p = F.col("sentiment_polarity").cast("double")
    return (silver.where(F.col("publish_date").isNotNull())
            .withColumn("week_start", F.trunc("publish_date", "week"))
            .groupBy("topic", "week_start")
            .agg(F.count(F.lit(1)).alias("articles"), F.avg(p).alias("mean_polarity"),
                 F.stddev_samp(p).alias("std_polarity"), F.min(p).alias("min_polarity"),
                 F.max(p).alias("max_polarity")))


def topic_hourly_volume(bronze: DataFrame) -> DataFrame:
    """Per (topic, UTC day, UTC hour) of timed articles: rows and distinct urls."""
    ts = parse_instant("published_at")
    timed = bronze.select("topic", "url", ts.alias("ts")).where(F.col("ts").isNotNull())
    return (timed.groupBy("topic", utc_date("ts").alias("publish_day"), utc_hour("ts").alias("publish_hour"))
            .agg(F.count(F.lit(1)).alias("articles"), F.count_distinct("url").alias("distinct_urls")))


def weekday_hour_profile(bronze: DataFrame) -> DataFrame:
    """Counts by (topic, weekday, hour) and each topic's share of market-hours rows.

    One aggregation covers timed and untimed rows (untimed ones form a NULL
    bucket); the topic share is a window over that small result.
    """
    ts = parse_instant("published_at")
    hour = utc_hour(ts)
    buckets = (bronze.groupBy("topic", utc_day_of_week(ts).alias("publish_day_of_week"),
                              hour.alias("publish_hour"))
               .agg(F.count(F.lit(1)).alias("articles"),
                    F.count_if(F.coalesce(hour.between(9, 16), F.lit(False))).alias("mh")))
    w = Window.partitionBy("topic")
    share = F.sum("mh").over(w) / F.sum("articles").over(w)
    return (buckets.withColumn("topic_market_share", share)
            .where(F.col("publish_hour").isNotNull())
            .select("topic", "publish_day_of_week", "publish_hour", "articles", "topic_market_share"))


def trending_terms(bronze: DataFrame, top: int = 20, min_df: int = 3, lookback_days: int = 7,
                   min_letters: int = 4) -> DataFrame:
    """Per day, the terms whose article frequency rises most against the prior week.

    An article is a distinct (url, publish_date); its terms are the lower-cased
    letter runs of at least ``min_letters`` letters in its cleaned title and
    content. score = df(day) / (1 + df over the ``lookback_days`` days before).

    Whole texts are grouped by article, so terms can be counted without keeping
    every (article, term) pair. Only articles whose fetches differ in text need those pairs.
    """
    from wirelens.functions.timefeatures import leading_date

    text = F.lower(F.concat_ws(" ", clean_text("title"), clean_text("content")))
    terms = F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(r"\p{L}{%d,}" % min_letters), 0))).alias("term")
    article = Window.partitionBy("url", "publish_date")
    art = (bronze.select("url", leading_date("published_at").alias("publish_date"), text.alias("text"))
           .where(F.col("url").isNotNull() & F.col("publish_date").isNotNull()).withColumn("key", F.xxhash64("text"))
           .withColumn("fetch", F.row_number().over(article.orderBy("key")))
           .withColumns({"least": F.min("key").over(article), "most": F.max("key").over(article)}))
    alike = art.where("least = most and fetch = 1").select("publish_date", terms)
    edited = art.where("least <> most").select("url", "publish_date", terms).distinct().select("publish_date", "term")
    df = alike.unionByName(edited).groupBy("term", "publish_date").agg(F.count(F.lit(1)).alias("df"))
    w = Window.partitionBy("term").orderBy(day_number("publish_date")).rangeBetween(-lookback_days, -1)
    scored = df.withColumn("score", F.col("df") / (1 + F.coalesce(F.sum("df").over(w), F.lit(0))))
    rank_w = Window.partitionBy("publish_date").orderBy(F.desc("score"), F.desc("df"), F.asc("term"))
    return (scored.where(F.col("df") >= min_df)
            .withColumn("rank", F.row_number().over(rank_w))
            .where(F.col("rank") <= top)
            .select("publish_date", "rank", "term", "df", "score"))


def source_sentiment_bias(silver: DataFrame) -> DataFrame:
    """Per source: how its mean polarity differs from the topic-days it covers.

    expected_sentiment is the mean, over the source's rows, of the mean
    polarity of all rows sharing the row's (topic, publish_date) (a NULL date
    forms its own group); bias = avg_sentiment - expected_sentiment. A source
    leaning bullish or bearish beyond its topic mix shows a clearly non-zero
    bias. Everything is computed on per-(source, topic, day) aggregates, so a
    hot topic-day never lands on one task.
    """
    p = F.col("sentiment_polarity").cast("double")
    cells = silver.groupBy("source", "topic", "publish_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(p).alias("sp"))
    td = cells.groupBy("topic", "publish_date").agg((F.sum("sp") / F.sum("n")).alias("td_mean"))
    on = (cells["topic"] == td["topic"]) & cells["publish_date"].eqNullSafe(td["publish_date"])
    joined = cells.join(td, on).select(cells["source"], "n", "sp", "td_mean")
    return (joined.groupBy("source")
            .agg(F.sum("n").alias("articles"), (F.sum("sp") / F.sum("n")).alias("avg_sentiment"),
                 (F.sum(F.col("n") * F.col("td_mean")) / F.sum("n")).alias("expected_sentiment"))
            .withColumn("bias", F.col("avg_sentiment") - F.col("expected_sentiment")))
