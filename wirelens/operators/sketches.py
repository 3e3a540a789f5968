"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

These use mergeable sketches (HLL, GK quantile summaries) so the state per
group is a few kilobytes whatever the group size: a source holding a third of
all rows costs the same as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirelens.functions.timefeatures import leading_date
from wirelens.operators.quality import lag_seconds

# HLL sketch size 2^14 registers: about 0.8% standard error, exact counting
# (coupon lists) for small groups.
HLL_LG_K = 14
# GK accuracy: rank error at most rows / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_articles_daily(bronze: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per (publish_date, topic): exact rows and an HLL estimate of distinct urls."""
    return (bronze.groupBy(leading_date("published_at").alias("publish_date"), "topic")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("url", lg_k)).alias("approx_urls")))


def impact_quantiles(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per topic: rows, approximate p50/p90/p99 of impact, exact min and max."""
    q = F.percentile_approx("impact_score", [0.5, 0.9, 0.99], accuracy)
    return (silver.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"),
                 F.min("impact_score").alias("min_impact"), F.max("impact_score").alias("max_impact"))
            .select("topic", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"), "min_impact", "max_impact"))


def extraction_lag_quantiles(bronze: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per source: timed rows and approximate p50/p95/p99 of fetch lag in seconds."""
    lagged = bronze.select("source", lag_seconds().alias("lag")).where(F.col("lag").isNotNull())
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return (lagged.groupBy("source").agg(F.count(F.lit(1)).alias("timed_rows"), q.alias("q"))
            .select("source", "timed_rows", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s"),
                    F.col("q")[2].alias("p99_s")))


def approx_top_tickers(mentions: DataFrame, k: int = 20, sample_size: int = 1_000_000,
                       candidates: int = 1_000, seed: int = 7) -> DataFrame:
    """The k heaviest tickers without counting every ticker.

    A Bernoulli sample of about ``sample_size`` mentions nominates the
    ``candidates`` most frequent tickers; only those are then counted over the
    whole table (a broadcast semi-join keeps the shuffle to ``candidates``
    keys). A ticker above N/k mentions appears in a sample of that size with
    overwhelming probability, and candidate counts are exact.
    """
    total = mentions.count()
    if total == 0:
        return mentions.sparkSession.createDataFrame([], "rank int, ticker string, mentions bigint")
    fraction = min(1.0, sample_size / total)
    sampled = mentions.sample(fraction=fraction, seed=seed) if fraction < 1.0 else mentions
    nominated = (sampled.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"))
                 .orderBy(F.desc("n"), "ticker").limit(candidates).select("ticker"))
    counted = (mentions.join(F.broadcast(nominated), "ticker", "left_semi")
               .groupBy("ticker").agg(F.count(F.lit(1)).alias("mentions")))
    top = counted.orderBy(F.desc("mentions"), "ticker").limit(k)
    from pyspark.sql import Window
    w = Window.orderBy(F.desc("mentions"), "ticker")
    return top.select(F.row_number().over(w).alias("rank"), "ticker", "mentions")
