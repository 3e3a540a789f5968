"""Gold summaries over Silver: daily sentiment, commodity analysis, top stories.

Aggregations are hash aggregations with map-side partial aggregation, so a hot
topic or commodity adds one partial row per task to the shuffle rather than all
of its rows. Top-n queries sort then limit, which Spark runs as a per-task
top-n merged on one task (``TakeOrderedAndProject``) with no global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HIGH_IMPACT_COLUMNS = ["title", "url", "topic", "sentiment_label", "sentiment_polarity",
                       "impact_score", "mentioned_commodities", "mentioned_tickers",
                       "publish_date", "publish_timestamp"]


def daily_sentiment(silver: DataFrame, ordered: bool = True) -> DataFrame:
    """Per (publish_date, topic): mean polarity, label counts, mean and max impact.

    Sorted by date (NULL first) and topic; pass ``ordered=False`` when the
    result is only written, since stored files keep no order.
    """
    label = F.col("sentiment_label")
    out = (silver.groupBy("publish_date", "topic")
            .agg(F.avg("sentiment_polarity").alias("avg_sentiment"),
                 F.count(F.lit(1)).alias("article_count"),
                 F.count_if(label == "positive").alias("positive_count"),
                 F.count_if(label == "negative").alias("negative_count"),
                 F.count_if(label == "neutral").alias("neutral_count"),
                 F.avg("impact_score").alias("avg_impact_score"),
                 F.max("impact_score").alias("max_impact_score")))
    return out.orderBy(F.col("publish_date").asc_nulls_first(), F.col("topic").asc_nulls_first()) if ordered else out


def daily_sentiment_sums(silver: DataFrame) -> DataFrame:
    """Sums and counts of a part of Silver, from which ``merge_daily_sentiment`` gives the means."""
    label = F.col("sentiment_label")
    return silver.groupBy("publish_date", "topic").agg(
        F.count(F.lit(1)).alias("article_count"), F.sum("sentiment_polarity").alias("sentiment"),
        *[F.count_if(label == name).alias(f"{name}_count") for name in ("positive", "negative", "neutral")],
        F.sum("impact_score").alias("impact"), F.max("impact_score").alias("max_impact_score"))


def merge_daily_sentiment(sums: DataFrame) -> DataFrame:
    """``daily_sentiment`` of all parts together."""
    n = F.sum("article_count")
    return sums.groupBy("publish_date", "topic").agg(
        (F.sum("sentiment") / n).alias("avg_sentiment"), n.alias("article_count"),
        *[F.sum(f"{name}_count").alias(f"{name}_count") for name in ("positive", "negative", "neutral")],
        (F.sum("impact") / n).alias("avg_impact_score"), F.max("max_impact_score").alias("max_impact_score"))


def commodity_sums(silver: DataFrame) -> DataFrame:
    """Sums and counts of a part of Silver, from which ``merge_commodities`` gives the means."""
    return commodity_mentions(silver).groupBy("commodity", "publish_date").agg(
        F.count(F.lit(1)).alias("mention_count"), F.sum("sentiment_polarity").alias("sentiment"), F.sum("impact_score").alias("impact"))


def merge_commodities(sums: DataFrame) -> DataFrame:
    """``commodity_analysis`` of all parts together."""
    n = F.sum("mention_count")
    return sums.groupBy("commodity", "publish_date").agg(
        n.alias("mention_count"), (F.sum("sentiment") / n).alias("avg_sentiment"), (F.sum("impact") / n).alias("avg_impact"))


def commodity_mentions(silver: DataFrame) -> DataFrame:
    """One row per article and commodity it mentions; articles with none drop out.

    The filter follows the explode: a plain ``explode`` lets the optimizer test
    for empty lists below the enrichment, which matches every text twice.
    """
    return silver.select("publish_date", "topic",
                         F.explode_outer("mentioned_commodities").alias("commodity"),
                         "sentiment_polarity", "impact_score").where(F.col("commodity").isNotNull())


def commodity_analysis(silver: DataFrame, ordered: bool = True) -> DataFrame:
    """Per (commodity, publish_date): mentioning rows, mean polarity, mean impact (most mentioned first)."""
    out = (commodity_mentions(silver)
            .groupBy("commodity", "publish_date")
            .agg(F.count(F.lit(1)).alias("mention_count"),
                 F.avg("sentiment_polarity").alias("avg_sentiment"),
                 F.avg("impact_score").alias("avg_impact")))
    if not ordered:
        return out
    return out.orderBy(F.desc("mention_count"), F.col("commodity"), F.col("publish_date").asc_nulls_first())


def sentiment_divergence(silver: DataFrame, flat: float = 1e-9) -> DataFrame:
    """Days on which a topic and a commodity point in opposite directions.

    Daily means are compared, so the join meets only a few rows per day. A mean
    within ``flat`` of 0 has no direction.
    """
    topics = daily_sentiment(silver, ordered=False).select(
        "publish_date", "topic", F.col("avg_sentiment").alias("topic_sentiment"),
        F.col("article_count").alias("topic_articles"))
    commodities = commodity_analysis(silver, ordered=False).select(
        F.col("publish_date").alias("_date"), "commodity", F.col("avg_sentiment").alias("commodity_sentiment"),
        F.col("mention_count").alias("commodity_mentions"))
    topic, commodity = F.col("topic_sentiment"), F.col("commodity_sentiment")
    opposite = ((topic > flat) & (commodity < -flat)) | ((topic < -flat) & (commodity > flat))
    return (topics.join(commodities, F.col("publish_date") == F.col("_date")).where(opposite)
            .select("publish_date", "topic", "commodity", "topic_sentiment", "topic_articles", "commodity_sentiment",
                    "commodity_mentions", (topic - commodity).alias("gap")))


def _impact_order(*tie_break: str) -> list[Column]:
    return [F.col("impact_score").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in tie_break]


def top_by_impact(silver: DataFrame, n: int = 100) -> DataFrame:
    """The n rows with the highest impact over all dates, ranked 1..n, no dedup."""
    order = _impact_order("url", "topic", "extracted_at")
    top = silver.select("url", "topic", "extracted_at", "title", "impact_score").orderBy(*order).limit(n)
    # The window sees at most n rows, already on one task after the limit.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "url", "topic", "extracted_at", "title", "impact_score")


def leading_articles(silver: DataFrame, top_n: int = 100) -> DataFrame:
    """The rows of a part of Silver that can be among the ``top_n`` of the whole."""
    order = _impact_order("url", "topic", "title", "publish_timestamp")
    return silver.select(*HIGH_IMPACT_COLUMNS).orderBy(*order).limit(top_n)


def high_impact_articles(silver: DataFrame, top_n: int = 100, dedup_first: bool = False) -> DataFrame:
    """Top ``top_n`` articles by impact, then one per (title, publish_date).

    The limit comes first, so fewer than ``top_n`` rows may remain; with
    ``dedup_first`` duplicates are removed before the limit instead.
    """
    order = _impact_order("url", "topic", "title", "publish_timestamp")
    projected = silver.select(*HIGH_IMPACT_COLUMNS)
    if dedup_first:
        return _best_per_title_date(projected).orderBy(*order).limit(top_n)
    top = leading_articles(silver, top_n)
    return _first_per_key(top, ["title", "publish_date"], order).orderBy(*order)


def _best_per_title_date(projected: DataFrame) -> DataFrame:
    """The best-ranked row per (title, publish_date) over all rows, by aggregation.

    A min over a struct whose leading fields encode the ranking (impact
    descending, then url, topic, title, publish time ascending, NULLs first)
    picks the row inside a partial aggregation, so a title shared by a third
    of all rows is combined map-side instead of being sorted on one task.
    """
    rank = [(-F.col("impact_score")).alias("r0"), F.col("url").alias("r1"), F.col("topic").alias("r2"),
            F.col("title").alias("r3"), F.col("publish_timestamp").alias("r4")]
    payload = [F.col(c).alias(f"v_{c}") for c in HIGH_IMPACT_COLUMNS]
    agg = projected.groupBy("title", "publish_date").agg(F.min(F.struct(*rank, *payload)).alias("b"))
    return agg.select(*[F.col(f"b.v_{c}").alias(c) for c in HIGH_IMPACT_COLUMNS])


def _first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def dedup_title_date(silver: DataFrame) -> DataFrame:
    """One row per (title, publish_date), NULLs grouping together.

    The kept row has the highest impact, then the smallest url, topic and
    extracted_at (NULLs first). A min over a struct picks it inside the
    aggregation, so a title repeated across a third of the table is combined
    map-side instead of being sorted on one task.
    """
    best = F.min(F.struct(
        (-F.col("impact_score")).alias("neg_impact"),
        F.col("url"), F.col("topic"), F.col("extracted_at"), F.col("impact_score")))
    grouped = silver.groupBy("title", "publish_date").agg(best.alias("b"), F.count(F.lit(1)).alias("copies"))
    return grouped.select("title", "publish_date", "b.url", "b.topic", "b.extracted_at",
                          "b.impact_score", "copies")
