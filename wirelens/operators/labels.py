"""Analyst labels: normalisation, consensus, disagreement and agreement with the lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirelens.functions.common import strip_ws

LABELS = ("positive", "negative", "neutral")


def normalised_label() -> F.Column:
    return F.lower(strip_ws("label"))


def analyst_consensus(labels: DataFrame) -> DataFrame:
    """Per url: the most frequent valid label (ties: alphabetical first)."""
    valid = labels.select("url", normalised_label().alias("label")).where(F.col("label").isin(list(LABELS)))
    counts = valid.groupBy("url", "label").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("url").agg(F.min(F.struct((-F.col("n")).alias("neg_n"), "label")).alias("b"))
    return best.select("url", F.col("b.label").alias("analyst_label"))


def latest_prediction(silver: DataFrame) -> DataFrame:
    """Per url: the lexicon label of its latest fetch (ties: greatest topic)."""
    latest = (silver.where(F.col("url").isNotNull()).groupBy("url")
              .agg(F.max(F.struct("extracted_at", "topic", "sentiment_label")).alias("m")))
    return latest.select("url", F.col("m.sentiment_label").alias("predicted_label"))


def label_agreement(silver: DataFrame, labels: DataFrame) -> DataFrame:
    """Confusion matrix of analyst consensus vs lexicon labels, counted in urls."""
    joined = analyst_consensus(labels).join(latest_prediction(silver), "url")
    return joined.groupBy("analyst_label", "predicted_label").agg(F.count(F.lit(1)).alias("urls"))


def annotator_disagreements(labels: DataFrame) -> DataFrame:
    """Urls whose non-NULL normalised labels take two or more distinct values."""
    rows = labels.select("url", "annotator", "labeled_at", normalised_label().alias("label")) \
        .where(F.col("label").isNotNull())
    per = rows.groupBy("url").agg(F.array_sort(F.collect_set("label")).alias("labels"),
                                  F.count_distinct("annotator").alias("annotators"),
                                  F.max("labeled_at").alias("last_labeled_at"))
    return per.where(F.size("labels") >= 2)
