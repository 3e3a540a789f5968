"""The whole chain from landed responses to Gold, over tables that outlive a run.

Bronze and Silver are sets of deliveries. A delivery is one folder, and it counts
only once Spark has committed it. A run that stops halfway therefore leaves
nothing that readers see, and the next run does that delivery again. Silver names
its deliveries after those of Bronze, which tells what is still to be enriched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wirelens.operators import gold as G
from wirelens.operators.enrich import enrich_articles
from wirelens.plans.common import lexicon, log
from wirelens.schemas import BRONZE_PARTITIONS, SILVER_PARTITIONS
from wirelens.session import job_folder
from wirelens.sources.responses import bronze_rows
from wirelens.sources.tables import read_table
from wirelens.tables import Deliveries, Table

DELIVERY_ENDS = ("2026-07-01T00:00:00Z", "2026-08-01T00:00:00Z", None, None)
GOLD = {
    "daily_sentiment": lambda silver: G.daily_sentiment(silver, ordered=False),
    "commodity_analysis": lambda silver: G.commodity_analysis(silver, ordered=False),
    "high_impact_articles": G.high_impact_articles,
}
# What a delivery adds to each Gold table, and the table from what all deliveries add.
GOLD_PARTS = {
    "daily_sentiment": (G.daily_sentiment_sums, G.merge_daily_sentiment),
    "commodity_analysis": (G.commodity_sums, G.merge_commodities),
    "high_impact_articles": (G.leading_articles, G.high_impact_articles),
}


def update_gold(silver: Deliveries, schema: T.StructType, root: str) -> None:
    """Bring the Gold tables below ``root`` up to date with ``silver``.

    Each delivery is read once and leaves a few sums and counts; later runs
    only read those. Without new deliveries nothing is written.
    """
    for name, (part, merge) in GOLD_PARTS.items():
        parts, table = Deliveries(silver.spark, f"{root}/parts/{name}", []), Table(silver.spark, f"{root}/{name}")
        new = sorted(silver.folders().keys() - parts.folders().keys())
        for delivery in new:
            parts.add(delivery, part(silver.read(schema, [delivery])))
        if new or not table.exists():
            table.replace(merge(parts.read(part(silver.read(schema, [])).schema)))


def refresh(spark: SparkSession, responses: DataFrame, words: DataFrame, root: str) -> dict[str, int]:
    """Bring the tables below ``root`` up to date with ``responses``; returns the rows added.

    Responses already in Bronze are skipped by their id, and Bronze deliveries
    already in Silver by their name. The Gold tables are replaced from the sums of all deliveries.
    """
    bronze = Deliveries(spark, f"{root}/bronze", BRONZE_PARTITIONS)
    silver = Deliveries(spark, f"{root}/silver", SILVER_PARTITIONS)
    bronze_schema = bronze_rows(responses, keep=("response_id",)).schema
    loaded = bronze.read(bronze_schema).select("response_id").distinct()
    fresh = bronze_rows(responses.join(loaded, "response_id", "left_anti"), keep=("response_id",))
    report = {"bronze": 0, "silver": 0}
    if not fresh.isEmpty():
        report["bronze"] = bronze.add(uuid.uuid4().hex, fresh)
    for name in sorted(bronze.folders().keys() - silver.folders().keys()):
        report["silver"] += silver.add(name, enrich_articles(bronze.read(bronze_schema, [name]), words))
    update_gold(silver, enrich_articles(bronze.read(bronze_schema, []), words).schema, f"{root}/gold")
    log.info("refresh of %s: rows added %s", root, report)
    return report


def run_news_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh after each of three deliveries and once more; return the stored daily sentiment."""
    root = job_folder(spark, "run_news_refresh")
    landed = read_table(spark, data_dir, "news_responses")
    for end in DELIVERY_ENDS:
        so_far = landed if end is None else landed.where(F.col("requested_at") < F.lit(end).cast("timestamp"))
        refresh(spark, so_far, lexicon(spark, data_dir), root)
    return Table(spark, f"{root}/gold/daily_sentiment").read()
