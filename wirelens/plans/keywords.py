"""Extend stored Silver and Gold to commodities that the keyword list lacked before.

Enriching everything again would also renew sentiment, times and stamps. Only the
mentions, their number and the impact score depend on the list, so only these change,
and only in partitions that hold an article which names a new commodity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelens.functions.text import COMMODITY_KEYWORDS, EXTENDED_COMMODITY_KEYWORDS, commodities, joined_text
from wirelens.operators.enrich import enrich_articles, impact_score
from wirelens.plans.common import SILVER_CTE_SQL, bronze, lexicon, log, new_table
from wirelens.plans.refresh import GOLD
from wirelens.schemas import SILVER_PARTITIONS
from wirelens.tables import Table

NEW_COMMODITIES = EXTENDED_COMMODITY_KEYWORDS[len(COMMODITY_KEYWORDS):]
TEXT_COLUMNS = ["description", "content", "clean_title", "clean_content"]


def with_new_mentions(silver: DataFrame, keywords: Sequence[str] = NEW_COMMODITIES) -> DataFrame:
    """Silver rows with the ``keywords`` their text names put after the known ones, and ``added``, how many are new."""
    found = F.array_except(commodities(joined_text("title", "content"), keywords), F.col("mentioned_commodities"))
    longer = silver.withColumn("_new", found).withColumn("added", F.size("_new"))
    changed, count = F.col("added") > 0, F.col("commodity_count") + F.col("added")
    return longer.withColumns({
        "mentioned_commodities": F.when(changed, F.concat("mentioned_commodities", "_new")).otherwise(F.col("mentioned_commodities")),
        "impact_score": F.when(changed, impact_score(F.col("sentiment_polarity"), count, F.col("ticker_count")))
        .otherwise(F.col("impact_score")),
        "commodity_count": count,
    }).select(*silver.columns, "added")


def extend_commodities(silver: Table, gold: dict[str, Table], keywords: Sequence[str] = NEW_COMMODITIES) -> DataFrame:
    """Update stored Silver and Gold, and report the daily groups that changed.

    Gold is replaced first, from the rows as they will be. A run that stops before Silver has
    changed is therefore repeated in full by the next, and one that finds nothing new writes nothing.
    """
    silver.finish_rewrites()
    rows = silver.read().withColumn("old_impact", F.col("impact_score"))
    # Texts are searched once; neither the report nor Gold reads them again.
    updated = with_new_mentions(rows, keywords).drop(*TEXT_COLUMNS).checkpoint()
    report = (updated.groupBy("publish_date", "topic").agg(
        F.count_if(F.col("added") > 0).alias("changed_rows"), F.sum("added").alias("added_mentions"),
        F.avg("old_impact").alias("old_avg_impact"), F.avg("impact_score").alias("new_avg_impact"))
        .where("changed_rows > 0").checkpoint())
    if not report.isEmpty():
        for name, table in gold.items():
            table.replace(GOLD[name](updated))
        folders = silver.partitions_with(updated.where("added > 0"))
        silver.rewrite(folders, with_new_mentions(silver.read_partitions(folders), keywords).drop("added"))
        log.info("new commodities %s: %d partitions of Silver rewritten", list(keywords), len(folders))
    return report


def add_commodity_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store Silver with the usual commodities, then extend it by the missing metals."""
    job = "add_commodity_keywords"
    silver = new_table(spark, job, "silver", SILVER_PARTITIONS)
    silver.append(enrich_articles(bronze(spark, data_dir), lexicon(spark, data_dir)))
    return extend_commodities(silver, {name: new_table(spark, job, name) for name in GOLD})


ADD_COMMODITY_KEYWORDS_SQL = SILVER_CTE_SQL + """,
x AS (SELECT *, len(list_filter(['platinum', 'palladium', 'aluminum'], lambda k: contains(
                 lower(concat_ws(' ', coalesce(title, ''), coalesce(content, ''))), k))) AS n FROM silver_rows)
SELECT publish_date, topic, count(*) FILTER (WHERE n > 0) AS changed_rows, CAST(sum(n) AS BIGINT) AS added_mentions,
       avg(impact_score) AS old_avg_impact, avg(impact_score + CAST(0.3 AS DOUBLE) * n) AS new_avg_impact
FROM x GROUP BY publish_date, topic HAVING sum(n) > 0"""
