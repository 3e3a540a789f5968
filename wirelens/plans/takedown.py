"""Take down articles that their publishers withdrew.

The news API marks a withdrawn article by ``[Removed]`` in place of its title or
content. Copies that were fetched before still hold the text, so all
rows of its url are deleted from Bronze and Silver, and Gold is built again from what remains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelens.operators.enrich import enrich_articles
from wirelens.plans.common import SILVER_CTE_SQL, bronze, lexicon, log, new_table
from wirelens.plans.refresh import GOLD
from wirelens.schemas import BRONZE_PARTITIONS, SILVER_PARTITIONS
from wirelens.sources.responses import REMOVED_MARKER
from wirelens.tables import Table


def is_marked() -> Column:
    """Whether a row itself says that its article was withdrawn."""
    return F.coalesce((F.col("title") == REMOVED_MARKER) | (F.col("content") == REMOVED_MARKER), F.lit(False))


def withdrawn_urls(articles: DataFrame) -> DataFrame:
    """The urls with a marked row, compared exactly."""
    return articles.where(is_marked() & F.col("url").isNotNull()).select("url").distinct()


def flag_withdrawn(articles: DataFrame, urls: DataFrame) -> DataFrame:
    """Add ``withdrawn``: the row is marked, or its url is one of ``urls``."""
    listed = urls.select("url", F.lit(True).alias("_listed"))
    return articles.join(listed, "url", "left").withColumn(
        "withdrawn", is_marked() | F.coalesce("_listed", F.lit(False))).drop("_listed").select(*articles.columns, "withdrawn")


def delete_withdrawn(table: Table, urls: DataFrame) -> list[str]:
    """Rewrite the partitions that hold withdrawn articles without them; returns these partitions."""
    table.finish_rewrites()
    folders = table.partitions_with(flag_withdrawn(table.read(), urls).where("withdrawn"))
    if folders:
        table.rewrite(folders, flag_withdrawn(table.read_partitions(folders), urls).where("not withdrawn").drop("withdrawn"))
    return folders


def purge(bronze_table: Table, silver: Table, gold: dict[str, Table]) -> DataFrame:
    """Delete every stored copy of withdrawn articles, and correct the Gold tables.

    Returns the groups of daily sentiment that lost rows. Bronze, which tells what is
    withdrawn, comes last: a purge that was stopped is completed by the next one. One
    that finds nothing to delete writes nothing.
    """
    bronze_table.finish_rewrites()
    silver.finish_rewrites()
    urls = withdrawn_urls(bronze_table.read()).checkpoint()
    lost = (flag_withdrawn(silver.read(), urls).where("withdrawn").groupBy("publish_date", "topic")
            .agg(F.count(F.lit(1)).alias("deleted_rows")).checkpoint())
    rewritten = {"silver": delete_withdrawn(silver, urls)}
    if not urls.isEmpty() or rewritten["silver"]:
        for name, table in gold.items():
            table.replace(GOLD[name](silver.read()))
            table.erase_old_versions()
    rewritten["bronze"] = delete_withdrawn(bronze_table, urls)
    log.info("purge: partitions rewritten %s", {k: len(v) for k, v in rewritten.items()})
    left = gold["daily_sentiment"].read().select(
        F.col("publish_date").alias("_date"), F.col("topic").alias("_topic"), "article_count", "avg_sentiment")
    same = F.col("publish_date").eqNullSafe(F.col("_date")) & F.col("topic").eqNullSafe(F.col("_topic"))
    return lost.join(left, same, "left").select("publish_date", "topic", "deleted_rows",
                                                F.coalesce("article_count", F.lit(0)).alias("article_count"), "avg_sentiment")


def purge_removed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store Bronze, Silver and Gold, purge them and report the daily groups that lost articles."""
    job = "purge_removed_articles"
    stored = new_table(spark, job, "bronze", BRONZE_PARTITIONS)
    stored.append(bronze(spark, data_dir))
    silver = new_table(spark, job, "silver", SILVER_PARTITIONS)
    silver.append(enrich_articles(stored.read(), lexicon(spark, data_dir)))
    gold = {name: new_table(spark, job, name) for name in GOLD}
    for name, table in gold.items():
        table.replace(GOLD[name](silver.read()))
    return purge(stored, silver, gold)


PURGE_REMOVED_ARTICLES_SQL = SILVER_CTE_SQL + """,
marked AS (SELECT *, coalesce(title = '[Removed]', false) OR coalesce(content = '[Removed]', false) AS m FROM silver_rows),
gone AS (SELECT *, m OR coalesce(url IN (SELECT url FROM marked WHERE m AND url IS NOT NULL), false) AS w FROM marked)
SELECT publish_date, topic, count(*) FILTER (WHERE w) AS deleted_rows, count(*) FILTER (WHERE NOT w) AS article_count,
       avg(CAST(sentiment_polarity AS DOUBLE)) FILTER (WHERE NOT w) AS avg_sentiment
FROM gone GROUP BY publish_date, topic HAVING count(*) FILTER (WHERE w) > 0"""
