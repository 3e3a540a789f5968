"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGES_PER_TASK = 100_000


def _towards_least(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Link each node's neighbours to the least node among them and itself."""
    both = edges if smaller_only else edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    linked = both.join(least, "u")
    if smaller_only:
        moved = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select("u", F.col("m").alias("v")))
    else:
        moved = linked.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.where("u > v").distinct()


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node either has links to it or one link to a smaller node."""
    ends = edges.select("u", F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(
        edges.select(F.col("v").alias("u"), F.lit(0).alias("down"), F.lit(1).alias("up")))
    return ends.groupBy("u").agg((F.sum("down") + F.max("up")).alias("roles")).where("roles > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is connected with, for all nodes in ``links``.

    ``links`` has columns ``a`` and ``b``. Two steps alternate until each component is a
    star around its least node: link larger neighbours, then smaller ones, to the least node
    around (large-star and small-star). Every step is checkpointed. A small graph is read
    back in few partitions, so that shuffles write few files.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    tasks = max(links.sparkSession.sparkContext.defaultParallelism, edges.count() // EDGES_PER_TASK)
    edges = edges.coalesce(tasks)
    while not _only_stars(edges):
        edges = _towards_least(_towards_least(edges, False), True).checkpoint().coalesce(tasks)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
