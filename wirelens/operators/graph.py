"""PageRank over the ticker co-mention network, as iterated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85
TOLERANCE = 1e-9


def pagerank(edges: DataFrame, damping: float = DAMPING, tol: float = TOLERANCE,
             max_iter: int = 500, checkpoint_every: int = 10, check_every: int = 5) -> DataFrame:
    """Weighted PageRank on an undirected graph given as (a, b, w) rows.

    Each node passes its rank to its neighbours in proportion to edge weight;
    teleport is uniform. Iterates until the L1 change is below ``tol``. Ranks
    sum to 1. Convergence is checked every ``check_every`` steps (one Spark
    job per check); lineage is cut with reliable checkpoints every few steps.
    """
    und = (edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), F.col("w").cast("double").alias("w"))
           .unionByName(edges.select(F.col("b").alias("src"), F.col("a").alias("dst"),
                                     F.col("w").cast("double").alias("w"))))
    out_w = und.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = und.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("share")) \
        .checkpoint(eager=True)
    nodes = und.select(F.col("src").alias("node")).distinct().checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("pagerank", F.lit(0.0))
    ranks = nodes.withColumn("rank", F.lit(1.0 / n))
    cached = []
    for i in range(max_iter):
        contrib = (links.join(ranks.withColumnRenamed("node", "src"), "src")
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("share")).alias("c")))
        new = (nodes.join(contrib.withColumnRenamed("dst", "node"), "node", "left")
               .select("node", (F.lit((1.0 - damping) / n) + F.lit(damping) * F.coalesce("c", F.lit(0.0)))
                       .alias("rank")))
        new = new.checkpoint(eager=True) if (i + 1) % checkpoint_every == 0 else new.cache()
        cached.append(new)
        if (i + 1) % check_every == 0 or i + 1 == max_iter:
            # The L1 change of this step; earlier cached steps materialise in the same job.
            delta = (new.join(ranks.withColumnRenamed("rank", "old"), "node")
                     .agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0])
            for old in cached[:-2]:
                old.unpersist()
            cached = cached[-2:]
            if delta < tol:
                ranks = new
                break
        ranks = new
    else:
        raise RuntimeError(f"PageRank did not converge to {tol} within {max_iter} steps")
    return ranks.withColumnRenamed("rank", "pagerank")


def ticker_influence_rank(cooccurrence: DataFrame) -> DataFrame:
    """Per ticker of the co-mention network: PageRank and degree."""
    edges = cooccurrence.select(F.col("ticker_a").alias("a"), F.col("ticker_b").alias("b"),
                                F.col("articles").alias("w"))
    ranks = pagerank(edges)
    degree = (edges.select(F.col("a").alias("ticker")).unionAll(edges.select(F.col("b").alias("ticker")))
              .groupBy("ticker").agg(F.count(F.lit(1)).alias("degree")))
    return ranks.withColumnRenamed("node", "ticker").join(degree, "ticker").select("ticker", "pagerank", "degree")
