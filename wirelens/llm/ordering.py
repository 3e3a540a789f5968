"""Row numbers and running totals over a global order, without gathering rows in one task.

Rows are dealt into blocks that follow the order. Each block is numbered on its
own, and the totals of the blocks before it are added. Only one row per block
meets in a single task.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 240  # least number of blocks an order is cut into
BLOCK_ROWS = 500_000  # rows of a block in larger tables


def block_count(n_rows: int) -> int:
    """How many blocks ``n_rows`` rows are cut into, so that no block grows with the table."""
    return max(BLOCKS, -(-n_rows // BLOCK_ROWS))


def with_blocks(rows: DataFrame, key: str, name: str, blocks: int | None = None) -> DataFrame:
    """Add ``name``: 0, 1, ... growing with the number ``key`` and splitting ``rows`` about evenly.

    Rows with equal keys share a block; null keys share the first. The bounds
    are quantiles taken over all rows.
    """
    blocks = blocks or block_count(rows.count())
    steps = [i / blocks for i in range(1, blocks)]
    bounds = rows.where(F.col(key).isNotNull()).stat.approxQuantile(key, steps, 0.2 / blocks) if steps else []
    if not bounds:
        return rows.withColumn(name, F.lit(0))
    cut = Bucketizer(inputCol=key, outputCol=name, splits=[float("-inf"), *sorted(set(bounds)), float("inf")],
                     handleInvalid="keep")
    return cut.transform(rows.drop(name)).withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("int"))


def running_total(rows: DataFrame, name: str, value: Column, block: str, order: list, within: list[str] = ()) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before this one, per ``within`` group.

    ``block`` must never fall along ``order``. Rows that tie in ``order`` are
    taken one after another.
    """
    keys = [*within, block]
    totals = rows.groupBy(*keys).agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(*within).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(k).alias(f"_{k}") for k in keys],
                            F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    earlier = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    own = rows.withColumn(name, F.coalesce(F.sum(value).over(earlier), F.lit(0)).cast("long"))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return own.join(offsets, same).withColumn(name, F.col(name) + F.col("_before")).drop(
        "_before", *[f"_{k}" for k in keys])
