"""Blocks and running totals over a global order."""

from __future__ import annotations

from pyspark.sql import functions as F

from wirelens.llm.ordering import BLOCK_ROWS, block_count, running_total, with_blocks


def test_blocks_follow_the_order_and_stay_small(spark):
    keys = [None, None, -5, 2**60, 2**60 + 1, *[7] * 500, *range(1000, 5000)]
    rows = spark.createDataFrame([(k,) for k in keys], "k long").repartition(5)
    dealt = sorted(((r.k is not None, r.k or 0, r.b) for r in with_blocks(rows, "k", "b", 20).collect()))
    blocks = [b for _, _, b in dealt]
    assert blocks == sorted(blocks) and blocks[0] == 0 and len(set(blocks)) >= 15
    assert len({b for _, k, b in dealt if k == 7}) == 1
    assert max(blocks.count(b) for b in set(blocks) - {b for _, k, b in dealt if k == 7}) < 500


def test_number_of_blocks_grows_with_the_rows(spark):
    assert block_count(10**11) * BLOCK_ROWS >= 10**11 and block_count(0) == block_count(1000)
    assert with_blocks(spark.createDataFrame([], "k long"), "k", "b").count() == 0


def test_running_total_over_all_blocks(spark):
    rows = with_blocks(spark.range(1000).withColumnRenamed("id", "k"), "k", "b", 30)
    got = running_total(rows, "before", F.col("k"), "b", ["k"]).collect()
    assert all(r.before == r.k * (r.k - 1) // 2 for r in got) and len(got) == 1000
