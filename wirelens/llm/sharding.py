"""A reproducible shuffle of all rows into shards of equal length.

Rows are numbered globally. A keyed Feistel network permutes the numbers: four
rounds that mix one half of the bits into the other. Numbers that fall outside
the table are fed through again until they land inside (cycle walking), so the
result is a permutation of exactly the row numbers. Position p goes to shard
``p mod shards``, slot ``p div shards``. Any reader can compute where a row went,
and which row lies at a place, from the seed and the row count alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from wirelens.llm.ordering import running_total, with_blocks
from wirelens.llm.word_hashes import mix
from wirelens.sources.tables import read_table

ROUNDS = 4


def _network(x: np.ndarray, half: int, seed: int, back: bool) -> np.ndarray:
    mask = np.uint64((1 << half) - 1)
    left, right = x >> np.uint64(half), x & mask
    for r in reversed(range(ROUNDS)) if back else range(ROUNDS):
        key = np.uint64((seed * ROUNDS + r + 1) * 0x9E3779B97F4A7C15 % 2**64)
        if back:
            left, right = right ^ (mix(left ^ key) & mask), left
        else:
            left, right = right, left ^ (mix(right ^ key) & mask)
    return (left << np.uint64(half)) | right


def permute(rows: np.ndarray, n_rows: int, seed: int = 0, back: bool = False) -> np.ndarray:
    """Positions of row numbers 0 to ``n_rows`` - 1; with ``back``, row numbers of positions."""
    half = max(1, (max(n_rows - 1, 1).bit_length() + 1) // 2)
    out = _network(np.asarray(rows, np.uint64), half, seed, back)
    while len(outside := np.flatnonzero(out >= n_rows)):
        out[outside] = _network(out[outside], half, seed, back)
    return out.astype(np.int64)


def shuffle_into_shards(rows: DataFrame, key: str, shards: int = 8, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``: shard lengths differ by at most one and slots have no gaps.

    Rows are numbered by ``key``, ties by their other columns, nulls first, so
    the same rows always go to the same places. An empty table stays empty.
    """
    others = [F.col(c) for c in rows.columns if c != key]
    placed = running_total(with_blocks(rows, key, "_block"), "_row", F.lit(1), "_block",
                           [F.col(key), *others]).drop("_block")
    n_rows = rows.count()

    @pandas_udf("long")
    def position(row: pd.Series) -> pd.Series:
        return pd.Series(permute(row.to_numpy(), n_rows, seed))

    return (placed.withColumn("_at", position("_row"))
            .withColumn("shard", (F.col("_at") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_at") / shards).cast("long")).drop("_at", "_row"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(rows, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
