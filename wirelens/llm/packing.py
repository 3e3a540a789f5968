"""Pack documents into training sequences that keep a mixture of sources throughout.

Every source has a queue of its documents. Time is cut into windows. In each
window a source earns credit in proportion to its target share and sends
documents while its credit covers them. What it can't spend yet stays with it as
a deficit for the next window (deficit round-robin). The order in which documents
leave the queues is then cut into sequences of a fixed length, so only the last
sequence needs padding.

The schedule needs no loop: credit grows linearly, so a document leaves in the
first window whose total credit reaches the document's end in its queue. Queue
positions are running totals over the whole table, which is how deficits carry
from one partition to the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelens.llm.ordering import block_count, running_total, with_blocks
from wirelens.llm.token_ids import id_type, in_slices, tokenizer_path, with_token_ids
from wirelens.session import job_folder
from wirelens.sources.tables import read_table

SEQUENCE = 2048  # tokens of a sequence
WINDOW = 1 << 20  # tokens that all sources together earn per window


def schedule(lengths: DataFrame, shares: DataFrame | None = None, window: int = WINDOW) -> DataFrame:
    """Add ``at``, the tokens that leave before each document, and its ``window``.

    ``lengths`` has ``row`` (unique), ``doc_id``, ``source`` and ``n_tokens``.
    ``shares`` (``source``, ``share``) sets the target mixture; by default each
    source's share of all tokens, so all queues end together. A source without
    a share, or with a share of 0, leaves after all others. A null source is a
    source of its own.
    """
    blocks = block_count(lengths.count())
    queued = running_total(with_blocks(lengths, "doc_id", "_block", blocks), "_ahead", F.col("n_tokens"),
                           "_block", ["doc_id", "row"], ["source"]).drop("_block")
    totals = lengths.groupBy("source").agg(F.sum("n_tokens").alias("_tokens"))
    all_tokens = totals.agg(F.sum("_tokens")).first()[0] or 1
    if shares is None:
        mixture = totals.withColumn("_share", F.col("_tokens") / all_tokens)
    else:
        given = shares.where("share > 0").select(F.col("source").alias("_name"), F.col("share").alias("_share"))
        mixture = totals.join(given, F.col("source").eqNullSafe(F.col("_name")), "left").drop("_name")
    mixture = mixture.select(F.col("source").alias("_source"), (F.col("_share") * window).alias("_credit"),
                             (F.col("_tokens") / (F.col("_share") * window)).alias("_windows"))
    last = mixture.agg(F.max("_windows")).first()[0] or 1.0
    leaves = F.ceil((F.col("_ahead") + F.col("n_tokens")) / F.col("_credit")) - 1
    served = (queued.join(mixture, F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("window", F.coalesce(leaves, F.lit(int(last) + 2)).cast("long"))
              .drop("_source", "_credit", "_windows", "_ahead"))
    group = F.floor(F.col("window") * blocks / F.lit(int(last) + 3)).cast("int")
    return running_total(served.withColumn("_group", group), "at", F.col("n_tokens"), "_group",
                         ["window", "source", "doc_id", "row"]).drop("_group")


def _cut(batches: Iterator[pa.RecordBatch], width: str, sequence: int) -> Iterator[pa.RecordBatch]:
    """One row per piece of a document that lies in one sequence."""
    for batch in in_slices(batches):
        rows = []
        for doc, at, raw in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "at", "ids"))):
            ids = np.frombuffer(raw, width).astype("<u4")
            cuts = [0, *range(sequence - at % sequence, len(ids), sequence), len(ids)]
            rows += [(doc, a, b - a, ids[a:b].tobytes(), len(ids), (at + a) // sequence, (at + a) % sequence)
                     for a, b in zip(cuts, cuts[1:])]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns = zip(*rows) if rows else [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack(spark: SparkSession, docs: DataFrame, tokenizer: str, shares: DataFrame | None = None,
         sequence: int = SEQUENCE) -> DataFrame:
    """Pieces of all documents: ``doc_id``, ``start``, ``length``, ``ids``, ``doc_tokens``,
    ``sequence_id`` and ``offset``.

    Texts are encoded once and their ids kept in the shared folder, as the
    schedule needs all lengths first. A null text counts as empty; every row is
    packed, repeated ones too. ``ids`` are little-endian unsigned 32-bit integers.
    """
    from tokenizers import Tokenizer

    path = job_folder(spark, "packing")
    (with_token_ids(docs.select("doc_id", "source", "text"), tokenizer)
     .withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path))
    stored = spark.read.parquet(path)
    placed = schedule(stored.drop("ids"), shares).select("row", "at")
    width = id_type(Tokenizer.from_file(tokenizer).get_vocab_size())
    return stored.select("row", "doc_id", "ids").join(placed, "row").select("doc_id", "at", "ids").mapInArrow(
        lambda batches: _cut(batches, width, sequence),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_pieces(pieces: DataFrame) -> DataFrame:
    """Pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    return packed_pieces(pack(spark, read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json")))
