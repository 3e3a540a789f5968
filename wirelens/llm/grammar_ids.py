"""Store token ids compressed by a grammar, readable from any place.

Pairs of neighbouring ids that occur often are replaced by new symbols, again and
again (Re-Pair). Each shard of documents has its own grammar: the rules, how many
ids each symbol stands for, and the shortened sequence. With the lengths a reader
finds and expands any range of a document without decoding what lies before it.

A file is Parquet with one row per shard. Shards hold documents in ascending
order of their id and lie in folders ``block=0``, ``block=1``, ... in that order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirelens.llm.columns import small
from wirelens.llm.ordering import with_blocks
from wirelens.llm.token_ids import id_type, tokenizer_path, with_token_ids
from wirelens.session import job_folder
from wirelens.sources.tables import read_table

SHARD_IDS = 4_000_000  # ids after which a shard is closed
MIN_COUNT = 64  # occurrences that make a pair worth a rule
MIN_GAIN = 0.02  # stop when a round shortens the sequence by less
SHARD_SCHEMA = ("block int, shard int, first_symbol long, rules binary, lengths binary, symbols binary, "
                "symbol_ends binary, n_ids long, doc_ids array<long>")


def _slots(pairs: np.ndarray) -> np.ndarray:
    """Places of pairs, unsigned 32- or 64-bit integers, in a hash table of 2**20 slots."""
    bits = 8 * pairs.itemsize
    return pairs * pairs.dtype.type(0x9E3779B97F4A7C15 >> (64 - bits)) >> pairs.dtype.type(bits - 20)


def build_grammar(ids: np.ndarray, ends: np.ndarray, first_symbol: int,
                  max_rules: int = 1 << 20) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rules (pairs of symbols), the shortened sequence, and the documents' ends in it.

    Each round counts all pairs and replaces the frequent ones together, from
    left to right where occurrences overlap. Pairs never span two documents.
    """
    half = 16 if first_symbol + max_rules <= 1 << 16 else 32  # bits of a symbol; short pairs sort faster
    pair = np.uint32 if half == 16 else np.uint64
    seq, rules = ids.astype(np.uint32), []
    ends = np.asarray(ends, np.int64)
    while len(seq) > 1 and len(rules) < max_rules:
        pairs = seq[:-1].astype(pair) << pair(half) | seq[1:]
        pairs[ends[(ends > 0) & (ends < len(seq))] - 1] = 0  # (0, 0) stands for no pair
        ordered = np.sort(pairs)
        # A frequent pair equals the one MIN_COUNT - 1 places on; only such runs are counted.
        repeated = ordered[:max(len(ordered) - MIN_COUNT + 1, 0)]
        repeated = repeated[repeated == ordered[MIN_COUNT - 1:]]
        chosen = repeated[np.diff(repeated, prepend=pair(0)) > 0]
        counts = np.searchsorted(ordered, chosen, "right") - np.searchsorted(ordered, chosen)
        chosen = np.sort(chosen[np.argsort(-counts, kind="stable")][:min(max_rules - len(rules), 4096)])
        if not len(chosen):
            break
        table = np.zeros(1 << 20, np.int16)
        table[_slots(chosen)] = np.arange(len(chosen))
        chosen = chosen[table[_slots(chosen)] == np.arange(len(chosen))]  # pairs that share a slot wait a round
        table[_slots(chosen)] = np.arange(len(chosen))
        at = table[_slots(pairs)]
        hit = np.flatnonzero(chosen[at] == pairs)
        run = np.diff(hit, prepend=-2) > 1  # in a run of overlapping pairs take every other one
        hit = hit[(hit - np.maximum.accumulate(hit * run)) & 1 == 0]
        if len(hit) < MIN_GAIN * len(seq):
            break
        seq[hit] = at[hit] + np.int64(first_symbol + len(rules))
        rules += [(int(k) >> half, int(k) & ((1 << half) - 1)) for k in chosen]
        ends = ends - np.searchsorted(hit, ends)
        kept = np.ones(len(seq), bool)
        kept[hit + 1] = False
        seq = seq[kept]
    return np.array(rules, np.uint32).reshape(-1, 2), seq, ends


def symbol_lengths(rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """How many ids the symbol of each rule stands for."""
    lengths: list[int] = []
    for a, b in rules.tolist():
        lengths.append(sum(1 if x < first_symbol else lengths[x - first_symbol] for x in (a, b)))
    return np.array(lengths, np.uint32)


def expand(symbols: np.ndarray, rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    seq = symbols.astype(np.uint32)
    while (compound := seq >= first_symbol).any():
        places = np.arange(len(seq)) + np.cumsum(compound) - compound
        out = np.empty(len(seq) + int(compound.sum()), np.uint32)
        out[places[~compound]] = seq[~compound]
        pair = rules[seq[compound] - first_symbol]
        out[places[compound]], out[places[compound] + 1] = pair[:, 0], pair[:, 1]
        seq = out
    return seq


class Speller:
    """Expands any symbols of one grammar by looking up what each symbol stands for."""

    def __init__(self, rules: np.ndarray, lengths: np.ndarray, first_symbol: int):
        plain = np.arange(first_symbol, dtype=np.uint32)
        self.lengths = np.concatenate([np.ones(first_symbol, np.uint32), lengths]).astype(np.int64)
        self.ends = np.cumsum(self.lengths)
        self.ids = np.concatenate([plain, expand(np.arange(first_symbol, len(self.lengths)), rules, first_symbol)])

    def spell(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that ``symbols`` stand for."""
        lengths = self.lengths[symbols]
        stops = np.cumsum(lengths)
        return self.ids[np.repeat(self.ends[symbols] - stops, lengths) + np.arange(stops[-1] if len(stops) else 0)]


def read_range(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_symbol: int,
               start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a document, expanding only the symbols that cover them."""
    known = np.concatenate([np.ones(first_symbol, np.uint32), lengths])
    ends = np.cumsum(known[symbols], dtype=np.int64)
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = int(ends[first - 1]) if first else 0
    return expand(symbols[first:last], rules, first_symbol)[start - skipped:stop - skipped]


def _shards(batches: Iterator[pa.RecordBatch], first_symbol: int) -> Iterator[pa.RecordBatch]:
    """Close a shard when it is full or its block ends; rows arrive by block and document id."""
    width = id_type(first_symbol)
    docs: list[tuple[int, np.ndarray]] = []
    block, shard, held = None, 0, 0

    def closed() -> pa.RecordBatch:
        parts = [x for _, x in docs]
        ends = np.cumsum([len(x) for x in parts])
        room = (1 << 16) - first_symbol if width == "<u2" else 1 << 20
        rules, seq, ends = build_grammar(np.concatenate(parts), ends, first_symbol, room)
        row = {"block": block, "shard": shard, "first_symbol": first_symbol, "rules": rules.tobytes(),
               "lengths": symbol_lengths(rules, first_symbol).tobytes(), "symbols": seq.astype(width).tobytes(),
               "symbol_ends": ends.astype("<i8").tobytes(), "n_ids": held,
               "doc_ids": [d for d, _ in docs]}
        return pa.RecordBatch.from_pylist([row], pa.schema([
            ("block", pa.int32()), ("shard", pa.int32()), ("first_symbol", pa.int64()), ("rules", pa.binary()),
            ("lengths", pa.binary()), ("symbols", pa.binary()), ("symbol_ends", pa.binary()),
            ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64()))]))

    for batch in batches:
        for b, doc, ids in zip(*(batch.column(c).to_pylist() for c in ("block", "doc_id", "ids"))):
            if docs and (b != block or held >= SHARD_IDS):
                yield closed()
                shard, docs, held = shard + 1 if b == block else 0, [], 0
            block = b
            docs.append((doc, np.frombuffer(ids, width)))
            held += len(docs[-1][1])
    if docs:
        yield closed()


def write_ids(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write their ids below ``path``.

    Null texts are written as empty, and repeated or null ids keep all their rows.
    """
    from tokenizers import Tokenizer

    first_symbol = Tokenizer.from_file(tokenizer).get_vocab_size()
    blocks = with_blocks(docs.select("doc_id", "text"), "doc_id", "block").select("block", "doc_id", "text")
    (with_token_ids(blocks, tokenizer).repartition("block").sortWithinPartitions("block", "doc_id")
     .mapInArrow(lambda batches: _shards(batches, first_symbol), SHARD_SCHEMA)
     .write.partitionBy("block").parquet(path))


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files at ``path``: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    schema = SHARD_SCHEMA.replace("block int, ", "") + ", block int"

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                first = row["first_symbol"]
                rules = np.frombuffer(row["rules"], np.uint32).reshape(-1, 2)
                seq = np.frombuffer(row["symbols"], id_type(first))
                ends = np.frombuffer(row["symbol_ends"], "<i8").tolist()
                speller = Speller(rules, np.frombuffer(row["lengths"], np.uint32), first)
                totals = np.concatenate([[0], np.cumsum(speller.lengths[seq])])[[0, *ends]]
                for i in range(0, len(ends), 500):  # a few documents at a time bound the memory
                    part = range(i, min(i + 500, len(ends)))
                    joined = speller.spell(seq[ends[i - 1] if i else 0:ends[part[-1]]]).astype("<u4", copy=False)
                    ids = np.split(joined, totals[i + 1:part[-1] + 1] - totals[i])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["block"]] * len(part), pa.int32()), pa.array([row["shard"]] * len(part), pa.int32()),
                         pa.array(row["doc_ids"][i:i + 500], pa.int64()), pa.array(totals[i:i + len(part)]),
                         pa.array([len(x) for x in ids], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())],
                        ["block", "shard", "doc_id", "within", "n_tokens", "ids"])

    stored = spark.read.schema(schema).parquet(path)
    docs = stored.mapInArrow(decode, "block int, shard int, doc_id long, within long, n_tokens long, ids binary")
    return docs.join(small(_shard_starts(stored)), ["block", "shard"]).select(
        "doc_id", (F.col("within") + F.col("before")).alias("start"), "n_tokens", "ids")


def _shard_starts(stored: DataFrame) -> DataFrame:
    """Ids before each shard, one short row per shard."""
    sizes = stored.select("block", "shard", F.col("n_ids").alias("n"))
    blocks = sizes.groupBy("block").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("block_start"))
    inside = Window.partitionBy("block").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return (sizes.withColumn("inside", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(starts, "block")
            .select("block", "shard", (F.col("inside") + F.col("block_start")).alias("before")))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents, read the files back and describe each document from them."""
    path = job_folder(spark, "token_ids")
    write_ids(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"), path)
    return read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
