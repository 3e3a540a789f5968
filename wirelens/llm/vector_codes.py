"""Compress vectors into four one-byte codes, one per quarter of the vector.

Each quarter has a codebook of up to 256 entries, refined in four rounds from all
vectors. All arithmetic is on whole numbers, so results don't depend on how rows are
spread over tasks.

The nearest entry is searched in a geometric near-neighbour access tree. Each
node holds a few split points, and for each pair of a split point and a child the range
of distances between them. A query that measures its distances to the split
points can rule out children whose ranges are too far from them by the triangle inequality.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelens.llm.columns import small
from wirelens.session import work_root
from wirelens.sources.tables import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024  # components become whole numbers of this fraction
SPLITS = 16  # split points of a node
LEAF = 32  # entries that are compared one by one
SLACK = 1e-9  # relative widening of every bound, far above the rounding of square roots


def squared_distances(queries: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows of whole numbers.

    Products of matrices are exact in floating point while all sums stay below 2**53.
    """
    top = max(np.abs(queries).max(initial=0), np.abs(entries).max(initial=0))
    if 4 * int(top) ** 2 * max(1, queries.shape[1]) < 1 << 53:
        q, e = queries.astype(float), entries.astype(float)
        return ((q * q).sum(1)[:, None] - 2 * q @ e.T + (e * e).sum(1)).astype(np.int64)
    if 4 * int(top) ** 2 * queries.shape[1] >= 1 << 63:
        raise ValueError("components are too large for squared distances of 64 bits")
    return np.stack([((queries - e) ** 2).sum(1) for e in entries], 1)


@dataclass
class Node:
    """Split points, their ranges of distances to each child's entries, and the children."""

    splits: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: list[Node | None]


def build(entries: np.ndarray, chosen: np.ndarray) -> Node | None:
    """The tree over the ``chosen`` entries, given in ascending order."""
    if not len(chosen):
        return None
    if len(chosen) <= LEAF:
        return Node(chosen, np.empty(0), np.empty(0), [])
    splits = [0]
    nearest = squared_distances(entries[chosen], entries[chosen[:1]])[:, 0]
    while len(splits) < SPLITS and nearest.max() > 0:  # each next split point lies farthest from the others
        splits.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared_distances(entries[chosen], entries[chosen[splits[-1:]]])[:, 0])
    if len(splits) < 2:
        return Node(chosen, np.empty(0), np.empty(0), [])  # equal entries
    splits.sort()
    rest = np.delete(chosen, splits)
    apart = squared_distances(entries[rest], entries[chosen[splits]])
    home = apart.argmin(1)
    groups = [home == j for j in range(len(splits))]
    far = np.sqrt(apart)
    low = np.stack([far[g].min(0, initial=np.inf) for g in groups], 1) * (1 - SLACK)
    high = np.stack([far[g].max(0, initial=0) for g in groups], 1) * (1 + SLACK)
    return Node(chosen[splits], low, high, [build(entries, rest[g]) for g in groups])


class NearestEntry:
    """Finds the nearest entry of a codebook for many queries at once."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.root = build(entries, np.arange(len(entries)))

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of the nearest entry; of equally near ones, the lowest index."""
        best = np.full(len(queries), np.iinfo(np.int64).max)
        code = np.full(len(queries), len(self.entries))
        if len(queries):
            self._visit(self.root, queries, np.arange(len(queries)), best, code)
        return code, best

    def _visit(self, node: Node, queries: np.ndarray, rows: np.ndarray, best: np.ndarray, code: np.ndarray) -> None:
        squares = squared_distances(queries[rows], self.entries[node.splits])
        home = squares.argmin(1)  # split points are in ascending order, so the first of equally near ones is the lowest
        least, index = squares[np.arange(len(rows)), home], node.splits[home]
        nearer = (least < best[rows]) | ((least == best[rows]) & (index < code[rows]))  # whole numbers decide
        best[rows[nearer]], code[rows[nearer]] = least[nearer], index[nearer]
        if not node.children:
            return
        far = np.sqrt(squares)
        for at_home in (True, False):  # the child around the nearest split point first: it narrows the search
            for j, child in enumerate(node.children):
                if child is None:
                    continue
                reach = np.sqrt(best[rows])[:, None]
                ruled_out = ((far * (1 - SLACK) - reach * (1 + SLACK) > node.high[:, j])
                             | ((far + reach) * (1 + SLACK) < node.low[:, j])).any(1)
                inside = rows[((home == j) == at_home) & ~ruled_out]
                if len(inside):
                    self._visit(child, queries, inside, best, code)


def _whole_parts(batch: pa.RecordBatch, size: int) -> np.ndarray:
    """The vectors of a batch as whole numbers: row, part, position within the part."""
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(values * SCALE).astype(np.int64).reshape(batch.num_rows, PARTS, size)


def kept_vectors(vectors: DataFrame, vector: str = "embedding") -> tuple[DataFrame, int]:
    """``vec_id``, ``label`` and ``vector`` of the usable rows, and the length of a quarter.

    Vectors that are null or hold null or non-finite components are dropped. So are
    those of any other length than the most frequent one that can be quartered.
    """
    rows = vectors.select("vec_id", "label", F.col(vector).alias("vector")).where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().where(f"n > 0 and n % {PARTS} = 0")
    usual = lengths.orderBy(F.desc("count"), "n").first()
    n = usual.n if usual else 0
    return rows.where(F.size("vector") == F.lit(n or None)), n // PARTS


def _sums(kept: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """Per part and entry, how many vectors are nearest to it and the sums of their components."""
    size = books[0].shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [NearestEntry(b) for b in books]
        count = np.zeros((PARTS, len(books[0])), np.int64)
        total = np.zeros((PARTS, len(books[0]), size), np.int64)
        for batch in batches:
            whole = _whole_parts(batch, size)
            for p in range(PARTS):
                code, _ = trees[p].search(whole[:, p])
                np.add.at(total[p], code, whole[:, p])
                count[p] += np.bincount(code, minlength=count.shape[1])
        part, entry = count.nonzero()
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(count[part, entry]),
                                          *[pa.array(total[part, entry, i]) for i in range(size)]],
                                         ["part", "entry", "n", *[f"s{i}" for i in range(size)]])

    columns = ["n", *[f"s{i}" for i in range(size)]]
    return kept.select("vector").mapInArrow(add_up, "part long, entry long, " + ", ".join(f"{c} long" for c in columns)) \
        .groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in columns])


def train_codebooks(kept: DataFrame, size: int) -> list[np.ndarray]:
    """One codebook per part, from the vectors with the smallest ids and refined over all vectors.

    Only entries and their sums reach the driver, at most 1,024 rows a round.
    """
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(ENTRIES).collect()
    start = np.floor(np.array([r.vector for r in first], float) * SCALE).astype(np.int64).reshape(len(first), PARTS, size)
    books = [start[:, p] for p in range(PARTS)]
    for _ in range(ROUNDS if len(start) else 0):
        books = [b.copy() for b in books]
        for part, entry, n, *sums in _sums(kept, books).collect():
            books[part][entry] = np.array(sums) // n
    return books


def encode(kept: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits per part) and ``error``, the squared distance to the entries."""
    size = books[0].shape[1]

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [NearestEntry(b) for b in books]
        for batch in batches:
            whole = _whole_parts(batch, size)
            found = [tree.search(whole[:, p]) for p, tree in enumerate(trees)]
            text = np.stack([c for c, _ in found], 1).astype(np.uint8).tobytes().hex()
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id"), batch.column("label"),
                pa.array([text[i:i + 2 * PARTS] for i in range(0, len(text), 2 * PARTS)], pa.string()),
                pa.array(sum(d for _, d in found), pa.int64())], ["vec_id", "label", "code", "error"])

    types = {f.name: f.dataType.simpleString() for f in kept.schema}
    return kept.mapInArrow(codes, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long")


def decode(code: str, books: list[np.ndarray]) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[int(code[2 * p:2 * p + 2], 16)] for p, book in enumerate(books)]) / SCALE


def compress(vectors: DataFrame) -> DataFrame:
    """Codes of all usable vectors, with the error of each and of its label.

    Returns ``vec_id``, ``code``, ``error``, ``label_error`` (summed over equal labels, nulls together)
    and ``codebooks_sha256``, a digest of the final entries. Rows that repeat an id are
    separate vectors. An empty table gives no rows.
    """
    work_root(vectors.sparkSession)
    kept, size = kept_vectors(vectors)
    books = train_codebooks(kept, size)
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()
    coded = encode(kept, books).checkpoint()
    errors = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(small(errors), F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings."""
    return compress(read_table(spark, data_dir, "embeddings", spread=True))
