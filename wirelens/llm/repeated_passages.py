"""Remove passages of 200 bytes or more that occur anywhere else in a corpus.

A byte goes if it lies in a 200-byte string that starts at another place too. Sorting
the suffixes at every byte would need many times the corpus in space, so only some
are kept: each 200-byte window picks an anchor, the short string in it with the least hash.
Equal windows pick equal anchors, so no repeat is missed.

1. The windows that pick the same anchor form one slice. The suffix array of a
   batch of texts holds its slices, sorted by the hashes of anchor and slice. They aren't
   in alphabetical order, but equal ones lie side by side, which is all the search needs.
2. Each task keeps a family of such arrays whose sizes at least double. A new
   batch is searched in all of them and becomes the smallest one; arrays of equal size are merged.
   So a task knows at once what it has met before, and a passage that very many
   documents share leaves it only a few times.
3. A sorted shuffle brings the arrays of all tasks together. A slice that occurs
   twice is repeated as a whole. Slices that share only the anchor may still share some windows.
   These go through the same steps again with longer anchors, and so with fewer windows to
   a slice. The last anchors are whole windows, which leaves nothing open.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirelens.llm.columns import BROADCAST_ROWS
from wirelens.llm.word_hashes import mix, power_tables
from wirelens.session import work_root
from wirelens.sources.tables import read_table

LENGTH = 200  # bytes of a string that counts as repeated
ANCHORS = (32, 176, LENGTH)  # bytes that stand for a window, in each pass
STRETCH = 1 << 20  # bytes of text that form a batch; longer texts are cut, with an overlap
PLACE = np.uint64((1 << 22) - 1)  # the bits that hold a position within a batch

_BYTE = np.random.Generator(np.random.PCG64(20240301)).integers(1, 2**63, 256, dtype=np.uint64)
RUNS = "array<struct<start: long, end: long>>"
ENTRIES = ("meet long, anchor long, slice long, id long, mark long, at long, n long, again boolean, mixed boolean")


class ArrayFamily:
    """Sorted arrays of keys with a small value each, every one at least twice as long as the next."""

    def __init__(self) -> None:
        self.arrays: list[tuple[np.ndarray, np.ndarray]] = []

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The latest value of each of the sorted ``keys``; 0 for new ones."""
        found = np.zeros(len(keys), np.int8)
        for held, values in reversed(self.arrays):
            at = np.minimum(np.searchsorted(held, keys), len(held) - 1)
            found = np.where((found == 0) & (held[at] == keys), values[at], found)
        return found

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Take in sorted distinct ``keys`` as a new array, then merge arrays of about equal size."""
        if len(keys):
            self.arrays.append((keys, values.astype(np.int8)))
        while len(self.arrays) > 1 and len(self.arrays[-2][0]) < 2 * len(self.arrays[-1][0]):
            (new, new_values), (old, old_values) = self.arrays.pop(), self.arrays.pop()
            keys = np.concatenate([new, old])
            order = np.argsort(keys, kind="stable")  # a newer value lies before an older one
            keys = keys[order]
            first = np.concatenate([[True], keys[1:] != keys[:-1]])
            self.arrays.append((keys[first], np.concatenate([new_values, old_values])[order][first]))


class Stretches:
    """Texts joined into batches of bounded size, with hashes of any part of them."""

    def __init__(self, pieces: list[bytes], owners: list[tuple]):
        self.data = np.frombuffer(b"".join(pieces), np.uint8)
        lengths = np.array([len(p) for p in pieces])
        self.starts = np.cumsum(lengths) - lengths
        self.owners = np.array(owners, np.int64).reshape(len(pieces), 3)  # id, mark, position in the text
        powers, self._inverses = power_tables(len(self.data) + 1)
        self._sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE[self.data] * powers[:len(self.data)], out=self._sums[1:])
        inside = np.zeros(len(self.data) + 1, np.int8)
        inside[self.starts] += 1
        inside[self.starts + lengths - LENGTH + 1] -= 1
        self.windows = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverses[start] + (end - start).astype(np.uint64))

    def slices(self, size: int) -> tuple[np.ndarray, ...]:
        """Anchor hash, slice hash, start and number of windows of each slice, with anchors of ``size`` bytes."""
        at = np.arange(len(self.data) - size + 1)
        anchors = self.hashes(at, at + size)
        least = (anchors & ~PLACE) | at.astype(np.uint64)
        width, whole = 1, LENGTH - size + 1
        while 2 * width <= whole:  # the least of twice as many anchors each time
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        chosen = np.minimum(least[self.windows], least[self.windows + whole - width]) & PLACE
        first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
        n = np.diff(np.append(first, len(chosen)))
        start = self.windows[first]
        return anchors[chosen[first].astype(np.int64)], self.hashes(start, start + n + LENGTH - 1), start, n

    def owner(self, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Id, mark and position within the text for positions of the batch."""
        piece = np.searchsorted(self.starts, start, "right") - 1
        return self.owners[piece, 0], self.owners[piece, 1], self.owners[piece, 2] + start - self.starts[piece]


def _stretches(texts: Iterator[tuple[int, int, int, bytes]]) -> Iterator[Stretches]:
    """Batches of the texts that hold a window at all. Each text comes with its id, mark and position."""
    pieces, owners, size = [], [], 0
    for id_, mark, offset, text in texts:
        for at in range(0, len(text) - LENGTH + 1, STRETCH):
            pieces.append(text[at:at + STRETCH + LENGTH - 1])
            owners.append((id_, mark, offset + at))
            size += len(pieces[-1])
            if size >= STRETCH:
                yield Stretches(pieces, owners)
                pieces, owners, size = [], [], 0
    if pieces:
        yield Stretches(pieces, owners)


class Meetings:
    """Decides where the entries of a task meet those of others.

    The first two entries of each slice leave the task; later ones are known to be
    repeated and need to meet nobody. The first two slices of each anchor meet at the anchor, which
    shows there that it has several. Further ones meet at their own hash.
    """

    def __init__(self) -> None:
        self.slices, self.anchors = ArrayFamily(), ArrayFamily()

    def entries(self, anchor: np.ndarray, part: np.ndarray, start: np.ndarray, n: np.ndarray,
                batch: Stretches) -> pa.RecordBatch:
        order = np.lexsort((part, anchor))
        anchor, part, start, n = anchor[order], part[order], start[order], n[order]
        new_part = np.concatenate([[True], (part[1:] != part[:-1]) | (anchor[1:] != anchor[:-1])])
        at = np.flatnonzero(new_part)
        parts, homes = part[at], anchor[at]
        by_part = np.argsort(parts, kind="stable")
        known = np.zeros(len(at), np.int8)
        known[by_part] = self.slices.find(parts[by_part])  # 2 or more once met, 4 or more once met twice; odd: at the anchor
        new_home = np.concatenate([[True], homes[1:] != homes[:-1]])
        first = np.flatnonzero(new_home)
        home = np.cumsum(new_home) - 1
        before = self.anchors.find(homes[first])
        fresh = np.cumsum(known == 0)
        rank = fresh - 1 - (fresh - (known == 0))[first][home]  # among the new slices of its anchor
        at_anchor = np.where(known > 0, known % 2 == 1, before[home] + rank < 2)
        counts = np.diff(np.append(at, len(part)))
        met = np.minimum(known // 2 + counts, 2)
        keys, values = parts[by_part], (2 * met + at_anchor)[by_part]
        only = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
        self.slices.add(keys[only], values[only])
        self.anchors.add(homes[first], np.minimum(2, before + np.bincount(home, known == 0)))
        group = np.cumsum(new_part) - 1
        again = (known // 2)[group] + np.arange(len(part)) - at[group] >= 2
        own = mix(start.astype(np.uint64) ^ part)
        meet = np.where(again, own, np.where(at_anchor[group], anchor, part))
        columns = [x.view(np.int64) for x in (meet, anchor, part)] + [*batch.owner(start), n]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(again), pa.array(~at_anchor[group] & ~again)],
                                          [c.split()[0] for c in ENTRIES.split(", ")])


def _merged(batches: Iterator[pa.RecordBatch], gap: int) -> Iterator[pa.RecordBatch]:
    """Per text, the runs of bytes that its ``places`` cover; windows up to ``gap`` apart share a run."""
    for batch in batches:
        lists = batch.column("places")
        row = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
        at, n = (lists.flatten().field(c).to_numpy() for c in ("at", "n"))
        at = at + (row << 40)  # texts stay apart
        order = np.argsort(at, kind="stable")
        end = np.maximum.accumulate((at + n)[order])
        first = np.flatnonzero(np.concatenate([[True], at[order][1:] > end[:-1] + gap]))
        last = np.append(first[1:], len(end)) - 1
        runs = pa.StructArray.from_arrays([pa.array(x & ((1 << 40) - 1)) for x in (at[order][first], end[last] + LENGTH - 1)],
                                          ["start", "end"])
        offsets = np.concatenate([[0], np.cumsum(np.bincount(row[order][first], minlength=batch.num_rows))])
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("mark"),
                                          pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs)], ["id", "mark", "runs"])


def _slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The slices of whole texts or, if there are ``runs``, of these parts only."""
    def texts() -> Iterator[tuple[int, int, int, bytes]]:
        for b in batches:
            runs = b.column("runs").to_pylist() if "runs" in b.schema.names else [[{"start": 0, "end": None}]] * b.num_rows
            for id_, mark, text, parts in zip(*[b.column(c).to_pylist() for c in ("id", "mark", "text")], runs):
                for part in parts:
                    yield id_, mark, part["start"], text[part["start"]:part["end"]]

    meetings = Meetings()
    for batch in _stretches(texts()):
        yield meetings.entries(*batch.slices(size), batch)


def _met(entries: DataFrame) -> DataFrame:
    """``id``, ``mark``, ``at``, ``n``; whether the slice is ``again`` elsewhere; whether it is to be ``compared`` in smaller slices."""
    same = Window.partitionBy("meet", "anchor", "slice").orderBy("id", "mark", "at")
    others = Window.partitionBy("meet", "anchor")
    return (entries.repartition("meet")
            .withColumns({"rank": F.row_number().over(same), "next": F.lead("at").over(same)})
            .withColumns({"low": F.min("slice").over(others), "high": F.max("slice").over(others)})
            .select("id", "mark", "at", "n", (F.col("again") | (F.col("rank") > 1) | F.col("next").isNotNull()).alias("again"),
                    ((F.col("mixed") | (F.col("low") != F.col("high"))) & (F.col("rank") == 1)).alias("compared"))
            .where("again or compared"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its ``runs``."""
    for batch in batches:
        texts, runs = batch.column("text").to_pylist(), batch.column("runs").to_pylist()
        edges = [[0, *(x for run in found for x in (run["start"], run["end"])), None] for found in runs]
        kept = [b"".join(text[a:b] for a, b in zip(at[::2], at[1::2])) for text, at in zip(texts, edges)]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()), batch.column("runs"),
            pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])


def _runs(places: DataFrame, gap: int) -> DataFrame:
    """``id``, ``mark`` and merged ``runs`` per text, marked for broadcast if all runs together are few."""
    runs = (places.groupBy("id", "mark").agg(F.collect_list(F.struct("at", "n")).alias("places"))
            .mapInArrow(partial(_merged, gap=gap), f"id long, mark long, runs {RUNS}").checkpoint())
    held = runs.agg(F.sum(F.size("runs") + 1)).first()[0] or 0
    return F.broadcast(runs) if held <= BROADCAST_ROWS else runs


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``spans`` (removed runs of bytes, end exclusive) and ``kept`` for every row.

    Texts are judged as UTF-8 bytes and as they came in: all places of a repeated string
    go, the first included. A null text counts as empty, and texts under 200 bytes stay. Rows
    that repeat an id are separate documents.
    """
    work_root(docs.sparkSession)
    text = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(0)).cast("long").alias("id"), F.xxhash64(text).alias("mark"),
                        text.alias("text"))
    todo, found = texts.select("id", "mark", "text"), []
    for size in ANCHORS:
        found.append(_met(todo.mapInArrow(partial(_slices, size=size), ENTRIES)).checkpoint())
        if size < LENGTH:
            todo = texts.select("id", "mark", "text").join(_runs(found[-1].where("compared"), 0), ["id", "mark"])
    repeated = _runs(reduce(DataFrame.unionByName, found).where("again"), LENGTH - 1)
    return (texts.join(repeated, ["id", "mark"], "left")
            .select("doc_id", "text", F.coalesce("runs", F.array().cast(RUNS)).alias("runs"))
            .mapInArrow(_cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, "
                              f"spans {RUNS}, kept binary"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated passages."""
    return remove_repeats(read_table(spark, data_dir, "documents", spread=True)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
