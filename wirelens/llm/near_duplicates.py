"""Near-duplicate documents: an exact Jaccard join on word shingles by grouped prefixes.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 0.75. The join finds every link's component without
comparing all pairs:

1. Documents with equal sets become one node.
2. Each node sends the lowest part of its shingles, by hash, to meet equal ones.
   A node with too few shared shingles there can't have a partner and is done.
3. The shingles that the remaining nodes share are ordered from rare to common. Partners must agree on one
   of the first few, the prefix. Passages that many documents share come last and
   rarely count.
4. Nodes with equal prefix, size and number of shared shingles form one group.
   Members are verified on their whole sets, first against a few nodes per meeting place.
5. Then nodes are paired only where different components still meet; pairs within a
   component would change nothing. At each meeting place, those outside its largest component
   look for partners, so a large component is never paired with itself.
6. What two nodes can still share from their meeting place on, and a bitmap of each set,
   bound their overlap. Those who pass are verified one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirelens.llm.columns import BROADCAST_ROWS, small
from wirelens.llm.components import components
from wirelens.llm.word_hashes import mix, shingle_hashes, word_hashes
from wirelens.session import work_root
from wirelens.sources.tables import read_table



class Likeness(NamedTuple):
    """When two texts count as near duplicates."""

    width: int = 5  # words of a shingle
    percent: int = 75  # least similarity


EXTRA = 10  # percent of a set sent beyond the plain prefix, so that more than one shingle must be shared
STARS = 5  # nodes that each gathering of similar documents is first compared with
ROUNDS = 2  # such comparisons before the remaining pairs are verified one by one
MARKS = 32  # most 64-bit words of the bitmap that bounds the overlap of two sets


def shingle_set(text: str | None, width: int = Likeness().width) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    hashes = np.sort(shingle_hashes(word_hashes((text or "").encode("utf-8", "surrogatepass")), width))
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])] if len(hashes) else hashes


def _node(shingles: np.ndarray) -> int:
    """One 64-bit key per distinct set."""
    return int(mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64).astype(np.int64)) if len(shingles) else 0


def _sizes(batches: Iterator[pa.RecordBatch], like: Likeness) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(t, like.width) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                                          pa.array([_node(s) for s in sets], pa.int64())], ["doc_id", "n", "node"])


def _needed(n, like: Likeness):
    """Overlap that a set of ``n`` shingles needs at least with any partner, such as ceil(0.75 n)."""
    return (like.percent * n + 99) // 100


def _spare(n):
    """Shared shingles that are certain among the lowest ones of a set of ``n`` and its partner."""
    return EXTRA * n // 100 + 1


def _lowest(batches: Iterator[pa.RecordBatch], shift: int, like: Likeness) -> Iterator[pa.RecordBatch]:
    """The lowest shingles of each set not yet met in this partition."""
    seen: set[int] = set()
    for batch in batches:
        nodes, tokens = [], []
        for text in batch.column("text").to_pylist():
            shingles = shingle_set(text, like.width)
            node, n = _node(shingles), len(shingles)
            if n and node not in seen:
                if len(seen) < 1_000_000:  # more copies would only cost time
                    seen.add(node)
                tokens.append(shingles[:min(n, n - _needed(n, like) + _spare(n))] >> np.uint64(shift))
                nodes.append(np.full(len(tokens[-1]), node))
        if nodes:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(tokens).astype(np.int64)),
                                              pa.array(np.concatenate(nodes))], ["token", "node"])


def _width(shingles: int, sets: int) -> int:
    """Words of the bitmaps for ``sets`` sets with so many ``shingles`` in all: about three bits per shingle of a usual set."""
    return min(MARKS, 1 << (shingles // max(sets, 1) // 24).bit_length())


def _marks(shingles: np.ndarray, width: int) -> np.ndarray:
    """A bitmap of ``width`` words whose bits tell if an odd number of shingles fall on them.

    Shingles that two sets share cancel out, so their bitmaps differ in at most
    as many bits as the sets differ in shingles.
    """
    odd = np.bincount((shingles % np.uint64(64 * width)).astype(np.int64), minlength=64 * width) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _sets(batches: Iterator[pa.RecordBatch], like: Likeness, width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for i in range(0, len(texts), 500):
            sets = [shingle_set(t, like.width) for t in texts[i:i + 500]]
            yield pa.RecordBatch.from_arrays([pa.array([_node(s) for s in sets], pa.int64()),
                                              pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                                              pa.array([_marks(s, width) for s in sets], pa.list_(pa.int64()))],
                                             ["node", "shingles", "marks"])


def _candidates(docs: DataFrame, nodes: DataFrame, total: int, like: Likeness) -> DataFrame:
    """Nodes that share enough of their lowest shingles with others to have a partner."""
    shift = max(0, 64 - max(total, 1).bit_length() - 20)  # as many bits as keep chance meetings rare
    met = Window.partitionBy("token")
    certain = F.expr(f"{EXTRA} * (({like.percent} * n + 99) div 100) div 100 + 1")
    return (docs.select("text").mapInArrow(lambda b: _lowest(b, shift, like), "token long, node long")
            .withColumns({"least": F.min("node").over(met), "most": F.max("node").over(met)})
            .where("least <> most").groupBy("node").agg(F.count_distinct("token").alias("shared"))
            .join(nodes, "node").where(F.col("shared") >= certain).select("node", "doc_id"))


def _prefixes(sets: DataFrame, like: Likeness) -> DataFrame:
    """``node``, ``n``, ``shared`` and ``prefix``.

    The prefix holds the rarest shared shingles, one of which any partner has too.
    All nodes order their shingles alike. One number holds a shingle's place in that order and its hash.
    """
    rarity = F.shiftleft(F.floor(4 * F.log2("df")), 56)
    needed = F.expr(f"({like.percent} * n + 99) div 100")
    return (sets.select("node", F.size("shingles").alias("n"), F.explode("shingles").alias("token"))
            .withColumn("df", F.count("*").over(Window.partitionBy("token"))).where("df > 1")
            .select("node", "n", rarity.bitwiseOR(F.shiftrightunsigned("token", 8)).alias("token"))
            .groupBy("node", "n").agg(F.sort_array(F.collect_list("token")).alias("s"))
            .where(F.size("s") >= needed)
            .select("node", "n", F.size("s").alias("shared"), F.slice("s", F.lit(1), (F.size("s") - needed + 1).cast("int")).alias("prefix")))


def _places(members: DataFrame, found: DataFrame | None) -> DataFrame:
    """Where nodes of several components meet: one row per node and prefix shingle.

    Before any component is known, the heads stand for their groups.
    """
    columns = ["node", "n", "shared", "component", F.explode("prefix").alias("token")]
    if found is None:
        return members.where("node = head").withColumn("component", F.col("node")).select(*columns)
    rows = _placed(members, found).select(*columns)
    several = rows.groupBy("token").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    return rows.join(several.select("token"), "token", "left_semi")


def _links(found: DataFrame) -> DataFrame:
    """One link per node to its component's least node, which stand for all links found so far."""
    return found.select(F.col("node").alias("a"), F.col("component").alias("b")).where("a <> b")


def _placed(members: DataFrame, found: DataFrame) -> DataFrame:
    """``members`` with the component of each."""
    return members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _rest(placed: DataFrame, marks: DataFrame, like: Likeness) -> DataFrame:
    """Pairs ``a``, ``b`` of nodes of different components that may be similar.

    Two components meet at a shingle, so at least one node of each pair lies outside the largest component there.
    """
    rows = placed.select("node", "n", "shared", "component", F.posexplode("prefix").alias("i", "token")).select(
        "node", "n", "component", "token", (F.col("shared") - F.col("i")).alias("left"))
    largest = (rows.groupBy("token", "component").count().groupBy("token")
               .agg(F.max(F.struct("count", "component")).alias("most"), F.count(F.lit(1)).alias("met"))
               .where("met > 1").select("token", F.col("most.component").alias("home")))
    rows = rows.join(largest, "token").join(marks.drop("n"), "node")
    a, b = (rows.select("token", *[F.col(c).alias(f"{side}_{c}") for c in rows.columns if c != "token"]) for side in "ab")
    # At their first common shingle, two nodes share no more than either has left from there on.
    enough = (100 + like.percent) * F.least("a_left", "b_left") >= like.percent * (F.col("a_n") + F.col("b_n"))
    once = (F.col("b_component") == F.col("b_home")) | (F.col("a_node") < F.col("b_node"))
    return (a.where("a_component <> a_home").join(b, "token")
            .where((F.col("a_component") != F.col("b_component")) & once & _alike(F.col("a_n"), F.col("b_n"), like) & enough & _may_overlap(like))
            .select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct())


def _alike(a: Column, b: Column, like: Likeness) -> Column:
    """Whether two set sizes allow the similarity at all."""
    return (100 * a >= like.percent * b) & (100 * b >= like.percent * a)


def _may_overlap(like: Likeness) -> Column:
    """Whether the bitmaps of nodes ``a`` and ``b`` leave room for enough common shingles."""
    apart = F.aggregate(F.zip_with("a_marks", "b_marks", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    total = F.col("a_n") + F.col("b_n")
    return (100 + like.percent) * (total - apart) >= 2 * like.percent * total


def _close(pairs: DataFrame, marks: DataFrame, like: Likeness) -> DataFrame:
    """The pairs ``a``, ``b`` that may be similar by their bitmaps."""
    for side in "ab":
        pairs = pairs.join(marks.select(*[F.col(c).alias(side if c == "node" else f"{side}_{c}") for c in marks.columns]), side)
    return pairs.where(_alike(F.col("a_n"), F.col("b_n"), like) & _may_overlap(like)).select("a", "b")


def _verified(pairs: DataFrame, sets: DataFrame, like: Likeness) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole sets are similar enough. Only their sets are shuffled if the pairs are few."""
    pairs = pairs.checkpoint()
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    if ends.count() <= BROADCAST_ROWS:
        sets = sets.join(F.broadcast(ends), "node", "left_semi")
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return pairs.join(one, "a").join(other, "b").where(
        100 * both >= like.percent * (F.size("x") + F.size("y") - both)).select("a", "b")


def similar_components(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the least ``doc_id`` reachable over links. A text without
    words, or a null one, links with nothing and keeps its own id. Rows that
    repeat an id are separate documents; a null id is never a component's id
    unless all its rows have none.
    """
    work_root(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    sized = docs.mapInArrow(lambda b: _sizes(b, like), "doc_id long, n long, node long").checkpoint()
    nodes = sized.where("n > 0").groupBy("node").agg(F.first("n").alias("n"), F.min("doc_id").alias("doc_id"))
    total, filled = sized.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    width = _width(total, filled)
    wanted = _candidates(docs, nodes, total, like).checkpoint()
    sets = (docs.join(small(wanted.select("doc_id").distinct()), "doc_id", "left_semi")
            .mapInArrow(lambda b: _sets(b, like, width), "node long, shingles array<long>, marks array<long>")
            .join(wanted.select("node"), "node", "left_semi").dropDuplicates(["node"]).checkpoint())
    grouped = Window.partitionBy("n", "shared", "key")
    members = (_prefixes(sets, like).withColumn("key", F.xxhash64("prefix"))
               .withColumn("head", F.min("node").over(grouped)).drop("key").checkpoint())

    # Each group's members against its head, then gatherings against a few of their nodes.
    marks = sets.select("node", F.size("shingles").alias("n"), "marks")
    links = _verified(members.select(F.col("node").alias("a"), F.col("head").alias("b")).where("a <> b"), sets, like)
    found = None
    for seed in range(ROUNDS):
        if seed:
            found = components(links)
            links = _links(found)
        placed = _places(members, found)
        # Later, the node with the fewest shingles of its own comes first: edited copies are closest to their common source.
        own = F.col("n") - F.col("shared") if seed else F.lit(0)
        chance = F.struct(own, F.xxhash64("node", F.pmod("token", F.lit(STARS)), F.lit(seed)))
        stars = (placed.withColumn("to", F.min(F.struct(chance, "node", "n", "component")).over(Window.partitionBy("token")))
                 .where(_alike(F.col("n"), F.col("to.n"), like) & (F.col("component") != F.col("to.component")))
                 .select(F.col("node").alias("a"), F.col("to.node").alias("b")).distinct())
        links = links.unionByName(_verified(_close(stars, marks, like), sets, like)).checkpoint()

    # What still meets across components.
    found = components(links)
    placed = _placed(members, found).checkpoint()
    found = components(_links(found).unionByName(_verified(_rest(placed, marks, like), sets, like)))

    joined = sized.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = joined.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return joined.join(least, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return similar_components(read_table(spark, data_dir, "documents"))
