"""How much each cleaning filter removes, alone and together with the others.

Filters overlap: a document that one of them drops may fail others too, so the
order decides which filter gets the credit. This audit needs one pass over the
texts. It counts the documents of each part by the set of filters they fail.
From these at most 32 counts follow the documents that any coalition of filters
removes, and from those every step of every order.

A filter's fair share of the removals is its Shapley value. It comes from Hart and
Mas-Colell's potential: the potential of a coalition is what it removes plus the
potentials of the coalitions with one filter less, divided by its size. A filter's
share is what the grand coalition's potential loses without that filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelens.llm.columns import let, small, words
from wirelens.session import work_root
from wirelens.sources.tables import read_table

FILTERS = "ABCDE"  # too short, repetitive, many capitals, markup signs, copy of another document
COPY = 1 << FILTERS.index("E")
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failed_filters(text: Column) -> Column:
    """The filters that a text fails by itself, one bit each; copies are not looked for."""
    def bits(found: Column) -> Column:
        n, distinct = F.size(found), F.size(F.array_distinct(found))
        return (F.when(n < 50, 1).otherwise(0) + F.when(100 * distinct < 65 * n, 2).otherwise(0)
                + F.when(100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text), 4).otherwise(0)
                + F.when(text.rlike("[#$%&*|]"), 8).otherwise(0))

    return let(words(text), bits)


def tally(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``fails`` (a set of filters, as bits), ``n``, ``good`` and ``toxic``: documents per part and set.

    ``part`` is the source, empty for a null one. A null text counts as empty. A text is a copy if a
    smaller ``doc_id`` has the same one anywhere in the table; of rows that repeat both
    id and text, all but one are copies, and a null id counts as the smallest.
    A document is good or toxic if any label row of its id says so.
    """
    work_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    marked = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False)).cast("int")).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False)).cast("int")).alias("toxic"))
    judged = (docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), failed_filters(text).alias("fails"),
                          F.unhex(F.sha2(text, 256)).alias("digest"))
              .join(small(marked), "doc_id", "left").fillna(0, ["good", "toxic"]).checkpoint())
    # All rows count as copies at first; then the first row of each text is moved back.
    first = judged.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "fails", "good", "toxic")).alias("r")).select("r.*")
    moves = (judged.select("*", F.lit(1).alias("n"), F.lit(True).alias("copy")).drop("digest")
             .unionByName(first.select("*", F.explode(F.array(F.struct(F.lit(-1).alias("n"), F.lit(True).alias("copy")),
                                                              F.struct(F.lit(1).alias("n"), F.lit(False).alias("copy"))))
                                       .alias("m")).select("*", "m.*").drop("m")))
    return moves.groupBy("part", (F.col("fails") + F.when(F.col("copy"), COPY).otherwise(0)).alias("fails")).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def coalition_removals(counts: dict[int, int], filters: int) -> list[int]:
    """How many documents each coalition of filters removes, from counts per set of failed filters."""
    return [sum(n for fails, n in counts.items() if fails & team) for team in range(1 << filters)]


def potentials(removed: list[int], filters: int) -> list[int]:
    """The potential of every coalition, times ``filters!`` so that it stays whole."""
    found = [0] * len(removed)
    for team in range(1, len(removed)):
        less = sum(found[team ^ (1 << i)] for i in range(filters) if team >> i & 1)
        found[team] = (factorial(filters) * removed[team] + less) // team.bit_count()
    return found


def steps(sets: list[dict]) -> Iterator[tuple]:
    """Every order and step of one part: ``filter_order``, ``step`` and the ``COUNTS``."""
    size = len(FILTERS)
    everything = (1 << size) - 1
    total = sum(s["n"] for s in sets)
    removed, good, toxic = (coalition_removals({s["fails"]: s[c] for s in sets}, size) for c in ("n", "good", "toxic"))
    potential = potentials(removed, size)
    for order in permutations(range(size)):
        before = 0
        for step, i in enumerate(order, 1):
            now = before | 1 << i
            here = removed[now] - removed[before]
            yield ("".join(FILTERS[j] for j in order), step, total - removed[now], here, removed[1 << i] - here,
                   removed[everything] - removed[everything ^ 1 << i], good[now] - good[before],
                   toxic[now] - toxic[before], potential[everything] - potential[everything ^ 1 << i])
            before = now


def _steps_of_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch.to_pylist():
            rows = [(part["part"], *row) for row in steps(part["sets"])]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string() if i < 2 else pa.int32() if i == 2 else pa.int64())
                                              for i, c in enumerate(zip(*rows))], ["part", "filter_order", "step", *COUNTS])


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, zeros included.

    ``kept`` are left after the step and ``removed`` fall in it. ``redundant`` fail
    the step's filter but fell before; ``unique_fails`` fail no other. ``good_lost`` and
    ``toxic_lost`` are labelled documents among the removed. ``shapley`` sums the
    filter's removals over all orders. An empty table has no parts and no rows.
    """
    parts = tally(docs, labels).groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("sets"))
    return parts.mapInArrow(_steps_of_parts, "part string, filter_order string, step int, "
                            + ", ".join(f"{c} long" for c in COUNTS))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of the five filters over all documents, per source."""
    return audit(read_table(spark, data_dir, "documents", spread=True), read_table(spark, data_dir, "labels"))
