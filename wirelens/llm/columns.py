"""Column helpers shared by the operators that run on native Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"
BROADCAST_ROWS = 2_000_000  # short rows that may be sent to all executors; more are joined by shuffle


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    The optimizer may copy a column's expression into every place that uses
    it. A lambda's argument can't be copied, so an expensive value such as a
    word list is bound here before several functions read it.
    """
    return F.transform(F.array(value), body)[0]


def in_blocks(items: Column) -> Column:
    """Cut a list of n items, one at least, into about sqrt(n) lists of about sqrt(n) items.

    A fold that appends to a list copies it at every step. Folding each block on its own
    keeps these copies short.
    """
    def cut(xs: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(xs))).cast("int")
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(xs) - 1) / size).cast("int")),
                           lambda i: F.slice(xs, i * size + 1, size))

    return let(items, cut)


def sums_before(numbers: Column) -> Column:
    """For each of one or more integers in a list, the sum of those before it."""
    def running(start: Column, xs: Column) -> Column:
        return F.aggregate(xs, F.array(start), lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)))

    def total(xs: Column) -> Column:
        return F.aggregate(xs, F.lit(0), lambda acc, x: acc + x)

    def joined(both: Column) -> Column:
        return F.flatten(F.transform(both["blocks"], lambda xs, i: F.slice(
            running(F.get(both["starts"], i), xs), 1, F.size(xs))))

    return let(in_blocks(numbers), lambda blocks: let(
        F.struct(blocks.alias("blocks"), running(F.lit(0), F.transform(blocks, total)).alias("starts")), joined))


def words(text: Column) -> Column:
    """The runs of characters that are not ASCII white space."""
    return F.array_remove(F.split(text, SPACE + "+"), "")


def small(rows: DataFrame) -> DataFrame:
    """Mark short ``rows`` for broadcast if a count shows that they are few."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows
