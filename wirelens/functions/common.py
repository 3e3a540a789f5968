"""Small shared column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wirelens.functions.text import WHITESPACE_PATTERN

_EDGE_WS = f"^{WHITESPACE_PATTERN}|{WHITESPACE_PATTERN}$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (not only ASCII spaces)."""
    return F.regexp_replace(col_(c), _EDGE_WS, "")


def is_blank(c: Column | str) -> Column:
    """True for NULL or text that is empty after stripping white space."""
    return F.coalesce(strip_ws(c) == "", F.lit(True))


def day_number(d: Column | str) -> Column:
    """Days since 1970-01-01, for calendar-day window ranges."""
    return F.unix_date(col_(d))


def pairs_of_sorted(arr: Column | str) -> Column:
    """All (a, b) with a before b in a sorted, distinct array, as structs."""
    a = col_(arr)
    return F.flatten(F.transform(a, lambda x, i: F.transform(
        F.slice(a, i + 2, F.greatest(F.size(a) - i - 1, F.lit(0))),
        lambda y: F.struct(x.alias("a"), y.alias("b")))))
