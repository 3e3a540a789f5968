"""Text expressions: cleaning, tokens, commodity and ticker mentions.

All are native Spark expressions (regex functions and higher-order array
functions), so they run inside the JVM next to the scan with no Python worker.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tag: '<' up to the next '>' with no newline in between. Java's '.' would
# also stop at '\r', which a tag may contain, so the class names only '\n'.
TAG_PATTERN = r"<[^>\n]*>"

# White space as Python's str.split() sees it: ASCII controls \t..\r, the
# separators \x1c..\x1f, space, NEL, no-break space and the Unicode spaces.
WHITESPACE_PATTERN = (
    r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
)

# A token: a maximal run of Unicode letters, digits and underscore.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"

# A ticker candidate: a whole token of 2 to 5 ASCII capitals.
TICKER_PATTERN = r"^[A-Z]{2,5}$"

# Commodity keywords, matched as substrings of the lower-cased text, reported
# in this order.
COMMODITY_KEYWORDS = (
    "gold", "silver", "copper", "oil", "crude", "natural gas",
    "wheat", "corn", "soybeans", "coffee", "sugar", "cotton",
)

# A longer keyword list that also names platinum-group and base metals.
EXTENDED_COMMODITY_KEYWORDS = COMMODITY_KEYWORDS + ("platinum", "palladium", "aluminum")

# Capitalised words that look like tickers but are ordinary English.
TICKER_STOP_WORDS = ("THE", "AND", "FOR", "ARE", "BUT", "NOT", "YOU", "ALL")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: Column | str) -> Column:
    """Remove tags, collapse white space runs to one space and trim.

    NULL and empty input give "". Entities such as ``&amp;`` stay as written.
    """
    no_tags = F.regexp_replace(F.coalesce(_col(text), F.lit("")), TAG_PATTERN, "")
    return F.trim(F.regexp_replace(no_tags, WHITESPACE_PATTERN, " "))


def joined_text(*cols: Column | str) -> Column:
    """The fields joined with single spaces, NULL read as empty."""
    return F.concat_ws(" ", *[F.coalesce(_col(c), F.lit("")) for c in cols])


def tokens(text: Column | str, pattern: str = TOKEN_PATTERN) -> Column:
    """All tokens of ``text`` in order (NULL text gives an empty array)."""
    return F.coalesce(F.regexp_extract_all(_col(text), F.lit(pattern), 0),
                      F.array().cast("array<string>"))


def commodities(text: Column | str,
                keywords: Sequence[str] = COMMODITY_KEYWORDS,
                whole_word: bool = False) -> Column:
    """Keywords occurring in the lower-cased text, once each, in keyword order.

    Substring matching is the default, so "Goldman" mentions gold. With
    ``whole_word`` a keyword must stand between non-word characters.
    """
    lowered = F.lower(_col(text))
    # One conditional per keyword, then drop the misses: no lambda, so code
    # generation evaluates the lower-cased text once per row.
    if whole_word:
        hits = [F.when(lowered.rlike(r"(?<![\p{L}\p{N}_])" + re.escape(k) + r"(?![\p{L}\p{N}_])"), F.lit(k))
                for k in keywords]
    else:
        hits = [F.when(F.instr(lowered, k) > 0, F.lit(k)) for k in keywords]
    return F.array_compact(F.array(*hits))


def tickers(text: Column | str, stop_words: Sequence[str] = TICKER_STOP_WORDS) -> Column:
    """Distinct ticker-like tokens (2 to 5 capitals A-Z), minus stop words, sorted."""
    candidates = F.filter(tokens(text), lambda t: t.rlike(TICKER_PATTERN))
    stop = F.array(*[F.lit(w) for w in stop_words]).cast("array<string>")
    return F.array_sort(F.array_except(candidates, stop))
