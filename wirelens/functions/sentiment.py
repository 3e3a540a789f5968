"""Lexicon sentiment scoring as native Spark expressions.

The scorer is a lexicon average in the style of Pattern (De Smedt and
Daelemans, JMLR 2012):

1. Lower-case the article text and split it into tokens.
2. Every token that is a scoring lexicon word is a hit (polarity p,
   subjectivity s). A word's scores are the means over its lexicon rows.
3. A word with an intensity is a modifier, not a hit. When the token just
   before a hit is a modifier, p and s are multiplied by its intensity and
   clamped to [-1, 1] and [0, 1].
4. When the token just before the hit, or just before its modifier, is a
   negator, p is multiplied by -0.5.
5. Polarity and subjectivity are the means over hits; no hits give (0, 0).

The lexicon is folded into the plan as a constant hash table, and every article is
scored by a per-row lookup: no explode, no join and no shuffle, whatever the table
size, in batches and in streams. A lexicon above ``MAX_MAP_WORDS`` words, more than
a language has, is scored by a token join instead (``score_by_join``), in batches only.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirelens.functions.text import TOKEN_PATTERN, joined_text, tokens

# Words that flip the polarity of the following hit (or modified hit).
NEGATORS = ("not", "no", "never")
# Labels: above +0.1 is positive, below -0.1 negative, otherwise neutral.
LABEL_THRESHOLD = 0.1
NEGATION_FACTOR = -0.5
# Lexicons up to this many distinct words are folded into the plan.
MAX_MAP_WORDS = 500_000
# Up to this many words the hits are found by one alternation regex.
MAX_REGEX_WORDS = 5_000

LEXICON_ENTRY = "struct<p:double,s:double,f:double>"


def word_scores(lexicon: DataFrame) -> DataFrame:
    """One row per word: mean polarity, mean subjectivity, mean intensity."""
    return (lexicon.where(F.col("word").isNotNull())
            .groupBy(F.lower(F.trim("word")).alias("word"))
            .agg(F.avg("polarity").alias("p"), F.avg("subjectivity").alias("s"),
                 F.avg("intensity").alias("f")))


class CompiledLexicon:
    """A bounded lexicon collected once: per word (polarity, subjectivity, intensity)."""

    def __init__(self, words: dict[str, tuple[float, float, float | None]]):
        self.words = words

    @property
    def scoring(self) -> list[str]:
        return [w for w, (_, _, f) in self.words.items() if f is None]

    @property
    def modifiers(self) -> list[str]:
        return [w for w, (_, _, f) in self.words.items() if f is not None]

    def table_literal(self) -> Column:
        """The lexicon as a constant hash table: an array of small ``map<word, struct<p, s, f>>``.

        Spark searches a map entry by entry, so words are dealt into many short maps by their checksum.
        """
        slots: list[dict] = [{} for _ in range(max(1, len(self.words) // 2))]
        for w, (p, s, f) in self.words.items():
            slots[zlib.crc32(w.encode("utf-8", "surrogatepass")) % len(slots)][w] = {"p": p, "s": s, "f": f}
        # from_json of a literal is constant-folded by Catalyst.
        return F.from_json(F.lit(json.dumps(slots)), f"array<map<string,{LEXICON_ENTRY}>>")


def look_up(table: Column, word: Column) -> Column:
    """The entry of ``word`` in a constant hash table; null if it has none."""
    word = F.coalesce(word, F.lit(""))
    return F.try_element_at(F.get(table, F.pmod(F.crc32(word.cast("binary")), F.size(table)).cast("int")), word)


def compile_lexicon(lexicon: DataFrame, max_words: int = MAX_MAP_WORDS) -> CompiledLexicon | None:
    """Collect the per-word scores, or None when there are more than ``max_words``.

    At most ``max_words + 1`` small rows reach the driver, so the size of what
    is folded into every task is bounded before it is built.
    """
    rows = word_scores(lexicon).limit(max_words + 1).collect()
    if len(rows) > max_words:
        return None
    return CompiledLexicon({r["word"]: (r["p"], r["s"], r["f"]) for r in rows})


def sentiment_label(polarity: Column | str, threshold: float = LABEL_THRESHOLD) -> Column:
    """positive above +threshold, negative below -threshold, otherwise neutral."""
    p = F.col(polarity) if isinstance(polarity, str) else polarity
    return (F.when(p > threshold, F.lit("positive"))
            .when(p < -threshold, F.lit("negative"))
            .otherwise(F.lit("neutral")))


def _clamp(x: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(x, F.lit(lo)), F.lit(hi))


def _shifted(toks: Column, k: int) -> Column:
    """``toks`` shifted right by ``k`` places: element i is token i - k (NULL before 0)."""
    pad = F.array_repeat(F.lit(None).cast("string"), k)
    return F.concat(pad, F.slice(toks, 1, F.greatest(F.size(toks) - k, F.lit(0))))


def _context(lex: Column, word: Column, prev1: Column, prev2: Column) -> Column:
    """One lookup each for a token and its predecessor, kept in a struct.

    Later steps read the struct's fields, so no lookup is repeated when the
    score expressions refer to them several times.
    """
    return F.struct(look_up(lex, word).alias("w"), look_up(lex, prev1).getField("f").alias("f"),
                    prev1.alias("p1"), prev2.alias("p2"))


def _hit_scores(contexts: Column, negators: Sequence[str]) -> Column:
    """Scores (p, s) of hits given their lookup contexts."""
    neg = F.array(*[F.lit(n) for n in negators])

    def score(c: Column) -> Column:
        f = c.getField("f")
        p = c.getField("w").getField("p")
        s = c.getField("w").getField("s")
        p = F.when(f.isNotNull(), _clamp(p * f, -1.0, 1.0)).otherwise(p)
        s = F.when(f.isNotNull(), _clamp(s * f, 0.0, 1.0)).otherwise(s)
        slot = F.when(f.isNotNull(), c.getField("p2")).otherwise(c.getField("p1"))
        negated = F.coalesce(F.array_contains(neg, slot), F.lit(False))
        return F.struct(F.when(negated, p * F.lit(NEGATION_FACTOR)).otherwise(p).alias("p"), s.alias("s"))

    return F.transform(contexts, score)


def score_tokens(toks: Column, lex: Column, negators: Sequence[str] = NEGATORS) -> Column:
    """struct<polarity double, subjectivity double> of a token array.

    Each token is zipped with the two tokens before it, so the per-token
    lambda reads only its own element and the lexicon map (no lookups back
    into the array, which would make scoring quadratic in text length).
    """
    window = F.arrays_zip(toks.alias("t"), _shifted(toks, 1).alias("p1"), _shifted(toks, 2).alias("p2"))
    contexts = F.transform(window, lambda x: _context(lex, x.getField("t"), x.getField("p1"),
                                                      x.getField("p2")))
    hits = F.filter(contexts, lambda c: c.getField("w").isNotNull() & c.getField("w").getField("f").isNull())
    return _mean_of_hits(_hit_scores(hits, negators))


def hit_pattern(scoring: Sequence[str], modifiers: Sequence[str], negators: Sequence[str]) -> str:
    """A regex matching each scoring word with its optional negator and modifier.

    ``(?:NEG sep)? (?:MOD sep)? WORD`` where every part is a whole token. The
    three word sets must be disjoint, so matches never overlap: a match ends at
    a scoring word, and the tokens after it are free for the next match.
    """
    def alt(words: Sequence[str]) -> str:
        return "|".join(re.escape(w) for w in sorted(set(words), key=lambda w: (-len(w), w)))

    tok, sep = r"[\p{L}\p{N}_]", r"[^\p{L}\p{N}_]+"
    parts = [f"(?<!{tok})"]
    if negators:
        parts.append(f"(?:(?:{alt(negators)}){sep})?")
    if modifiers:
        parts.append(f"(?:(?:{alt(modifiers)}){sep})?")
    parts.append(f"(?:{alt(scoring)})(?!{tok})")
    return "".join(parts)


def score_hits(text: Column, lex: Column, pattern: str, negators: Sequence[str] = NEGATORS) -> Column:
    """struct<polarity, subjectivity> from the regex hits of a lower-cased text."""
    matches = F.coalesce(F.regexp_extract_all(text, F.lit(pattern), 0), F.array().cast("array<string>"))
    parts = F.transform(matches, lambda m: F.split(m, r"[^\p{L}\p{N}_]+"))
    contexts = F.transform(parts, lambda t: _context(
        lex, F.element_at(t, -1), F.get(t, F.size(t) - 2), F.get(t, F.size(t) - 3)))
    return _mean_of_hits(_hit_scores(contexts, negators))


def _mean_of_hits(hits: Column) -> Column:
    """struct<polarity, subjectivity>: means over hits, (0, 0) when there are none.

    The division happens in the finish step of the fold, so the hit array is
    built once; referring to the fold's result several times would repeat the
    whole regex-and-lookup pipeline per reference.
    """
    zero = F.struct(F.lit(0.0).alias("p"), F.lit(0.0).alias("s"), F.lit(0).alias("n"))

    def merge(acc: Column, h: Column) -> Column:
        return F.struct((acc.getField("p") + h.getField("p")).alias("p"),
                        (acc.getField("s") + h.getField("s")).alias("s"),
                        (acc.getField("n") + 1).alias("n"))

    def finish(acc: Column) -> Column:
        n = acc.getField("n")
        return F.struct(
            F.when(n > 0, acc.getField("p") / n).otherwise(F.lit(0.0)).alias("polarity"),
            F.when(n > 0, acc.getField("s") / n).otherwise(F.lit(0.0)).alias("subjectivity"))

    return F.aggregate(hits, zero, merge, finish)


def sentiment_text(df_cols: Sequence[str] = ("title", "description", "content")) -> Column:
    """The lower-cased text that sentiment is scored on."""
    return F.lower(joined_text(*df_cols))


def with_sentiment(df: DataFrame, lexicon: DataFrame,
                   text_cols: Sequence[str] = ("title", "description", "content"),
                   negators: Sequence[str] = NEGATORS,
                   method: str = "auto",
                   max_map_words: int = MAX_MAP_WORDS) -> DataFrame:
    """Add sentiment_polarity (float), sentiment_subjectivity (float), sentiment_label.

    The label is taken from the unrounded double polarity, then both scores are
    stored as 32-bit floats. ``method`` picks the scorer:

    * ``regex`` (the default when it applies): one compiled regex finds only
      the lexicon hits with their negator/modifier prefix; per-hit work runs on
      a handful of matches per article.
    * ``tokens``: every token is looked up with its two predecessors.
    * ``join``: tokens are exploded and joined with the lexicon, for lexicons
      too large to fold into the plan.
    All three give the same scores.
    """
    compiled = compile_lexicon(lexicon, max_map_words) if method != "join" else None
    if compiled is None:
        return score_by_join(df, lexicon, text_cols, negators)
    lex = compiled.table_literal()
    text = sentiment_text(text_cols)
    negs = [n for n in negators if n not in compiled.modifiers]
    regex_ok = (not set(negators) & set(compiled.scoring)) and len(compiled.words) <= MAX_REGEX_WORDS
    if method == "regex" or (method == "auto" and regex_ok):
        if not compiled.scoring:
            return _finish(df.withColumn("_sentiment", _mean_of_hits(F.array())))
        pattern = hit_pattern(compiled.scoring, compiled.modifiers, negs)
        return _finish(df.withColumn("_sentiment", score_hits(text, lex, pattern, negators)))
    with_tokens = df.withColumn("_tokens", tokens(text))
    scored = with_tokens.withColumn("_sentiment", score_tokens(F.col("_tokens"), lex, negators))
    return _finish(scored.drop("_tokens"))


def _finish(scored: DataFrame) -> DataFrame:
    pol = F.col("_sentiment.polarity")
    return (scored.withColumns({
        "sentiment_polarity": pol.cast("float"),
        "sentiment_subjectivity": F.col("_sentiment.subjectivity").cast("float"),
        "sentiment_label": sentiment_label(pol),
    }).drop("_sentiment"))


def score_by_join(df: DataFrame, lexicon: DataFrame,
                  text_cols: Sequence[str] = ("title", "description", "content"),
                  negators: Sequence[str] = NEGATORS) -> DataFrame:
    """Score with a token-to-lexicon join, for lexicons too large to fold in.

    Each distinct text is scored once, keyed by its SHA-256, so repeated
    fetches of an article cost one score. Hits are found by joining exploded
    tokens with the lexicon on the word; the previous two tokens travel with
    each token, so no window is needed. Scores are summed per text and joined
    back to the articles on the text key.
    """
    words = word_scores(lexicon)
    text = sentiment_text(text_cols)
    keyed = df.withColumn("_text_key", F.sha2(text, 256))
    texts = (keyed.select("_text_key", tokens(text).alias("toks"))
             .dropDuplicates(["_text_key"]))
    exploded = texts.select(
        "_text_key",
        F.posexplode("toks").alias("i", "tok"),
        "toks",
    ).select("_text_key", "tok",
             F.get("toks", F.col("i") - 1).alias("prev1"),
             F.get("toks", F.col("i") - 2).alias("prev2"))
    scoring = words.where(F.col("f").isNull()).select("word", "p", "s")
    modifiers = words.where(F.col("f").isNotNull()).select(F.col("word").alias("mword"), "f")
    hits = (exploded.join(scoring, exploded["tok"] == scoring["word"])
            .join(modifiers, F.col("prev1") == F.col("mword"), "left"))
    factor = F.col("f")
    p = F.when(factor.isNotNull(), _clamp(F.col("p") * factor, -1.0, 1.0)).otherwise(F.col("p"))
    s = F.when(factor.isNotNull(), _clamp(F.col("s") * factor, 0.0, 1.0)).otherwise(F.col("s"))
    slot = F.when(factor.isNotNull(), F.col("prev2")).otherwise(F.col("prev1"))
    p = F.when(F.coalesce(slot.isin(list(negators)), F.lit(False)), p * F.lit(NEGATION_FACTOR)).otherwise(p)
    per_text = (hits.select("_text_key", p.alias("hp"), s.alias("hs"))
                .groupBy("_text_key")
                .agg(F.struct(F.avg("hp").alias("polarity"), F.avg("hs").alias("subjectivity")).alias("_s")))
    joined = keyed.join(per_text, "_text_key", "left")
    scored = joined.withColumn("_sentiment", F.coalesce(
        F.col("_s"), F.struct(F.lit(0.0).alias("polarity"), F.lit(0.0).alias("subjectivity"))))
    return _finish(scored.drop("_s", "_text_key"))


__all__ = ["NEGATORS", "TOKEN_PATTERN", "compile_lexicon", "score_tokens", "score_hits",
           "sentiment_label", "with_sentiment", "score_by_join", "word_scores"]
