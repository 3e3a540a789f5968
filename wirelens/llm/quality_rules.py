"""Quality rules whose cutoffs come with a guarantee on falsely rejected documents.

Each rule compares one measure of a text with a cutoff and rejects above it.
The cutoffs are not guessed but learned from labelled documents, for every stratum
(by default the language) and once more for all strata pooled. The bad documents
and half of the good ones propose a cutoff per rule: the one that separates them
best. The other half of the good ones tests the proposal: rules are added from the
most useful down while an exact binomial test shows that their combined verdict
rejects at most the allowed share of good documents. As each rule can only add
rejections, this is a walk in fixed order that stops at the first failure, and needs
no correction for the number of rules. The error probability is split over the
strata and the pool (Bonferroni).

A stratum that certifies nothing, or has no labels, uses the pooled cutoffs. For it
the guarantee holds on all strata together, not on the stratum alone, so a pooled
rule that its own labels speak against is left out.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelens.llm.columns import SPACE, let, words
from wirelens.session import work_root
from wirelens.sources.tables import read_table

WINDOW = 8  # words in a window that counts as repeated text
SYMBOLS = "#*$%&|<>"

# Measures and the cutoffs tried for each, most lenient first.
CUTOFFS = {
    "symbols_per_word": [2.0, 1.0, 0.5, 0.3, 0.2, 0.1, 0.05],
    "duplicate_lines": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4],
    "repeated_words": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3],
    "word_length": [20.0, 15.0, 12.0, 10.0, 9.0],
}


@dataclass(frozen=True)
class Risk:
    """What calibration guarantees.

    ``false_rejection`` bounds the share of good documents that all rules
    together reject in a stratum, or in all strata together where pooled cutoffs
    are used; ``error`` is the probability that any bound fails. ``good_weight`` says how many rejected bad documents justify one
    rejected good one when choosing among certified cutoffs.
    """

    false_rejection: float = 0.05
    error: float = 0.05
    good_weight: float = 20.0


def _repeated_words(tokens: Column) -> Column:
    """Words lying in a window of ``WINDOW`` words that occurs more than once."""
    def covered(hashes: Column) -> Column:
        def flagged(ordered: Column) -> Column:
            same = lambda e, j: F.coalesce(F.get(ordered, j)["h"] == e["h"], F.lit(False))
            twice = F.filter(ordered, lambda e, j: same(e, j - 1) | same(e, j + 1))
            return F.sort_array(F.transform(twice, lambda e: e["i"]))

        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        step = lambda acc, i: F.struct(
            i.alias("last"), (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"))
        return F.aggregate(let(ordered, flagged), start, step, lambda acc: acc["n"])

    hashes = F.transform(F.sequence(F.lit(1), F.size(tokens) - (WINDOW - 1)),
                         lambda i: F.xxhash64(F.slice(tokens, i, WINDOW)))
    return F.when(F.size(tokens) <= WINDOW, F.lit(0)).otherwise(let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules use: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_lines`` and ``n_repeat_words``.

    A null text counts as empty. Existing columns with these names are replaced.
    Windows are compared by 64-bit hash within one text.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = F.struct(
        let(words(body), lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("rep"))).alias("w"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("u"))).alias("l"))
    measured = docs.withColumn("_counts", counts)
    new = {
        "n_words": F.col("_counts.w.n"),
        "word_chars": F.length(F.translate(body, " \t\n\x0b\f\r", "")),
        "n_symbols": F.length(body) - F.length(F.translate(body, SYMBOLS, "")),
        "n_lines": F.col("_counts.l.n"),
        "n_dup_lines": F.col("_counts.l.n") - F.col("_counts.l.u"),
        "n_repeat_words": F.col("_counts.w.rep"),
    }
    return measured.withColumns({k: v.cast("long") for k, v in new.items()}).drop("_counts")


def _values() -> dict[str, Column]:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / n,
        "duplicate_lines": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeated_words": F.col("n_repeat_words") / n,
        "word_length": F.col("word_chars") / n,
    }


def _at_most(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X binomial(n, p), summed term by term in logarithms."""
    odds = math.log(p) - math.log1p(-p)
    first = n * math.log1p(-p)
    start = F.struct(first.cast("double").alias("t"), F.exp(first).alias("sum"))

    def step(acc: Column, i: Column) -> Column:
        t = acc["t"] + F.log((n - i + 1) / i) + odds
        return F.struct(t.alias("t"), (acc["sum"] + F.exp(t)).alias("sum"))

    terms = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    return F.aggregate(terms, start, step, lambda acc: acc["sum"])


def calibrate(measured: DataFrame, labels: DataFrame, stratum: str = "lang", risk: Risk = Risk()) -> DataFrame:
    """Maps ``cutoffs`` from rule to its cutoff: one row per ``stratum``, and one with ``pooled`` = true.

    The pooled row is for strata without a row of their own. ``labels`` holds
    ``doc_id`` and ``quality`` (1 good, 0 bad). Labels that are null, or contradict
    each other for one document, are ignored. Rules without a certified cutoff are
    absent from the map.
    """
    verdicts = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
                .groupBy("doc_id").agg(F.min("quality").alias("good"), F.max("quality").alias("most"))
                .where("good = most").select("doc_id", "good"))
    groups = F.array(*[F.struct(F.lit(pooled).alias("pooled"), F.when(F.lit(not pooled), F.col(stratum)).alias("stratum"))
                       for pooled in (False, True)])
    values = F.create_map(*[x for name, value in _values().items() for x in (F.lit(name), value)])
    # Several steps read these short rows.
    labelled = (measured.join(verdicts, "doc_id")
                .select("good", (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).alias("tests"), values.alias("values"),
                        F.explode(groups).alias("group"))).checkpoint()
    certified = _certified(labelled, _proposed(labelled, risk), risk).checkpoint()
    pool = certified.where("group.pooled").select(F.col("cutoffs").alias("pool"))

    # Where a stratum's own labels speak against a pooled rule: so many rejections are unlikely within the allowed share.
    good = labelled.where("good = 1 and not group.pooled").join(F.broadcast(pool), F.lit(True), "left")
    out = {name: F.count_if(F.element_at("values", F.lit(name)) > F.element_at("pool", F.lit(name))) for name in CUTOFFS}
    seen = good.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.first("pool").alias("pool"),
                                     *[n.alias(name) for name, n in out.items()])
    refuted = F.create_map(*[x for name in CUTOFFS for x in (F.lit(name), (F.col(name) > 0) & (
        1 - _at_most(F.col(name) - 1, F.col("n"), risk.false_rejection) <= risk.error))])
    lent = seen.select("group", F.map_filter("pool", lambda name, _: ~F.element_at(refuted, name)).alias("lent"))
    own = certified.where("not group.pooled").withColumnRenamed("group", "own")
    strata = lent.join(own, F.col("group").eqNullSafe(F.col("own")), "left").select(
        "group", F.coalesce("cutoffs", "lent").alias("cutoffs"))
    return (strata.unionByName(certified.where("group.pooled")).where("cutoffs is not null")
            .select("group.stratum", "group.pooled", "cutoffs"))


def _proposed(labelled: DataFrame, risk: Risk) -> DataFrame:
    """Per group the best cutoff of each rule that helps, the most useful rule first."""
    cuts = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(cut).alias("cutoff"))
                     for name, tried in CUTOFFS.items() for cut in tried])
    # Only half of the good documents propose, so each stands for two.
    worth = F.when(F.col("good") == 0, 1.0).otherwise(-2 * risk.good_weight)
    return (labelled.where("good = 0 or not tests").select("group", "good", "values", F.explode(cuts).alias("t"))
            .where(F.element_at("values", F.col("t.rule")) > F.col("t.cutoff"))
            .groupBy("group", "t.rule", "t.cutoff").agg(F.sum(worth).alias("gain")).where("gain > 0")
            .groupBy("group", "rule").agg(F.max(F.struct("gain", "cutoff")).alias("best"))
            .groupBy("group").agg(F.sort_array(F.collect_list(F.struct("best.gain", "rule", "best.cutoff")), False)
                                  .alias("rules")))


def _certified(labelled: DataFrame, proposed: DataFrame, risk: Risk) -> DataFrame:
    """Per group the longest run of proposed rules whose combined verdict passes the test; none gives no row."""
    tests = labelled.where("good = 1 and tests").select(F.col("group").alias("tested"), "values")
    exceeds = F.transform("rules", lambda r: F.element_at("values", r["rule"]) > r["cutoff"])
    first = F.array_position(exceeds, True)  # 0 if the document passes all rules
    ranks = range(1, len(CUTOFFS) + 1)
    counts = (tests.join(F.broadcast(proposed), F.col("tested").eqNullSafe(F.col("group")))
              .select("group", "rules", first.alias("first")).groupBy("group")
              .agg(F.first("rules").alias("rules"), F.count(F.lit(1)).alias("n"),
                   *[F.count_if(F.col("first").between(1, k)).alias(f"out{k}") for k in ranks]))
    groups = labelled.agg(F.count_distinct("group").alias("groups"))
    passes = [F.when(F.col(f"out{k}") < risk.false_rejection * F.col("n"), _at_most(
        F.col(f"out{k}"), F.col("n"), risk.false_rejection) <= risk.error / F.col("groups")).otherwise(False) for k in ranks]
    length = sum((p.cast("int") for p in passes), F.lit(0))
    kept = F.transform(F.slice("rules", 1, length), lambda r: F.struct(r["rule"], r["cutoff"]))
    return (counts.join(F.broadcast(groups)).where(length > 0)
            .select("group", F.map_from_entries(kept).alias("cutoffs")))


def apply_rules(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``failed_rules`` (the rules whose cutoff a document exceeds), ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under 20 words or with over 30% repeated words.
    """
    values = _values()
    own = cutoffs.where("not pooled").select(F.col("stratum").alias("_stratum"), F.col("cutoffs").alias("_own"))
    pool = cutoffs.where("pooled").select(F.col("cutoffs").alias("_pool"))
    joined = (measured.join(own, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
              .join(F.broadcast(pool), F.lit(True), "left").withColumn("_cutoffs", F.coalesce("_own", "_pool")))
    failed = F.array_compact(F.array(*[
        F.when(values[name] > F.element_at("_cutoffs", F.lit(name)), F.lit(name)) for name in CUTOFFS]))
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (joined.withColumn("failed_rules", F.coalesce(failed, F.array().cast("array<string>")))
            .withColumn("base_failed", base)
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
            .drop("_stratum", "_own", "_pool", "_cutoffs"))


def judge(spark: SparkSession, docs: DataFrame, labels: DataFrame, risk: Risk = Risk(),
          keep: tuple[str, ...] = ()) -> DataFrame:
    """Measures and verdict for every row of ``docs`` (``doc_id``, ``text``, ``lang``).

    ``keep`` names further columns to carry along.

    The texts are read once: their measures are checkpointed, then serve both
    calibration and the verdict.
    """
    work_root(spark)
    measured = measure(docs.select("doc_id", "lang", "text", *keep)).drop("text").checkpoint()
    return apply_rules(measured, calibrate(measured, labels, risk=risk).checkpoint())


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, with cutoffs calibrated on ``labels``."""
    judged = judge(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "failed_rules")
