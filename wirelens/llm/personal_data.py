"""Find personal data in texts: patterns propose, checksums confirm, context scores.

A regular expression proposes spans of each kind. A validator then confirms
them: card numbers by the Luhn checksum, bank accounts (IBAN) by the length their
country prescribes and the remainder mod 97, addresses and phone numbers by the range of their parts. Words just
before or after a span, such as "card" or "tel", raise or lower its score. Kinds
whose form alone says little (national phone numbers, social security numbers)
count only with such words around them.

Everything here is a DataFrame expression; no Python runs on the executors.
Offsets count code points; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelens.llm.columns import in_blocks, let, sums_before
from wirelens.sources.tables import read_table

CONTEXT = 40  # characters on either side that are searched for context words
PAGE = 1024  # characters of a page, see _pages
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def _after(chars: str) -> str:
    """A match may start after a character outside ``chars`` or where the last match ended.

    It starts nowhere else anyway: a run of ``chars`` that fails as a whole also
    fails from its middle. Saying so keeps long runs linear.
    """
    return rf"(?:\G|(?<![{chars}]))"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _mod97(account: Column) -> Column:
    """IBAN check: first four characters moved to the end, letters as 10 to 35, remainder mod 97."""
    plain = F.regexp_replace(account, " ", "")
    moved = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))

    def step(acc: Column, ch: Column) -> Column:
        code = F.ascii(ch)
        return F.when(code < 65, (acc * 10 + code - 48) % 97).otherwise((acc * 100 + code - 55) % 97)

    return F.aggregate(F.array_remove(F.split(moved, ""), ""), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``hint`` is a cheap pattern that any text holding a match also matches.
    ``score`` is what a confirmed span starts with; a context word adds
    ``support``. Spans below the threshold of ``find`` are dropped.
    """

    name: str
    pattern: str
    hint: str
    valid: Callable[[Column], Column]
    score: float
    support: float = 0.2
    context: str = ""


# Characters of an account number (IBAN) by country, check digits and country code included.
_ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNT = "|".join(rf"(?:{'|'.join(countries.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
                    for length, countries in _ACCOUNT_LENGTHS.items())
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"  # 0 to 255, leading zeros allowed

KINDS = [
    Kind("email", _after("A-Za-z0-9._%+-") + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@", lambda m: F.lit(True), 0.8, context="mail|contact|write"),
    Kind("ip", _after("0-9") + r"[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]",
         lambda m: m.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"), 0.7, context="address|host|server|login"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][\x20-]?[0-9]",
         lambda m: F.length(_digits(m)).between(14, 19) & F.call_function("luhn_check", _digits(m)), 0.7,
         context="card|visa|credit|debit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]",
         lambda m: F.length(_digits(m)).between(10, 15), 0.7, context="phone|tel|call|mobile|fax"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?:{_ACCOUNT})(?![A-Za-z0-9])", "[A-Z]{2}[0-9]{2}",
         _mod97, 0.8, context="iban|account|bank|konto"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]-[0-9]",
         lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3, 0.4, "ssn|social security"),
    Kind("local_phone", r"(?<![0-9+().-])(?<![0-9+][\x20])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
         "[0-9][)\x20.-]", lambda m: F.lit(True), 0.3, 0.4, r"phone|tel[.:\x20]|call|mobile|fax"),
]
#: Kinds that a confirmed form alone proves: they stay whatever the context says.
CERTAIN = ("email", "ip", "card", "phone")


def _proposed(text: Column, kind: Kind) -> Column:
    """Matches of one kind with their offsets, before validation.

    Splitting by the pattern gives the text between matches, so the running
    sum of both lengths gives each match's place.
    """
    def located(both: Column) -> Column:
        lengths = F.transform(both["gaps"], lambda gap, i: F.length(gap) + F.coalesce(
            F.length(F.get(both["found"], i)), F.lit(0)))
        places = let(sums_before(lengths), lambda before: F.transform(both["found"], lambda found, i: F.struct(
            (F.get(before, i) + F.length(F.get(both["gaps"], i))).alias("start"), found.alias("found"))))
        none = F.array().cast("array<struct<start:int,found:string>>")
        return F.when(F.size(both["found"]) == 0, none).otherwise(places)

    both = F.struct(F.split(text, kind.pattern, -1).alias("gaps"),
                    F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("found"))
    return let(both, located)


def _pages(text: Column) -> Column:
    """The text in pages of ``PAGE`` characters, so that a place far inside it is found at once."""
    return F.when(F.length(text) <= PAGE, F.array(text)).otherwise(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE}}}"), F.lit(0)))


def _passage(pages: Column, start: Column, length: Column) -> Column:
    """At most ``PAGE`` characters from ``start`` on."""
    page = F.floor(start / PAGE).cast("int")
    return F.substring(F.concat_ws("", F.get(pages, page), F.get(pages, page + 1)), start % PAGE + 1, length)


def _confirmed(text: Column, pages: Column, kind: Kind, threshold: float) -> Column:
    """Spans of one kind that pass their validator and reach the threshold."""
    def scored(m: Column) -> Column:
        end = m["start"] + F.length(m["found"])
        before = _passage(pages, F.greatest(m["start"] - CONTEXT, F.lit(0)), F.least(m["start"], F.lit(CONTEXT)))
        around = F.lower(F.concat_ws(" ", before, _passage(pages, end, F.lit(CONTEXT))))
        score = F.lit(kind.score) + F.when(around.rlike(kind.context), kind.support).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), m["start"].alias("start"), end.alias("end"),
                        score.alias("score"))

    spans = F.transform(F.filter(_proposed(text, kind), lambda m: kind.valid(m["found"])), scored)
    if kind.name not in CERTAIN:
        spans = F.filter(spans, lambda s: s["score"] >= threshold)
    return F.when(text.rlike(kind.hint), spans).otherwise(F.array().cast(SPANS)).cast(SPANS)


def find(docs: DataFrame, text: str = "text", threshold: float = 0.6) -> DataFrame:
    """Add ``spans``: kind, start, end and score, by start and then in the order of ``KINDS``.

    Spans of one kind never overlap; those of different kinds may. A null or
    empty text has no spans. An existing column ``spans`` is replaced.
    """
    def ordered(both: Column) -> Column:
        rank = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k.name, i)])
        keyed = F.transform(F.concat(*[_confirmed(both["text"], both["pages"], k, threshold) for k in KINDS]), lambda s: F.struct(
            s["start"].alias("start"), F.element_at(rank, s["kind"]).alias("rank"), s.alias("span")))
        return F.transform(F.sort_array(keyed), lambda s: s["span"])

    body = F.coalesce(F.col(text), F.lit(""))
    some = body.rlike("[0-9@]")
    both = F.struct(body.alias("text"), _pages(body).alias("pages"))
    return docs.withColumn("spans", F.when(some, let(both, ordered)).otherwise(F.array().cast(SPANS)))


def redact(found: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span of ``spans`` in the text by its kind in angle brackets, then drop ``spans``.

    Of overlapping spans the first is named and their union is removed.
    """
    body = F.col(text)

    def block(spans: Column, base: Column, part: Column) -> Column:
        """The text from ``base`` on, which ``part`` holds, to the last end of ``spans``."""
        def step(acc: Column, s: Column) -> Column:
            gap = F.substring(part, acc["end"] - base + 1, s["start"] - acc["end"])
            piece = F.when(s["start"] >= acc["end"], F.concat(gap, F.lit("<"), s["kind"], F.lit(">"))).otherwise("")
            return F.struct(F.greatest(acc["end"], s["end"]).alias("end"),
                            F.concat(acc["out"], F.array(piece)).alias("out"))

        start = F.struct(base.alias("end"), F.array().cast("array<string>").alias("out"))
        return F.aggregate(spans, start, step, lambda acc: F.array_join(acc["out"], ""))

    def reaches(blocks: Column) -> Column:
        """Where the spans before each block end, and at last those of all blocks."""
        return F.aggregate(blocks, F.array(F.lit(0)), lambda acc, spans: F.concat(acc, F.array(F.greatest(
            F.element_at(acc, -1), F.array_max(F.transform(spans, lambda s: s["end"]))))))

    def joined(both: Column) -> Column:
        ends = both["ends"]
        parts = F.transform(both["blocks"], lambda spans, i: let(
            F.substring(body, F.get(ends, i) + 1, F.get(ends, i + 1) - F.get(ends, i)),
            lambda part: block(spans, F.get(ends, i), part)))
        return F.concat(F.array_join(parts, ""), F.substring(body, F.element_at(ends, -1) + 1, F.length(body)))

    def masked(spans: Column) -> Column:
        return let(in_blocks(spans), lambda blocks: let(
            F.struct(blocks.alias("blocks"), reaches(blocks).alias("ends")), joined))

    return found.withColumn(text, F.when(F.size("spans") > 0, masked(F.col("spans"))).otherwise(F.col(text))
                            ).drop("spans")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "spans")
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    certain = F.filter("spans", lambda s: s["kind"].isin(*CERTAIN))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in CERTAIN]
    return found.select("doc_id", *counts,
                        F.sha2(F.array_join(F.transform(certain, place), ","), 256).alias("base_sha256"),
                        F.array_join(F.transform("spans", place), ",").alias("spans"))
