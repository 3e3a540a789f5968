"""Landed news API responses -> article records.

A response counts only when its status is 200 and its body is a JSON object. A
field of an unexpected type reads as NULL and costs nothing else. Everything else (errors, HTML,
truncated JSON, NULL bodies) yields no articles and never fails the job:
parsing is PERMISSIVE.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirelens.functions.text import WHITESPACE_PATTERN
from wirelens.functions.timefeatures import utc_iso_text
from wirelens.operators.enrich import run_stamps
from wirelens.schemas import BRONZE_COLUMNS, CORRUPT_RECORD, PAYLOAD

JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_RECORD}
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Article fields whose presence is audited by the coverage report.
AUDITED_FIELDS = ("author", "title", "description", "url", "publishedAt", "content")
REMOVED_MARKER = "[Removed]"


def with_payload(responses: DataFrame) -> DataFrame:
    """Add ``payload`` (parsed body) and ``ok`` (200 with a well-formed JSON object)."""
    parsed = responses.withColumn("payload", F.from_json("body", PAYLOAD, JSON_OPTIONS))
    ok = F.coalesce(F.col("status_code") == 200, F.lit(False)) & is_json_object(F.col("body"))
    return parsed.withColumn("ok", ok)


def is_json_object(body: Column) -> Column:
    """Whether ``body`` is one well-formed JSON object and nothing else.

    The parser stops after the first value, so the text is read as the first of two
    list elements. Whatever follows the object changes their number. A repeated key is allowed;
    its last value counts.
    """
    listed = F.from_json(F.concat(F.lit("["), body, F.lit(",null]")), "array<struct<`_`: string>>", STRICT_JSON)
    return F.coalesce(body.rlike(r"^\s*\{") & (F.size(listed) == 2), F.lit(False))


def articles_of(payload: Column) -> Column:
    """The payload's article list; a missing list is empty."""
    return F.coalesce(payload.getField("articles"), F.array().cast(PAYLOAD["articles"].dataType))


def parse_payloads(responses: DataFrame) -> DataFrame:
    """One row per article element of every good response, with its list position."""
    good = with_payload(responses).where("ok")
    exploded = good.select("response_id", F.posexplode(articles_of(F.col("payload"))).alias("position", "a"))
    return exploded.select(
        "response_id", F.col("position").cast("int").alias("position"),
        F.col("a.source.name").alias("publisher"), F.col("a.author").alias("author"),
        F.col("a.title").alias("title"), F.col("a.description").alias("description"),
        F.col("a.url").alias("url"), F.col("a.publishedAt").alias("published_at"),
        F.col("a.content").alias("content"))


def bronze_rows(responses: DataFrame, as_of: dt.datetime | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze rows (12 columns) from landed responses: one per article element.

    ``keep`` names columns of the responses to carry along after the 12.

    Fields are kept exactly as written (JSON escapes decoded, no trimming).
    The fetch time is the request time in UTC; ingestion stamps are the run time.
    """
    stamp_ts, stamp_date = run_stamps(as_of)
    good = with_payload(responses).where("ok")
    rows = good.select("source", "topic", "requested_at", *keep,
                       F.explode(articles_of(F.col("payload"))).alias("a"))
    extracted = utc_iso_text("requested_at")
    out = rows.select(
        "source", "topic", F.col("a.title").alias("title"),
        F.col("a.description").alias("description"), F.col("a.content").alias("content"),
        F.col("a.url").alias("url"), F.col("a.author").alias("author"),
        F.col("a.publishedAt").alias("published_at"), extracted.alias("extracted_at"), *keep)
    return out.withColumns({
        "extraction_date": F.substring("extracted_at", 1, 10),
        "ingestion_timestamp": stamp_ts,
        "ingestion_date": stamp_date,
    }).select(*BRONZE_COLUMNS, *keep)


def fetch_status_report(responses: DataFrame) -> DataFrame:
    """Per (source, topic): requests, good and failed responses, articles returned."""
    parsed = with_payload(responses)
    n_articles = F.when(F.col("ok"), F.coalesce(F.size(F.col("payload.articles")), F.lit(0))).otherwise(0)
    return (parsed.groupBy("source", "topic")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if("ok").alias("ok_responses"),
                 F.sum(n_articles.cast("long")).alias("articles"))
            .select("source", "topic", "requests", "ok_responses",
                    (F.col("requests") - F.col("ok_responses")).alias("failed_responses"),
                    "articles"))


def payload_field_coverage(responses: DataFrame, fields=AUDITED_FIELDS) -> DataFrame:
    """Per audited article field: elements, and how often it is missing, null, blank or removed.

    Elements are kept as raw JSON text so a missing key can be told apart from
    an explicit null: the key list comes from ``json_object_keys``.
    """
    raw_schema = "struct<articles: array<string>, %s: string>" % CORRUPT_RECORD
    good = with_payload(responses).where("ok").select(
        F.from_json("body", raw_schema, JSON_OPTIONS).alias("raw"))
    elements = good.select(F.explode(F.coalesce(F.col("raw.articles"), F.array().cast("array<string>"))).alias("e"))
    value_schema = ", ".join(f"`{f}`: string" for f in fields)
    elements = elements.select(F.json_object_keys("e").alias("keys"),
                               F.from_json("e", f"struct<{value_schema}>").alias("v"))
    blank = f"^{WHITESPACE_PATTERN.rstrip('+')}*$"
    per_field = []
    for f in fields:
        present = F.coalesce(F.array_contains("keys", F.lit(f)), F.lit(False))
        value = F.col("v").getField(f)
        per_field.append(F.struct(
            F.lit(f).alias("field"),
            (~present).alias("missing"),
            (present & value.isNull()).alias("null_value"),
            F.coalesce(value.rlike(blank), F.lit(False)).alias("empty_value"),
            F.coalesce(value == REMOVED_MARKER, F.lit(False)).alias("removed")))
    flags = elements.select(F.explode(F.array(*per_field)).alias("x")).select("x.*")
    return (flags.groupBy("field")
            .agg(F.count(F.lit(1)).alias("elements"),
                 F.count_if("missing").alias("missing"),
                 F.count_if("null_value").alias("null_values"),
                 F.count_if("empty_value").alias("empty_values"),
                 F.count_if("removed").alias("removed")))


def follow_up_requests(responses: DataFrame, sources: DataFrame, page_size: int = 100) -> DataFrame:
    """Requests still owed to active sources: failed ones to repeat, and result pages never fetched.

    Only the latest response of each (source, topic) decides. ``failures`` counts
    the failed responses since the last successful one.
    """
    pair = ["source", "topic"]
    judged = with_payload(responses).select(*pair, F.struct("requested_at", "response_id").alias("at"), "ok",
                                            F.col("payload.totalResults").alias("total"))
    latest = judged.groupBy(*pair).agg(F.max(F.struct("at", "ok", "total")).alias("latest"),
                                       F.max(F.when(F.col("ok"), F.col("at"))).alias("good"))
    failures = (judged.where(~F.col("ok")).join(latest.select(*pair, "good"), pair)
                .where(F.col("good").isNull() | (F.col("at") > F.col("good")))
                .groupBy(*pair).agg(F.count(F.lit(1)).alias("failures")))
    last_page = F.ceil(F.col("latest.total") / page_size).cast("int")
    pages = (F.when(~F.col("latest.ok"), F.array(F.lit(1)))
             .when(F.col("latest.total") > page_size, F.sequence(F.lit(2), last_page)))
    return (latest.join(sources.where("active").select("source", "endpoint"), "source").join(failures, pair, "left")
            .select(*pair, F.explode(pages).alias("page"),
                    F.when(F.col("latest.ok"), "next_page").otherwise("failed").alias("reason"), "endpoint",
                    F.coalesce("failures", F.lit(0)).alias("failures"),
                    F.col("good.requested_at").alias("last_success_at")))
