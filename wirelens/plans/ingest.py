"""Ingestion jobs: fetch, land, parse and append to Bronze."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wirelens.functions.timefeatures import utc_iso_text
from wirelens.plans.common import log, new_table
from wirelens.schemas import BRONZE, BRONZE_PARTITIONS, NEWS_RESPONSES
from wirelens.session import job_folder
from wirelens.sources import fetch as FE
from wirelens.sources import limits
from wirelens.sources import responses as R
from wirelens.sources.tables import read_table
from wirelens.tables import Deliveries, Table

API_KEY_CONF = "spark.wirelens.newsApiKey"
STORED_ANSWERS = T.StructType([*NEWS_RESPONSES.fields, T.StructField("ingest_date", T.DateType())])


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_responses")


def ingest_to_bronze(landed: DataFrame, bronze: Table) -> DataFrame:
    """Parse landed responses and append their articles to Bronze.

    Returns the per-(source, topic) article report of this batch. The parsed
    batch is persisted so the report and the write share one JSON parse; an
    empty batch writes nothing.
    """
    rows = R.bronze_rows(landed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = rows.groupBy("source", "topic").agg(F.count(F.lit(1)).alias("articles")).collect()
        total = sum(r["articles"] for r in report)
        log.info("ingest: %d articles in %d (source, topic) groups", total, len(report))
        if total:
            bronze.append(rows)
    finally:
        rows.unpersist()
    return landed.sparkSession.createDataFrame(report, "source string, topic string, articles bigint")


def ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every response of the input table into a new Bronze table; return Bronze."""
    bronze = new_table(spark, "ingest_responses", "bronze", BRONZE_PARTITIONS)
    ingest_to_bronze(responses(spark, data_dir), bronze)
    return bronze.read() if bronze.exists() else R.bronze_rows(responses(spark, data_dir)).limit(0)


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.parse_payloads(responses(spark, data_dir))


def fetch_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fetch_status_report(responses(spark, data_dir))


def payload_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.payload_field_coverage(responses(spark, data_dir))


def plan_follow_up_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed requests to repeat and further pages to fetch, for every active source."""
    return R.follow_up_requests(responses(spark, data_dir), read_table(spark, data_dir, "news_sources"))


def fetch_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch all pages for every active source and each topic it is asked about, and store them.

    Requests join the source registry with the (source, topic) pairs of the
    request log. With an API key in ``spark.wirelens.newsApiKey`` the pages are
    fetched live by as many tasks as the session has cores; without one every
    request is landed as a failed response. The result reads the stored
    responses, so using it again repeats no request.
    """
    sources = read_table(spark, data_dir, "news_sources")
    requests = FE.request_table(sources, wanted=responses(spark, data_dir))
    key = spark.conf.get(API_KEY_CONF, None)
    fetcher = FE.http_fetcher(key) if key else FE.offline_fetcher()
    landed = new_table(spark, "fetch_articles", "responses")
    landed.replace(FE.fetch_responses(requests, fetcher, spark.sparkContext.defaultParallelism))
    return landed.read()


Answer = Callable[[DataFrame], DataFrame]  # requests -> their responses, as landed


def live_answers(fetcher: FE.Fetcher, tasks: int) -> Answer:
    """Ask the news API itself. Requests need ``endpoint`` too; all pages of one share its ``response_id``."""
    def ask(requests: DataFrame) -> DataFrame:
        pages = FE.fetch_responses(requests, fetcher, tasks)
        return pages.join(requests.select("response_id", "source", "topic"), ["source", "topic"])

    return ask


def stored_answers(landed: DataFrame) -> Answer:
    """Answer each request by the response that was recorded for it."""
    return lambda requests: landed.join(requests.select("response_id"), "response_id", "left_semi")


def ingest_requests(requests: DataFrame, answer: Answer, root: str) -> dict[str, int]:
    """Make each request once, store its answer, and load the articles into Bronze.

    The stored answers are the record of what was asked: a request found there is never
    made again. Bronze takes the name of each delivery of answers, so a run
    that stopped between the two is completed from what is stored. A delivery without articles
    writes nothing to Bronze. Returns how many answers and articles were added.
    """
    spark = requests.sparkSession
    answers, bronze = Deliveries(spark, f"{root}/responses", ["ingest_date"]), Deliveries(spark, f"{root}/bronze", BRONZE_PARTITIONS)
    asked = answers.read(STORED_ANSWERS).select("response_id").distinct()
    due = requests.join(asked, "response_id", "left_anti")
    added = {"responses": 0, "articles": 0}
    if not due.isEmpty():
        ingest_date = F.to_date(F.substring(utc_iso_text("requested_at"), 1, 10))
        added["responses"] = answers.add(uuid.uuid4().hex, answer(due).withColumn("ingest_date", ingest_date)
                                         .select(*STORED_ANSWERS.fieldNames()))
    for name in sorted(answers.folders().keys() - bronze.folders().keys()):
        articles = R.bronze_rows(answers.read(STORED_ANSWERS, [name]))
        if not articles.isEmpty():
            added["articles"] += bronze.add(name, articles)
    log.info("ingest into %s: %s", root, added)
    return added


def ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day and topic, and per day over all topics (null): requests, failed ones, and articles in Bronze."""
    answers = Deliveries(spark, f"{root}/responses", ["ingest_date"]).read(STORED_ANSWERS)
    articles = (Deliveries(spark, f"{root}/bronze", BRONZE_PARTITIONS).read(BRONZE)
                .select(F.to_date("extraction_date").alias("ingest_date"), "topic", F.lit(0).alias("asked"),
                        F.lit(0).alias("failed"), F.lit(1).alias("loaded")))
    asked = R.with_payload(answers).select("ingest_date", "topic", F.lit(1).alias("asked"),
                                           (~F.col("ok")).cast("int").alias("failed"), F.lit(0).alias("loaded"))
    # Partial sums shrink both sides to one row per day and topic before they meet.
    per_topic = asked.unionByName(articles).groupBy("ingest_date", "topic").agg(
        *[F.sum(c).alias(c) for c in ("asked", "failed", "loaded")])
    per_day = per_topic.withColumn("topic", F.lit(None).cast("string"))
    return per_topic.unionByName(per_day).groupBy("ingest_date", "topic").agg(
        F.sum("asked").alias("requests"), F.sum("failed").alias("failed_requests"), F.sum("loaded").alias("articles"))


def extract_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make all requests, with the recorded responses as the API, and report each day's ingest."""
    root, landed = job_folder(spark, "extract_to_bronze"), responses(spark, data_dir)
    ingest_requests(landed.select("response_id", "source", "topic", "requested_at"), stored_answers(landed), root)
    return ingest_report(spark, root)


def recorded_outcome(request, attempt: int) -> tuple[int | None, None, None]:
    """The recorded status for the first attempt; a repeated request is answered."""
    status = request.status_code if attempt == 1 else 200
    return None if status is None or status != status else int(status), None, None


def fetch_within_limits(spark: SparkSession, data_dir: str, daily_limit: int = 1) -> DataFrame:
    """Make every request within each source's daily limit, with the recorded responses as the API.

    Returns on which days each request was first made and answered.
    """
    root, landed = job_folder(spark, "fetch_within_limits"), responses(spark, data_dir)
    limits.make_requests(landed.select("response_id", "source", "topic", "requested_at", "status_code"),
                         recorded_outcome, root, daily_limit, answers=landed)
    return limits.answered_requests(limits.attempts_table(spark, root).read(limits.ATTEMPTS))


# Reference SQL (DuckDB). A good response is a 200 whose body is a JSON object.
_GOOD_RESPONSES_SQL = """
WITH r AS (
  SELECT *, CASE WHEN status_code = 200 AND json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS ok
  FROM news_responses),
el AS (
  SELECT response_id, source, topic, requested_at,
         unnest(CASE WHEN json_type(body -> 'articles') = 'ARRAY' THEN CAST(body -> 'articles' AS JSON[])
                     ELSE [] END) AS a,
         generate_subscripts(CASE WHEN json_type(body -> 'articles') = 'ARRAY'
                                  THEN CAST(body -> 'articles' AS JSON[]) ELSE [] END, 1) - 1 AS position
  FROM r WHERE ok)
"""

PARSE_PAYLOADS_SQL = _GOOD_RESPONSES_SQL + """
SELECT response_id, CAST(position AS INTEGER) AS position, a -> 'source' ->> 'name' AS publisher,
       a ->> 'author' AS author, a ->> 'title' AS title, a ->> 'description' AS description,
       a ->> 'url' AS url, a ->> 'publishedAt' AS published_at, a ->> 'content' AS content
FROM el"""

EXTRACT_TO_BRONZE_SQL = """
WITH r AS (
  SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS ingest_date, topic, body,
         CASE WHEN status_code = 200 AND json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS ok
  FROM news_responses)
SELECT ingest_date, topic, count(*) AS requests, count(*) FILTER (WHERE NOT ok) AS failed_requests,
       CAST(coalesce(sum(CASE WHEN ok AND json_type(body -> 'articles') = 'ARRAY'
                              THEN json_array_length(body -> 'articles') END), 0) AS BIGINT) AS articles
FROM r GROUP BY GROUPING SETS ((ingest_date, topic), (ingest_date))"""

# One attempt a day: a request starts when the queue before it is done, counted from its latest idle day.
FETCH_WITHIN_LIMITS_SQL = """
WITH r AS (
  SELECT response_id, source, topic, requested_at, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) - DATE '1970-01-01' AS due,
         CASE WHEN status_code = 429 THEN 2 ELSE 1 END AS attempts
  FROM news_responses),
c AS (SELECT *, coalesce(sum(attempts) OVER (PARTITION BY source ORDER BY requested_at, response_id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS days_before FROM r),
s AS (SELECT *, CAST(days_before + max(due - days_before) OVER (PARTITION BY source ORDER BY requested_at, response_id
                                                               ROWS UNBOUNDED PRECEDING) AS INTEGER) AS start FROM c)
SELECT response_id, source, topic, DATE '1970-01-01' + start AS first_attempt_on,
       DATE '1970-01-01' + (start + attempts - 1) AS answered_on, attempts
FROM s"""

FETCH_STATUS_REPORT_SQL = """
WITH r AS (
  SELECT source, topic,
         CASE WHEN status_code = 200 AND json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS ok, body
  FROM news_responses)
SELECT source, topic, count(*) AS requests, count(*) FILTER (WHERE ok) AS ok_responses,
       count(*) FILTER (WHERE NOT ok) AS failed_responses,
       coalesce(sum(CASE WHEN ok THEN (CASE WHEN json_type(body -> 'articles') = 'ARRAY'
                                            THEN json_array_length(body -> 'articles') ELSE 0 END)
                         ELSE 0 END), 0)::BIGINT AS articles
FROM r GROUP BY source, topic"""

PAYLOAD_FIELD_COVERAGE_SQL = _GOOD_RESPONSES_SQL + r""",
f AS (SELECT unnest(['author', 'title', 'description', 'url', 'publishedAt', 'content']) AS field),
x AS (SELECT field, a, list_contains(json_keys(a), field) AS present,
             json_extract_string(a, '$."' || field || '"') AS v
      FROM el, f)
SELECT field, count(*) AS elements,
       count(*) FILTER (WHERE NOT coalesce(present, false)) AS missing,
       count(*) FILTER (WHERE present AND v IS NULL) AS null_values,
       count(*) FILTER (WHERE regexp_full_match(v, '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) AS empty_values,
       count(*) FILTER (WHERE v = '[Removed]') AS removed
FROM x GROUP BY field"""

PLAN_FOLLOW_UP_REQUESTS_SQL = """
WITH r AS (
  SELECT source, topic, requested_at, response_id, endpoint,
         CASE WHEN status_code = 200 AND json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS ok,
         CASE WHEN json_valid(body) AND json_type(body -> 'totalResults') IN ('UBIGINT', 'BIGINT')
              THEN CAST(body ->> 'totalResults' AS BIGINT) END AS total
  FROM news_responses JOIN news_sources USING (source) WHERE active),
n AS (SELECT *, row_number() OVER (PARTITION BY source, topic ORDER BY requested_at DESC, response_id DESC) AS k FROM r),
g AS (SELECT source, topic, min(k) FILTER (ok) AS good, count(*) AS n FROM n GROUP BY source, topic),
o AS (SELECT n.*, coalesce(good - 1, g.n) AS failures, (SELECT requested_at FROM n m
             WHERE m.source = n.source AND m.topic = n.topic AND m.k = g.good) AS last_success_at
      FROM n JOIN g USING (source, topic) WHERE k = 1)
SELECT source, topic, CAST(1 AS INTEGER) AS page, 'failed' AS reason, endpoint, failures, last_success_at
FROM o WHERE NOT ok
UNION ALL
SELECT source, topic, CAST(unnest(range(2, (total + 99) // 100 + 1)) AS INTEGER), 'next_page', endpoint, 0, last_success_at
FROM o WHERE ok AND total > 100"""
