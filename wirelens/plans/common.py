"""Shared inputs of the jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from wirelens.operators.enrich import enrich_articles
from wirelens.session import job_folder
from wirelens.sources.tables import read_table
from wirelens.tables import Table

log = logging.getLogger("wirelens")


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole Bronze table, spread over all cores for text work."""
    return read_table(spark, data_dir, "raw_articles", spread=True)


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_lexicon")


SILVER_PATH_CONF = "spark.wirelens.silverPath"


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows: the stored Silver table if one is configured, else enriched Bronze.

    Set ``spark.wirelens.silverPath`` to a Silver table written by
    ``enrich_articles`` or ``incremental_enrich`` (a ``Table`` folder) and
    every summary reads it, so one enrichment serves all of them. Without the
    setting, Silver is computed from the whole Bronze table next to the scan:
    enrichment is one narrow projection, cheaper than a storage round trip for
    a single summary.
    """
    stored = spark.conf.get(SILVER_PATH_CONF, None)
    if stored:
        return Table(spark, stored).read()
    return enrich_articles(bronze(spark, data_dir), lexicon(spark, data_dir))


def new_table(spark: SparkSession, job: str, name: str, partition_by: list[str] | None = None) -> Table:
    """A table in a fresh folder of this run under the shared work root."""
    return Table(spark, f"{job_folder(spark, job)}/{name}", partition_by)


# Silver over raw_articles and sentiment_lexicon in DuckDB SQL, as a WITH list:
# tokens are unnested with their positions and hits found by joining the
# lexicon, with self-joins for the two preceding tokens. Queries that test
# against it append their own SELECT. Transformation stamps are left out
# (they are the run time).
SILVER_CTE_SQL = r"""
WITH lex AS (
  SELECT lower(trim(word)) AS word, avg(polarity) AS p, avg(subjectivity) AS s, avg(intensity) AS f
  FROM sentiment_lexicon WHERE word IS NOT NULL GROUP BY 1
),
b AS (SELECT row_number() OVER () AS rid, * FROM raw_articles),
tok AS (
  SELECT rid, unnest(list_transform(
      regexp_extract_all(lower(concat_ws(' ', coalesce(title, ''), coalesce(description, ''),
                                         coalesce(content, ''))), '[\p{L}\p{N}_]+'),
      lambda x, i: {'tok': x, 'i': i}), recursive := true)
  FROM b
),
hits AS (
  SELECT t.rid, l.p, l.s, m.f AS mf, t1.tok AS p1, t2.tok AS p2
  FROM tok t
  JOIN lex l ON l.word = t.tok AND l.f IS NULL
  LEFT JOIN tok t1 ON t1.rid = t.rid AND t1.i = t.i - 1
  LEFT JOIN tok t2 ON t2.rid = t.rid AND t2.i = t.i - 2
  LEFT JOIN lex m ON m.word = t1.tok AND m.f IS NOT NULL
),
hit_scores AS (
  SELECT rid,
         CASE WHEN mf IS NOT NULL THEN greatest(-1.0, least(1.0, p * mf)) ELSE p END AS hp,
         CASE WHEN mf IS NOT NULL THEN greatest(0.0, least(1.0, s * mf)) ELSE s END AS hs,
         CASE WHEN mf IS NOT NULL THEN p2 ELSE p1 END AS slot
  FROM hits
),
scored AS (
  SELECT rid,
         sum(CASE WHEN slot IN ('not', 'no', 'never') THEN hp * -0.5 ELSE hp END) / count(*) AS pol,
         sum(hs) / count(*) AS subj
  FROM hit_scores GROUP BY rid
),
parsed AS (
  SELECT b.*, coalesce(sc.pol, 0.0) AS pol_d, coalesce(sc.subj, 0.0) AS subj_d,
         concat_ws(' ', coalesce(title, ''), coalesce(content, '')) AS mention_text,
         CASE WHEN regexp_full_match(published_at,
                '\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})?)?')
              THEN try_cast(substr(published_at, 1, 10) || 'T'
                   || coalesce(nullif(regexp_extract(published_at, '^.{11}(\d{2}:\d{2}:\d{2}(?:\.\d+)?)', 1), ''), '00:00:00')
                   || coalesce(nullif(regexp_extract(published_at, '(Z|[+-]\d{2}:\d{2})$', 1), ''), 'Z')
                   AS TIMESTAMPTZ) END AS ts
  FROM b LEFT JOIN scored sc USING (rid)
),
silver AS (
  SELECT source, topic, title, description, content, url, author, published_at, extracted_at,
         extraction_date, ingestion_timestamp AT TIME ZONE 'UTC' AS ingestion_timestamp, ingestion_date,
         trim(regexp_replace(regexp_replace(coalesce(title, ''), '<[^>\n]*>', '', 'g'),
              '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ') AS clean_title,
         trim(regexp_replace(regexp_replace(coalesce(content, ''), '<[^>\n]*>', '', 'g'),
              '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ') AS clean_content,
         CAST(pol_d AS FLOAT) AS sentiment_polarity,
         CAST(subj_d AS FLOAT) AS sentiment_subjectivity,
         CASE WHEN pol_d > 0.1 THEN 'positive' WHEN pol_d < -0.1 THEN 'negative' ELSE 'neutral' END AS sentiment_label,
         list_filter(['gold', 'silver', 'copper', 'oil', 'crude', 'natural gas', 'wheat', 'corn',
                      'soybeans', 'coffee', 'sugar', 'cotton'],
                     lambda k: contains(lower(mention_text), k)) AS mentioned_commodities,
         list_sort(list_distinct(list_filter(regexp_extract_all(mention_text, '[\p{L}\p{N}_]+'),
                     lambda t: regexp_full_match(t, '[A-Z]{2,5}')
                               AND NOT list_contains(['THE', 'AND', 'FOR', 'ARE', 'BUT', 'NOT', 'YOU', 'ALL'], t))))
           AS mentioned_tickers,
         ts,
         CASE WHEN regexp_matches(published_at, '^\d{4}-\d{2}-\d{2}($|[T ])')
              THEN try_cast(substr(published_at, 1, 10) AS DATE) END AS publish_date
  FROM parsed
),
silver_rows AS (
  SELECT *, CAST(len(mentioned_commodities) AS INTEGER) AS commodity_count,
         CAST(len(mentioned_tickers) AS INTEGER) AS ticker_count,
         CAST(0.7 AS DOUBLE) + CAST(abs(sentiment_polarity) AS DOUBLE) * CAST(2.0 AS DOUBLE)
           + len(mentioned_commodities) * CAST(0.3 AS DOUBLE)
           + len(mentioned_tickers) * CAST(0.1 AS DOUBLE) AS impact_score,
         ts AT TIME ZONE 'UTC' AS publish_timestamp,
         CAST((epoch_us(ts) // 1000000 % 86400) // 3600 AS INTEGER) AS publish_hour,
         CAST(((epoch_us(ts) // 1000000) // 86400 + 4) % 7 + 1 AS INTEGER) AS publish_day_of_week,
         coalesce((epoch_us(ts) // 1000000 % 86400) // 3600 BETWEEN 9 AND 16, false) AS is_market_hours
  FROM silver
)
"""
