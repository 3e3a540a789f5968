"""Jobs for dashboards, trends, tickers, data quality, labels and sketches.

Each job reads the whole input tables from ``data_dir`` and returns its
result. Silver is the enrichment of the whole Bronze table (see
``plans.common.silver``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wirelens.operators import dashboard as DB
from wirelens.operators import gold as G
from wirelens.operators import labels as L
from wirelens.operators import quality as Q
from wirelens.operators import research as RS
from wirelens.operators import sketches as SK
from wirelens.operators import tickers as TK
from wirelens.operators import trends as TR
from wirelens.plans.common import SILVER_CTE_SQL, bronze, lexicon, silver
from wirelens.session import work_root
from wirelens.sources.tables import read_table

DASHBOARD_DAY = dt.date(2026, 7, 15)


def _daily(spark, data_dir):
    return G.daily_sentiment(silver(spark, data_dir))


def _feed(spark, data_dir):
    return read_table(spark, data_dir, "feed_items", spread=True)


def _sources(spark, data_dir):
    return read_table(spark, data_dir, "news_sources")


def _labels(spark, data_dir):
    return read_table(spark, data_dir, "article_labels")


# --- dashboard -------------------------------------------------------------------
def articles_today(spark: SparkSession, data_dir: str, day: dt.date = DASHBOARD_DAY) -> DataFrame:
    return DB.articles_today(bronze(spark, data_dir), day)


def average_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return DB.average_sentiment(silver(spark, data_dir))


def high_impact_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return DB.high_impact_alerts(silver(spark, data_dir))


def sentiment_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return DB.sentiment_over_time(_daily(spark, data_dir))


def commodity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return DB.commodity_distribution(silver(spark, data_dir))


def recent_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return DB.recent_headlines(silver(spark, data_dir))


def trading_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    return DB.trading_signal(_daily(spark, data_dir))


# --- trends ----------------------------------------------------------------------
def rolling_sentiment_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.rolling_sentiment_7d(silver(spark, data_dir))


def sentiment_zscore_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.sentiment_zscore_alerts(_daily(spark, data_dir))


def signal_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.signal_changes(DB.trading_signal(_daily(spark, data_dir)))


def cumulative_sentiment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.cumulative_sentiment_index(_daily(spark, data_dir))


def commodity_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.commodity_sentiment_trend(G.commodity_mentions(silver(spark, data_dir)))


def sentiment_volatility_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.sentiment_volatility_weekly(silver(spark, data_dir))


def source_sentiment_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.source_sentiment_bias(silver(spark, data_dir))


def topic_sentiment_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.sentiment_divergence(silver(spark, data_dir))


def author_sentiment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return RS.author_sentiment_drift(silver(spark, data_dir))


def backtest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return RS.backtest_features(silver(spark, data_dir))


def corroborated_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return RS.corroborated_alerts(silver(spark, data_dir), _feed(spark, data_dir))


def article_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return RS.article_master(bronze(spark, data_dir), _feed(spark, data_dir), lexicon(spark, data_dir))


def topic_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.topic_hourly_volume(bronze(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.weekday_hour_profile(bronze(spark, data_dir))


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.trending_terms(bronze(spark, data_dir))


# --- tickers and commodities -----------------------------------------------------
def ticker_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return TK.ticker_mentions(silver(spark, data_dir))


def ticker_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return TK.ticker_daily_sentiment(TK.ticker_mentions(silver(spark, data_dir)))


def ticker_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers whose daily sentiment runs ahead of another's; articles are enriched once for both sides."""
    work_root(spark)
    return TK.ticker_lead_lag(ticker_daily_sentiment(spark, data_dir).checkpoint())


def top_tickers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return TK.top_tickers_daily(TK.ticker_daily_sentiment(TK.ticker_mentions(silver(spark, data_dir))))


def ticker_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return TK.ticker_first_seen(silver(spark, data_dir))


def ticker_mention_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return TK.ticker_mention_spikes(TK.ticker_daily_sentiment(TK.ticker_mentions(silver(spark, data_dir))))


def commodity_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return TK.commodity_cooccurrence(silver(spark, data_dir))


def ticker_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return TK.ticker_cooccurrence(silver(spark, data_dir))


def feed_symbol_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return TK.feed_symbol_agreement(_feed(spark, data_dir))


# --- data quality ----------------------------------------------------------------
def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.source_quality_report(bronze(spark, data_dir))


def inactive_source_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.inactive_source_articles(bronze(spark, data_dir), _sources(spark, data_dir))


def refetch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.refetch_history(bronze(spark, data_dir))


def cross_topic_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.cross_topic_articles(bronze(spark, data_dir))


def source_topic_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.source_topic_volume(bronze(spark, data_dir), _sources(spark, data_dir))


def extraction_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.extraction_lag_report(bronze(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.late_arrivals(bronze(spark, data_dir))


def multi_source_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.multi_source_union(bronze(spark, data_dir), _feed(spark, data_dir))


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.author_activity(silver(spark, data_dir))


# --- labels ------------------------------------------------------------------------
def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.label_agreement(silver(spark, data_dir), _labels(spark, data_dir))


def annotator_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.annotator_disagreements(_labels(spark, data_dir))


# --- sketches ----------------------------------------------------------------------
def approx_distinct_articles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return SK.approx_distinct_articles_daily(bronze(spark, data_dir))


def impact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return SK.impact_quantiles(silver(spark, data_dir))


def extraction_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return SK.extraction_lag_quantiles(bronze(spark, data_dir))


def approx_top_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return SK.approx_top_tickers(TK.ticker_mentions(silver(spark, data_dir)))


# Reference SQL (DuckDB, over the input tables registered as views).
_DAILY_CTE = SILVER_CTE_SQL + """,
daily AS (
  SELECT publish_date, topic, avg(CAST(sentiment_polarity AS DOUBLE)) AS avg_sentiment, count(*) AS article_count
  FROM silver_rows GROUP BY publish_date, topic)
"""

_FEATURES_CTE = SILVER_CTE_SQL + """,
lagged AS (
  SELECT *, (epoch_us(try_cast(extracted_at AS TIMESTAMPTZ)) - epoch_us(ts)) / 1e6 AS lag
  FROM silver_rows)
"""

ARTICLES_TODAY_SQL = SILVER_CTE_SQL + """
SELECT topic, count(*) AS articles, count(DISTINCT url) AS distinct_urls
FROM silver_rows WHERE publish_date = DATE '2026-07-15'
GROUP BY ROLLUP (topic)"""

AVERAGE_SENTIMENT_SQL = SILVER_CTE_SQL + """
SELECT count(*) AS articles, avg(CAST(sentiment_polarity AS DOUBLE)) AS avg_sentiment FROM silver_rows"""

HIGH_IMPACT_ALERTS_SQL = SILVER_CTE_SQL + """
SELECT url, topic, title, extracted_at, publish_timestamp, sentiment_label, impact_score
FROM silver_rows WHERE impact_score >= 2.5"""

SENTIMENT_OVER_TIME_SQL = _DAILY_CTE + """
SELECT publish_date,
       max(avg_sentiment) FILTER (WHERE topic = 'bitcoin') AS bitcoin,
       max(avg_sentiment) FILTER (WHERE topic = 'gold') AS gold,
       max(avg_sentiment) FILTER (WHERE topic = 'silver') AS silver
FROM daily WHERE publish_date IS NOT NULL AND topic IN ('bitcoin', 'gold', 'silver')
GROUP BY publish_date ORDER BY publish_date"""

COMMODITY_DISTRIBUTION_SQL = SILVER_CTE_SQL + """,
m AS (SELECT unnest(mentioned_commodities) AS commodity, sentiment_polarity FROM silver_rows),
per AS (SELECT commodity, count(*) AS mentions, avg(CAST(sentiment_polarity AS DOUBLE)) AS avg_sentiment
        FROM m GROUP BY commodity)
SELECT commodity, mentions, mentions / sum(mentions) OVER () AS share, avg_sentiment FROM per"""

RECENT_HEADLINES_SQL = SILVER_CTE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY publish_timestamp DESC, url ASC NULLS FIRST, topic ASC NULLS FIRST,
                               extracted_at ASC NULLS FIRST) AS INTEGER) AS rank,
       clean_title, url, topic, source, publish_timestamp, sentiment_label, sentiment_polarity
FROM silver_rows WHERE publish_timestamp IS NOT NULL
ORDER BY rank LIMIT 20"""

TRADING_SIGNAL_SQL = _DAILY_CTE + """
SELECT publish_date, topic, avg_sentiment, article_count,
       CASE WHEN avg_sentiment > 0.1 THEN 'bullish' WHEN avg_sentiment < -0.1 THEN 'bearish'
            ELSE 'neutral' END AS signal
FROM daily WHERE publish_date IS NOT NULL"""

ROLLING_SENTIMENT_7D_SQL = SILVER_CTE_SQL + """,
d AS (SELECT topic, publish_date, count(*) AS n, sum(CAST(sentiment_polarity AS DOUBLE)) AS sp
      FROM silver_rows WHERE publish_date IS NOT NULL GROUP BY topic, publish_date)
SELECT a.topic, a.publish_date, sum(b.n) AS articles_7d, sum(b.sp) / sum(b.n) AS rolling_sentiment
FROM d a JOIN d b ON a.topic = b.topic AND b.publish_date BETWEEN a.publish_date - 6 AND a.publish_date
GROUP BY a.topic, a.publish_date"""

CUMULATIVE_SENTIMENT_INDEX_SQL = _DAILY_CTE + """
SELECT topic, publish_date, avg_sentiment,
       sum(avg_sentiment) OVER (PARTITION BY topic ORDER BY publish_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sentiment_index
FROM daily WHERE publish_date IS NOT NULL"""

SIGNAL_CHANGES_SQL = _DAILY_CTE + """,
s AS (SELECT topic, publish_date,
             CASE WHEN avg_sentiment > 0.1 THEN 'bullish' WHEN avg_sentiment < -0.1 THEN 'bearish'
                  ELSE 'neutral' END AS signal
      FROM daily WHERE publish_date IS NOT NULL),
p AS (SELECT *, lag(publish_date) OVER (PARTITION BY topic ORDER BY publish_date) AS previous_date,
             lag(signal) OVER (PARTITION BY topic ORDER BY publish_date) AS previous_signal FROM s)
SELECT topic, publish_date, previous_date, previous_signal, signal
FROM p WHERE previous_date IS NOT NULL AND signal <> previous_signal"""

SENTIMENT_VOLATILITY_WEEKLY_SQL = SILVER_CTE_SQL + """
SELECT topic, CAST(date_trunc('week', publish_date) AS DATE) AS week_start, count(*) AS articles,
       avg(CAST(sentiment_polarity AS DOUBLE)) AS mean_polarity,
       stddev_samp(CAST(sentiment_polarity AS DOUBLE)) AS std_polarity,
       min(CAST(sentiment_polarity AS DOUBLE)) AS min_polarity,
       max(CAST(sentiment_polarity AS DOUBLE)) AS max_polarity
FROM silver_rows WHERE publish_date IS NOT NULL GROUP BY ALL"""

TOPIC_HOURLY_VOLUME_SQL = SILVER_CTE_SQL + """
SELECT topic, CAST(publish_timestamp AS DATE) AS publish_day, publish_hour, count(*) AS articles,
       count(DISTINCT url) AS distinct_urls
FROM silver_rows WHERE publish_timestamp IS NOT NULL GROUP BY ALL"""

WEEKDAY_HOUR_PROFILE_SQL = SILVER_CTE_SQL + """,
share AS (SELECT topic, count(*) FILTER (WHERE is_market_hours) / count(*) AS topic_market_share
          FROM silver_rows GROUP BY topic)
SELECT s.topic, publish_day_of_week, publish_hour, count(*) AS articles, any_value(topic_market_share) AS topic_market_share
FROM silver_rows s JOIN share USING (topic) WHERE publish_timestamp IS NOT NULL GROUP BY ALL"""

TICKER_MENTIONS_SQL = SILVER_CTE_SQL + """
SELECT unnest(mentioned_tickers) AS ticker, url, topic, extracted_at, publish_date, sentiment_polarity,
       impact_score
FROM silver_rows"""

_TICKER_DAILY_CTE = SILVER_CTE_SQL + """,
tm AS (SELECT unnest(mentioned_tickers) AS ticker, url, publish_date, sentiment_polarity, impact_score
       FROM silver_rows),
td AS (SELECT ticker, publish_date, count(*) AS mentions, count(DISTINCT url) AS distinct_urls,
              avg(CAST(sentiment_polarity AS DOUBLE)) AS avg_sentiment, avg(impact_score) AS avg_impact
       FROM tm GROUP BY ticker, publish_date)
"""

TICKER_DAILY_SENTIMENT_SQL = _TICKER_DAILY_CTE + " SELECT * FROM td"

TICKER_LEAD_LAG_SQL = _TICKER_DAILY_CTE + """,
p AS (SELECT a.ticker AS leader, b.ticker AS follower, CAST(b.publish_date - a.publish_date AS INTEGER) AS lag_days,
             a.avg_sentiment AS x, b.avg_sentiment AS y
      FROM td a JOIN td b ON b.publish_date - a.publish_date BETWEEN 1 AND 5)
SELECT leader, follower, lag_days, count(*) AS days, corr(x, y) AS correlation
FROM p GROUP BY leader, follower, lag_days
HAVING count(*) >= 30 AND stddev_samp(x) > 1e-9 AND stddev_samp(y) > 1e-9"""

TOP_TICKERS_DAILY_SQL = _TICKER_DAILY_CTE + """,
r AS (SELECT publish_date, CAST(row_number() OVER (PARTITION BY publish_date ORDER BY mentions DESC, ticker)
                                AS INTEGER) AS rank, ticker, mentions
      FROM td WHERE publish_date IS NOT NULL)
SELECT * FROM r WHERE rank <= 10"""

TICKER_MENTION_SPIKES_SQL = _TICKER_DAILY_CTE + """,
d AS (SELECT ticker, publish_date, mentions FROM td WHERE publish_date IS NOT NULL),
sb AS (SELECT a.ticker, a.publish_date, a.mentions,
             coalesce(sum(p.mentions), 0) / 7.0 AS baseline
      FROM d a LEFT JOIN d p ON p.ticker = a.ticker
                            AND p.publish_date BETWEEN a.publish_date - 7 AND a.publish_date - 1
      GROUP BY a.ticker, a.publish_date, a.mentions)
SELECT ticker, publish_date, mentions, CAST(baseline AS DOUBLE) AS baseline,
       CASE WHEN baseline > 0 THEN mentions / baseline END AS ratio
FROM sb WHERE mentions >= 5 AND mentions >= 3 * baseline"""

TICKER_FIRST_SEEN_SQL = SILVER_CTE_SQL + """,
tm AS (SELECT unnest(mentioned_tickers) AS ticker, url, source, publish_timestamp FROM silver_rows),
f AS (SELECT ticker, min(publish_timestamp) AS first_seen, count(*) AS total_mentions FROM tm GROUP BY ticker),
r AS (SELECT ticker, url, source, row_number() OVER (PARTITION BY ticker
                                   ORDER BY publish_timestamp, url NULLS FIRST, source NULLS FIRST) AS rn
      FROM tm WHERE publish_timestamp IS NOT NULL)
SELECT f.ticker, first_seen, r.url AS first_url, r.source AS first_source, total_mentions
FROM f JOIN r ON r.ticker = f.ticker AND r.rn = 1"""

COMMODITY_COOCCURRENCE_SQL = SILVER_CTE_SQL + """,
c AS (SELECT row_number() OVER () AS k, list_sort(list_distinct(mentioned_commodities)) AS cs,
             sentiment_polarity FROM silver_rows),
e AS (SELECT k, unnest(cs) AS c, sentiment_polarity FROM c)
SELECT a.c AS commodity_a, b.c AS commodity_b, count(*) AS articles,
       avg(CAST(a.sentiment_polarity AS DOUBLE)) AS avg_sentiment
FROM e a JOIN e b ON a.k = b.k AND a.c < b.c GROUP BY ALL"""

TICKER_COOCCURRENCE_SQL = SILVER_CTE_SQL + """,
u AS (SELECT url, unnest(mentioned_tickers) AS t FROM silver_rows WHERE url IS NOT NULL),
ut AS (SELECT DISTINCT url, t FROM u),
d AS (SELECT url, min(publish_date) AS d FROM silver_rows WHERE url IS NOT NULL GROUP BY url)
SELECT a.t AS ticker_a, b.t AS ticker_b, count(*) AS articles, min(d.d) AS first_date
FROM ut a JOIN ut b ON a.url = b.url AND a.t < b.t JOIN d ON d.url = a.url
GROUP BY ALL HAVING count(*) >= 2"""

SOURCE_QUALITY_REPORT_SQL = SILVER_CTE_SQL + """,
g AS (SELECT source, count(*) AS rows, count(DISTINCT url) AS distinct_urls,
             count(*) FILTER (WHERE title IS NULL) AS null_title,
             count(*) FILTER (WHERE content IS NULL) AS null_content,
             count(*) FILTER (WHERE author IS NULL) AS null_author,
             count(*) FILTER (WHERE ts IS NULL) AS bad_time,
             count(*) FILTER (WHERE title = '[Removed]') AS removed
      FROM silver_rows GROUP BY source),
x AS (SELECT source, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM raw_articles) GROUP BY source)
SELECT g.*, rows - distinct_rows AS exact_repeats FROM g JOIN x USING (source)"""

INACTIVE_SOURCE_ARTICLES_SQL = """
SELECT a.source, CASE WHEN s.source IS NULL THEN 'unknown' ELSE 'inactive' END AS status,
       count(*) AS rows, max(a.extracted_at) AS last_extracted_at
FROM raw_articles a LEFT JOIN news_sources s ON s.source = a.source
WHERE s.source IS NULL OR NOT s.active GROUP BY ALL"""

REFETCH_HISTORY_SQL = """
SELECT url, topic, count(*) AS fetches, count(DISTINCT extracted_at) AS distinct_fetches,
       min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at,
       count(DISTINCT description) AS description_versions
FROM raw_articles WHERE url IS NOT NULL GROUP BY url, topic"""

CROSS_TOPIC_ARTICLES_SQL = """
SELECT url, list_sort(list_distinct(list(topic))) AS topics, count(*) AS rows
FROM raw_articles WHERE url IS NOT NULL GROUP BY url HAVING count(DISTINCT topic) >= 2"""

SOURCE_TOPIC_VOLUME_SQL = """
WITH per AS (SELECT source, topic, count(*) AS rows, count(DISTINCT url) AS distinct_urls
             FROM raw_articles GROUP BY source, topic)
SELECT per.source, topic, provider, country, rows, distinct_urls,
       rows / sum(rows) OVER (PARTITION BY per.source) AS share_of_source
FROM per LEFT JOIN news_sources s ON s.source = per.source"""

EXTRACTION_LAG_REPORT_SQL = _FEATURES_CTE + """
SELECT source, count(*) AS timed_rows, count(*) FILTER (WHERE lag > 86400) AS late_rows,
       count(*) FILTER (WHERE lag < 0) AS early_rows, avg(lag) AS mean_lag_s, max(lag) AS max_lag_s
FROM lagged WHERE lag IS NOT NULL GROUP BY source"""

LATE_ARRIVALS_SQL = _FEATURES_CTE + """
SELECT url, topic, source, publish_date, extraction_date, lag / 86400.0 AS lag_days
FROM lagged WHERE lag > 86400"""

MULTI_SOURCE_UNION_SQL = """
SELECT 'raw_articles' AS feed, source, topic, title, description, content, url, author, published_at,
       extracted_at, extraction_date, ingestion_timestamp AT TIME ZONE 'UTC' AS ingestion_timestamp,
       ingestion_date
FROM raw_articles
UNION ALL
SELECT 'feed_items', source, topic, title, NULL, content, url, NULL, published_at, extracted_at,
       extraction_date, ingestion_timestamp AT TIME ZONE 'UTC', ingestion_date
FROM feed_items"""

ANNOTATOR_DISAGREEMENTS_SQL = """
WITH l AS (SELECT url, annotator, labeled_at, lower(trim(label)) AS label FROM article_labels
           WHERE label IS NOT NULL)
SELECT url, list_sort(list_distinct(list(label))) AS labels, count(DISTINCT annotator) AS annotators,
       max(labeled_at) AT TIME ZONE 'UTC' AS last_labeled_at
FROM l GROUP BY url HAVING count(DISTINCT label) >= 2"""

LABEL_AGREEMENT_SQL = SILVER_CTE_SQL + """,
l AS (SELECT url, lower(trim(label)) AS label FROM article_labels),
c AS (SELECT url, label, count(*) AS n FROM l WHERE label IN ('positive', 'negative', 'neutral')
      GROUP BY url, label),
a AS (SELECT url, label AS analyst_label FROM
        (SELECT *, row_number() OVER (PARTITION BY url ORDER BY n DESC, label) AS rn FROM c) WHERE rn = 1),
p AS (SELECT url, sentiment_label AS predicted_label FROM
        (SELECT url, sentiment_label, row_number() OVER (PARTITION BY url
                 ORDER BY extracted_at DESC, topic DESC) AS rn FROM silver_rows WHERE url IS NOT NULL)
      WHERE rn = 1)
SELECT analyst_label, predicted_label, count(*) AS urls FROM a JOIN p USING (url) GROUP BY ALL"""

SOURCE_SENTIMENT_BIAS_SQL = SILVER_CTE_SQL + """,
td AS (SELECT topic, publish_date, avg(CAST(sentiment_polarity AS DOUBLE)) AS td_mean
       FROM silver_rows GROUP BY topic, publish_date),
r AS (SELECT s.source, CAST(s.sentiment_polarity AS DOUBLE) AS p, td.td_mean
      FROM silver_rows s JOIN td ON s.topic = td.topic AND s.publish_date IS NOT DISTINCT FROM td.publish_date)
SELECT source, count(*) AS articles, avg(p) AS avg_sentiment, avg(td_mean) AS expected_sentiment,
       avg(p) - avg(td_mean) AS bias
FROM r GROUP BY source"""

COMMODITY_SENTIMENT_TREND_SQL = SILVER_CTE_SQL + """,
m AS (SELECT unnest(mentioned_commodities) AS commodity, publish_date, sentiment_polarity FROM silver_rows),
d AS (SELECT commodity, publish_date, count(*) AS n, sum(CAST(sentiment_polarity AS DOUBLE)) AS sp
      FROM m WHERE publish_date IS NOT NULL GROUP BY commodity, publish_date)
SELECT a.commodity, a.publish_date, sum(b.n) AS mentions_7d, sum(b.sp) / sum(b.n) AS rolling_sentiment
FROM d a JOIN d b ON a.commodity = b.commodity AND b.publish_date BETWEEN a.publish_date - 6 AND a.publish_date
GROUP BY a.commodity, a.publish_date"""

SENTIMENT_ZSCORE_ALERTS_SQL = _DAILY_CTE + """,
d AS (SELECT topic, publish_date, avg_sentiment FROM daily WHERE publish_date IS NOT NULL),
zb AS (SELECT a.topic, a.publish_date, a.avg_sentiment, count(p.avg_sentiment) AS n,
             avg(p.avg_sentiment) AS baseline_mean, stddev_samp(p.avg_sentiment) AS baseline_std
      FROM d a LEFT JOIN d p ON p.topic = a.topic
                            AND p.publish_date BETWEEN a.publish_date - 30 AND a.publish_date - 1
      GROUP BY a.topic, a.publish_date, a.avg_sentiment)
SELECT topic, publish_date, avg_sentiment, baseline_mean, baseline_std,
       (avg_sentiment - baseline_mean) / baseline_std AS zscore
FROM zb WHERE n >= 5 AND baseline_std > 0 AND abs((avg_sentiment - baseline_mean) / baseline_std) >= 2"""

FEED_SYMBOL_AGREEMENT_SQL = r"""
WITH f AS (
  SELECT source,
         list_distinct(list_filter(list_transform(coalesce(symbols, []), lambda s: upper(s)),
                                   lambda s: s IS NOT NULL)) AS tagged,
         list_distinct(list_filter(regexp_extract_all(concat_ws(' ', coalesce(title, ''), coalesce(content, '')),
                                                      '[\p{L}\p{N}_]+'),
                       lambda t: regexp_full_match(t, '[A-Z]{2,5}')
                                 AND NOT list_contains(['THE', 'AND', 'FOR', 'ARE', 'BUT', 'NOT', 'YOU', 'ALL'], t)))
           AS found
  FROM feed_items)
SELECT source, count(*) AS items, count(*) FILTER (WHERE len(tagged) > 0) AS tagged_items,
       sum(len(list_intersect(tagged, found)))::BIGINT AS both,
       sum(len(list_filter(tagged, lambda t: NOT list_contains(found, t))))::BIGINT AS tagged_only,
       sum(len(list_filter(found, lambda t: NOT list_contains(tagged, t))))::BIGINT AS found_only
FROM f GROUP BY source"""

AUTHOR_ACTIVITY_SQL = SILVER_CTE_SQL + r""",
a AS (
  SELECT source, url, sentiment_polarity,
         unnest(list_distinct(list_filter(list_transform(
           string_split(lower(regexp_replace(
             regexp_replace(author, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'),
             '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), ','),
           lambda x: trim(x)), lambda x: x <> ''))) AS author
  FROM silver_rows
  WHERE author IS NOT NULL
    AND NOT regexp_full_match(author, '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')),
p AS (SELECT source, author, count(DISTINCT url) AS articles, count(*) AS rows,
             avg(CAST(sentiment_polarity AS DOUBLE)) AS avg_sentiment
      FROM a GROUP BY source, author),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY source ORDER BY articles DESC, author) AS INTEGER) AS rank FROM p)
SELECT source, author, rank, articles, rows, avg_sentiment FROM r WHERE rank <= 5"""

TRENDING_TERMS_SQL = SILVER_CTE_SQL + r""",
t AS (SELECT url, publish_date,
             unnest(regexp_extract_all(lower(concat_ws(' ', clean_title, clean_content)), '\p{L}{4,}')) AS term
      FROM silver_rows WHERE url IS NOT NULL AND publish_date IS NOT NULL),
d AS (SELECT term, publish_date, count(*) AS df FROM (SELECT DISTINCT url, publish_date, term FROM t)
      GROUP BY term, publish_date),
s AS (SELECT a.term, a.publish_date, a.df, a.df / (1 + coalesce(sum(p.df), 0)) AS score
      FROM d a LEFT JOIN d p ON p.term = a.term AND p.publish_date BETWEEN a.publish_date - 7 AND a.publish_date - 1
      GROUP BY a.term, a.publish_date, a.df),
r AS (SELECT publish_date, CAST(row_number() OVER (PARTITION BY publish_date ORDER BY score DESC, df DESC, term)
                                AS INTEGER) AS rank, term, df, score
      FROM s WHERE df >= 3)
SELECT publish_date, rank, term, df, score FROM r WHERE rank <= 20"""

TOPIC_SENTIMENT_DIVERGENCE_SQL = SILVER_CTE_SQL + """,
t AS (SELECT publish_date, topic, avg(CAST(sentiment_polarity AS DOUBLE)) AS ts, count(*) AS n
      FROM silver_rows GROUP BY publish_date, topic),
m AS (SELECT publish_date, unnest(mentioned_commodities) AS commodity, sentiment_polarity FROM silver_rows),
c AS (SELECT publish_date, commodity, avg(CAST(sentiment_polarity AS DOUBLE)) AS cs, count(*) AS k
      FROM m GROUP BY publish_date, commodity)
SELECT publish_date, topic, commodity, ts AS topic_sentiment, n AS topic_articles, cs AS commodity_sentiment,
       k AS commodity_mentions, ts - cs AS gap
FROM t JOIN c USING (publish_date)
WHERE abs(ts) > 1e-9 AND abs(cs) > 1e-9 AND sign(ts) <> sign(cs)"""

_WHITE_SQL = r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"

AUTHOR_SENTIMENT_DRIFT_SQL = SILVER_CTE_SQL + f""",
n AS (SELECT CAST(date_trunc('week', publish_date) AS DATE) AS w, CAST(sentiment_polarity AS DOUBLE) AS p,
             unnest(list_distinct(list_transform(string_split(author, ','),
                 lambda x: lower(trim(regexp_replace(x, '{_WHITE_SQL}', ' ', 'g')))))) AS author
      FROM silver_rows WHERE publish_date IS NOT NULL AND author IS NOT NULL),
g AS (SELECT author, w, count(*) AS k, avg(p) AS m FROM n WHERE author <> '' GROUP BY ALL)
SELECT a.author, a.w AS week_start, a.k AS articles, b.k AS previous_articles, a.m AS mean_sentiment,
       b.m AS previous_sentiment, a.m - b.m AS shift
FROM g a JOIN g b ON a.author = b.author AND b.w = a.w - 7"""

# Every day is worked out on its own from all rows known by then.
BACKTEST_FEATURES_SQL = SILVER_CTE_SQL + """,
s AS (SELECT *, CAST(extraction_date AS DATE) AS day, CAST(sentiment_polarity AS DOUBLE) AS p
      FROM silver_rows WHERE url IS NOT NULL),
d AS (SELECT topic, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS as_of_date
      FROM s GROUP BY topic),
v AS (SELECT d.topic, d.as_of_date, s.publish_date, s.p, s.impact_score
      FROM d JOIN s ON s.topic = d.topic AND s.day <= d.as_of_date
      QUALIFY row_number() OVER (PARTITION BY d.topic, d.as_of_date, s.url
          ORDER BY extracted_at DESC, description DESC NULLS LAST, title DESC NULLS LAST,
                   content DESC NULLS LAST, published_at DESC NULLS LAST) = 1)
SELECT topic, as_of_date, count(*) FILTER (publish_date = as_of_date) AS articles_1d,
       avg(p) FILTER (publish_date = as_of_date) AS sentiment_1d,
       count(*) FILTER (publish_date BETWEEN as_of_date - 6 AND as_of_date) AS articles_7d,
       avg(p) FILTER (publish_date BETWEEN as_of_date - 6 AND as_of_date) AS sentiment_7d,
       avg(impact_score) FILTER (publish_date BETWEEN as_of_date - 6 AND as_of_date) AS impact_7d
FROM v GROUP BY topic, as_of_date"""
