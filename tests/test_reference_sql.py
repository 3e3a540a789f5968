"""Each job against its reference SQL, run by DuckDB over the same input tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck
from wirelens.plans import analytics as A
from wirelens.plans import gold as G
from wirelens.plans import ingest as I
from wirelens.plans import keywords as K
from wirelens.plans import pipeline as P
from wirelens.plans import steps as S
from wirelens.streaming import jobs as J

CASES = [
    (G.article_sentiment, G.ARTICLE_SENTIMENT_SQL),
    (G.publish_time_features, G.PUBLISH_TIME_FEATURES_SQL),
    (G.daily_sentiment, G.DAILY_SENTIMENT_SQL),
    (G.commodity_mentions, G.COMMODITY_MENTIONS_SQL),
    (G.commodity_analysis, G.COMMODITY_ANALYSIS_SQL),
    (G.top_by_impact, G.TOP_BY_IMPACT_SQL),
    (G.dedup_title_date, G.DEDUP_TITLE_DATE_SQL),
    (G.high_impact_articles, G.HIGH_IMPACT_ARTICLES_SQL),
    (I.parse_payloads, I.PARSE_PAYLOADS_SQL),
    (I.fetch_status_report, I.FETCH_STATUS_REPORT_SQL),
    (A.articles_today, A.ARTICLES_TODAY_SQL),
    (A.average_sentiment, A.AVERAGE_SENTIMENT_SQL),
    (A.high_impact_alerts, A.HIGH_IMPACT_ALERTS_SQL),
    (A.sentiment_over_time, A.SENTIMENT_OVER_TIME_SQL),
    (A.commodity_distribution, A.COMMODITY_DISTRIBUTION_SQL),
    (A.recent_headlines, A.RECENT_HEADLINES_SQL),
    (A.trading_signal, A.TRADING_SIGNAL_SQL),
    (A.rolling_sentiment_7d, A.ROLLING_SENTIMENT_7D_SQL),
    (A.cumulative_sentiment_index, A.CUMULATIVE_SENTIMENT_INDEX_SQL),
    (A.signal_changes, A.SIGNAL_CHANGES_SQL),
    (A.sentiment_volatility_weekly, A.SENTIMENT_VOLATILITY_WEEKLY_SQL),
    (A.topic_hourly_volume, A.TOPIC_HOURLY_VOLUME_SQL),
    (A.weekday_hour_profile, A.WEEKDAY_HOUR_PROFILE_SQL),
    (A.ticker_mentions, A.TICKER_MENTIONS_SQL),
    (A.ticker_daily_sentiment, A.TICKER_DAILY_SENTIMENT_SQL),
    (A.ticker_lead_lag, A.TICKER_LEAD_LAG_SQL),
    (K.add_commodity_keywords, K.ADD_COMMODITY_KEYWORDS_SQL),
    (I.extract_to_bronze, I.EXTRACT_TO_BRONZE_SQL),
    (I.fetch_within_limits, I.FETCH_WITHIN_LIMITS_SQL),
    (A.top_tickers_daily, A.TOP_TICKERS_DAILY_SQL),
    (A.ticker_mention_spikes, A.TICKER_MENTION_SPIKES_SQL),
    (A.ticker_first_seen, A.TICKER_FIRST_SEEN_SQL),
    (A.commodity_cooccurrence, A.COMMODITY_COOCCURRENCE_SQL),
    (A.ticker_cooccurrence, A.TICKER_COOCCURRENCE_SQL),
    (A.source_quality_report, A.SOURCE_QUALITY_REPORT_SQL),
    (A.inactive_source_articles, A.INACTIVE_SOURCE_ARTICLES_SQL),
    (A.refetch_history, A.REFETCH_HISTORY_SQL),
    (A.cross_topic_articles, A.CROSS_TOPIC_ARTICLES_SQL),
    (A.source_topic_volume, A.SOURCE_TOPIC_VOLUME_SQL),
    (A.extraction_lag_report, A.EXTRACTION_LAG_REPORT_SQL),
    (A.late_arrivals, A.LATE_ARRIVALS_SQL),
    (A.multi_source_union, A.MULTI_SOURCE_UNION_SQL),
    (A.annotator_disagreements, A.ANNOTATOR_DISAGREEMENTS_SQL),
    (A.label_agreement, A.LABEL_AGREEMENT_SQL),
    (A.source_sentiment_bias, A.SOURCE_SENTIMENT_BIAS_SQL),
    (A.author_sentiment_drift, A.AUTHOR_SENTIMENT_DRIFT_SQL),
    (A.backtest_features, A.BACKTEST_FEATURES_SQL),
    (I.plan_follow_up_requests, I.PLAN_FOLLOW_UP_REQUESTS_SQL),
    (A.topic_sentiment_divergence, A.TOPIC_SENTIMENT_DIVERGENCE_SQL),
    (A.commodity_sentiment_trend, A.COMMODITY_SENTIMENT_TREND_SQL),
    (A.sentiment_zscore_alerts, A.SENTIMENT_ZSCORE_ALERTS_SQL),
    (A.feed_symbol_agreement, A.FEED_SYMBOL_AGREEMENT_SQL),
    (P.reprocess_extraction_dates, P.REPROCESS_EXTRACTION_DATES_SQL),
    (P.daily_sentiment_incremental, P.DAILY_SENTIMENT_INCREMENTAL_SQL),
    (P.bronze_schema_evolution, P.BRONZE_SCHEMA_EVOLUTION_SQL),
    (P.quarantine_invalid_articles, P.QUARANTINE_INVALID_ARTICLES_SQL),
    (J.stream_enrich, J.STREAM_ENRICH_SQL),
    (J.stream_high_impact_alerts, J.STREAM_HIGH_IMPACT_ALERTS_SQL),
    (J.stream_daily_sentiment, J.STREAM_DAILY_SENTIMENT_SQL),
    (J.stream_dedup_articles, J.STREAM_DEDUP_ARTICLES_SQL),
    (A.author_activity, A.AUTHOR_ACTIVITY_SQL),
    (A.trending_terms, A.TRENDING_TERMS_SQL),
    (I.payload_field_coverage, I.PAYLOAD_FIELD_COVERAGE_SQL),
    (S.table_scan, S.TABLE_SCAN_SQL),
    (S.row_counts, S.ROW_COUNTS_SQL),
    (S.extraction_stamps, S.EXTRACTION_STAMPS_SQL),
    (S.clean_text, S.CLEAN_TEXT_SQL),
    (S.article_text, S.ARTICLE_TEXT_SQL),
    (S.extract_commodities, S.EXTRACT_COMMODITIES_SQL),
    (S.extract_tickers, S.EXTRACT_TICKERS_SQL),
    (S.mention_counts, S.MENTION_COUNTS_SQL),
    (S.impact_score, S.IMPACT_SCORE_SQL),
    (S.market_hours, S.MARKET_HOURS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    got = job(spark, data_dir).collect()
    want = duck(data_dir).execute(sql).fetchall()
    assert_same_rows(got, want)
