"""Bronze -> Silver enrichment.

``enrich_articles`` keeps every Bronze row (repeats included) and adds 17
columns. It is one narrow projection over the scan: text cleaning, sentiment,
mentions, impact and time features are all native expressions evaluated per
row, so enrichment never shuffles and scales linearly with the input.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirelens.functions.sentiment import NEGATORS, with_sentiment
from wirelens.functions.text import (COMMODITY_KEYWORDS, TICKER_STOP_WORDS, clean_text,
                                     commodities, joined_text, tickers)
from wirelens.functions.timefeatures import publish_time_columns
from wirelens.schemas import BRONZE_COLUMNS, SILVER_COLUMNS

# Impact score weights: a base for every article, plus polarity strength and
# the number of commodity and ticker mentions.
IMPACT_BASE = 0.7
IMPACT_POLARITY_WEIGHT = 2.0
IMPACT_COMMODITY_WEIGHT = 0.3
IMPACT_TICKER_WEIGHT = 0.1


def impact_score(polarity: Column, commodity_count: Column, ticker_count: Column,
                 base: float = IMPACT_BASE, polarity_weight: float = IMPACT_POLARITY_WEIGHT,
                 commodity_weight: float = IMPACT_COMMODITY_WEIGHT,
                 ticker_weight: float = IMPACT_TICKER_WEIGHT) -> Column:
    """base + |polarity|*w1 + commodities*w2 + tickers*w3, added in that order."""
    return (F.lit(base) + F.abs(polarity).cast("double") * F.lit(polarity_weight)
            + commodity_count * F.lit(commodity_weight)
            + ticker_count * F.lit(ticker_weight))


def run_stamps(as_of: dt.datetime | None = None) -> tuple[Column, Column]:
    """(timestamp, date) of the current run; ``as_of`` pins them for replays."""
    if as_of is None:
        return F.current_timestamp(), F.current_date()
    ts = F.lit(as_of).cast("timestamp")
    return ts, F.to_date(ts)


def publish_time_features(bronze: DataFrame) -> DataFrame:
    """published_at with its parsed time, date, hour, weekday and market-hours flag."""
    return bronze.select("published_at", *[c.alias(n) for n, c in publish_time_columns().items()])


def article_sentiment(bronze: DataFrame, lexicon: DataFrame) -> DataFrame:
    """url, topic, extracted_at and the article's lexicon sentiment."""
    scored = with_sentiment(bronze.select("url", "topic", "extracted_at", "title",
                                          "description", "content"), lexicon)
    return scored.select("url", "topic", "extracted_at", "sentiment_polarity",
                         "sentiment_subjectivity", "sentiment_label")


def enrich_articles(bronze: DataFrame, lexicon: DataFrame, *,
                    as_of: dt.datetime | None = None,
                    commodity_keywords: Sequence[str] = COMMODITY_KEYWORDS,
                    ticker_stop_words: Sequence[str] = TICKER_STOP_WORDS,
                    negators: Sequence[str] = NEGATORS,
                    whole_word_commodities: bool = False) -> DataFrame:
    """Turn Bronze rows into Silver rows (the 12 Bronze columns plus 17).

    Sentiment reads title, description and content; commodities and tickers
    read the raw title and content (the description is not scanned for
    mentions). Cleaned text is kept for display.
    """
    stamp_ts, stamp_date = run_stamps(as_of)
    base = bronze.select(*BRONZE_COLUMNS)
    scored = with_sentiment(base, lexicon, negators=negators)
    mention_text = joined_text("title", "content")
    enriched = scored.withColumns({
        "clean_title": clean_text("title"),
        "clean_content": clean_text("content"),
        "mentioned_commodities": commodities(mention_text, commodity_keywords,
                                             whole_word_commodities),
        "mentioned_tickers": tickers(mention_text, ticker_stop_words),
    })
    enriched = enriched.withColumns({
        "commodity_count": F.size("mentioned_commodities"),
        "ticker_count": F.size("mentioned_tickers"),
    })
    enriched = enriched.withColumns({
        "impact_score": impact_score(F.col("sentiment_polarity"), F.col("commodity_count"),
                                     F.col("ticker_count")),
        **publish_time_columns("published_at"),
        "transformation_timestamp": stamp_ts,
        "transformation_date": stamp_date,
    })
    return enriched.select(*SILVER_COLUMNS)
