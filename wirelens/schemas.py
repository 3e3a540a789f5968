"""Declared schemas of every table the engine reads or writes.

Nothing is inferred: a field that is NULL in a whole batch still has its type,
and column order is fixed.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, TS, D = T.StringType(), T.TimestampType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BRONZE = _struct(
    ("source", S), ("topic", S), ("title", S), ("description", S), ("content", S),
    ("url", S), ("author", S), ("published_at", S), ("extracted_at", S),
    ("extraction_date", S), ("ingestion_timestamp", TS), ("ingestion_date", D),
)
BRONZE_COLUMNS = BRONZE.fieldNames()
BRONZE_PARTITIONS = ["extraction_date", "topic"]

FEED_ITEMS = _struct(
    ("source", S), ("topic", S), ("title", S), ("content", S), ("url", S),
    ("published_at", S), ("extracted_at", S), ("extraction_date", S), ("language", S),
    ("symbols", T.ArrayType(S)), ("ingestion_timestamp", TS), ("ingestion_date", D),
)

NEWS_RESPONSES = _struct(
    ("response_id", T.LongType()), ("source", S), ("topic", S), ("requested_at", TS),
    ("status_code", T.IntegerType()), ("body", S), ("error", S),
)

NEWS_SOURCES = _struct(
    ("source", S), ("endpoint", S), ("provider", S), ("country", S), ("language", S),
    ("active", T.BooleanType()), ("added_at", TS),
)

SENTIMENT_LEXICON = _struct(
    ("word", S), ("pos", S), ("polarity", T.DoubleType()),
    ("subjectivity", T.DoubleType()), ("intensity", T.DoubleType()),
)

ARTICLE_LABELS = _struct(
    ("label_id", T.LongType()), ("url", S), ("topic", S), ("label", S),
    ("annotator", S), ("labeled_at", TS),
)

# One element of a news API response's "articles" list.
PAYLOAD_ARTICLE = _struct(
    ("source", _struct(("id", S), ("name", S))), ("author", S), ("title", S),
    ("description", S), ("url", S), ("urlToImage", S), ("publishedAt", S), ("content", S),
)
CORRUPT_RECORD = "_corrupt_record"
PAYLOAD = _struct(
    ("status", S), ("totalResults", T.LongType()),
    ("articles", T.ArrayType(PAYLOAD_ARTICLE)), (CORRUPT_RECORD, S),
)

SILVER_ADDED = _struct(
    ("clean_title", S), ("clean_content", S),
    ("sentiment_polarity", T.FloatType()), ("sentiment_subjectivity", T.FloatType()),
    ("sentiment_label", S), ("mentioned_commodities", T.ArrayType(S)),
    ("mentioned_tickers", T.ArrayType(S)), ("commodity_count", T.IntegerType()),
    ("ticker_count", T.IntegerType()), ("impact_score", T.DoubleType()),
    ("publish_timestamp", TS), ("publish_date", D), ("publish_hour", T.IntegerType()),
    ("publish_day_of_week", T.IntegerType()), ("is_market_hours", T.BooleanType()),
    ("transformation_timestamp", TS), ("transformation_date", D),
)
SILVER_COLUMNS = BRONZE_COLUMNS + SILVER_ADDED.fieldNames()
SILVER_PARTITIONS = ["transformation_date", "topic", "sentiment_label"]

# Columns that identify one Bronze row (one fetch of one article under one topic).
FETCH_IDENTITY = ["source", "topic", "url", "extracted_at"]

TABLE_SCHEMAS = {
    "raw_articles": BRONZE,
    "feed_items": FEED_ITEMS,
    "news_responses": NEWS_RESPONSES,
    "news_sources": NEWS_SOURCES,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "article_labels": ARTICLE_LABELS,
}
