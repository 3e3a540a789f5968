"""Alerts confirmed by a second feed and records merged from both feeds, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from wirelens.operators.research import article_master, corroborated_alerts

SILVER = ("url string, source string, publish_timestamp timestamp, mentioned_tickers array<string>, "
          "impact_score double")
FEED = ("source string, topic string, title string, content string, url string, published_at string, "
        "extracted_at string, symbols array<string>")
BRONZE = ("source string, topic string, title string, description string, content string, url string, "
          "published_at string, extracted_at string")
NOON = dt.datetime(2026, 7, 2, 12, tzinfo=dt.timezone.utc)


def item(source, url, at, symbols):
    return source, "gold", "t", "c", url, at, "2026-07-09", symbols


def test_alerts_count_other_sources_within_a_day(spark):
    silver = spark.createDataFrame(
        [("a", "wire", NOON, ["ABC", "XY"], 3.0), ("a", "wire", NOON, ["ABC", "XY"], 3.0),
         ("quiet", "wire", None, ["ABC"], 2.5), ("low", "wire", NOON, ["ABC"], 2.4), (None, "wire", NOON, ["ABC"], 9.0)],
        SILVER)
    feed = spark.createDataFrame(
        [item("post", "b", "2026-07-03T12:00:00Z", ["abc", None]), item("post", "b", "2026-07-03T12:00:00Z", ["abc"]),
         item("daily", None, "2026-07-01T12:00:00Z", ["xy"]),
         item("late", "c", "2026-07-03T12:00:01Z", ["ABC"]), item("early", "c", "2026-07-01T11:59:59Z", ["ABC"]),
         item("wire", "d", "2026-07-02T12:00:00Z", ["ABC"]), item("copy", "a", "2026-07-02T12:00:00Z", ["ABC"]),
         item("other", "e", "2026-07-02T12:00:00Z", ["ZZ"]), item("none", "f", "unknown", None)], FEED)
    rows = {r.url: r for r in corroborated_alerts(silver, feed).collect()}
    assert set(rows) == {"a", "quiet"}
    assert rows["a"].confirming_sources == 2 and rows["a"].confirmed_tickers == ["ABC", "XY"]
    assert rows["a"].first_confirmed_at.astimezone(dt.timezone.utc) == NOON - dt.timedelta(days=1)
    assert rows["quiet"][1:] == (None, 0, None, [])


def test_merged_records_take_the_newest_title_and_the_fullest_text(spark):
    lexicon = spark.createDataFrame([("good", "JJ", 0.5, 0.5, None)],
                                    "word string, pos string, polarity double, subjectivity double, intensity double")
    bronze = spark.createDataFrame(
        [("wire", "gold", "old", "first", "short", "u", "2026-07-02", "1"),
         ("wire", "silver", "new ABC", " ", "[Removed]", "u", "junk", "2"),
         ("wire", "gold", "[Removed]", None, None, "u", None, "3"),
         ("wire", "gold", "x", None, None, None, None, "3"),
         ("wire", "gold", None, None, "", "empty", None, "3")], BRONZE)
    feed = spark.createDataFrame(
        [("post", "gold", " ", "good longer text", "u", "2026-07-01T00:00:00Z", "4", ["zz", None, "abc"])], FEED)
    rows = {r.url: r for r in article_master(bronze, feed, lexicon).collect()}
    assert set(rows) == {"u", "empty"}
    u = rows["u"]
    assert (u.title, u.description, u.content) == ("new ABC", "first", "good longer text")
    assert (u.topics, u.sources, u.tickers) == (["gold", "silver"], ["post", "wire"], ["ABC", "ZZ"])
    assert u.first_published.astimezone(dt.timezone.utc).date() == dt.date(2026, 7, 1)
    assert (u.sentiment_polarity, u.sentiment_label) == (0.5, "positive")
    assert rows["empty"].title is None and rows["empty"].content is None and rows["empty"].tickers == []
