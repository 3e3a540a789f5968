"""Hand-worked cases for the column expressions and small operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wirelens.functions.sentiment import sentiment_label, with_sentiment
from wirelens.functions.text import clean_text, commodities, joined_text, tickers
from wirelens.functions.timefeatures import publish_time_columns
from wirelens.operators.enrich import impact_score
from wirelens.operators.gold import high_impact_articles
from wirelens.sources.responses import bronze_rows, fetch_status_report, parse_payloads

# A small lexicon whose weights are multiples of 1/8 (modifiers: very, slightly).
LEXICON = [("good", "JJ", 0.5, 0.625, None), ("great", "JJ", 0.75, 0.75, None),
           ("strong", "JJ", 0.375, 0.75, None), ("weak", "JJ", -0.375, 0.625, None),
           ("bad", "JJ", -0.5, 0.625, None), ("terrible", "JJ", -1.0, 1.0, None),
           ("very", "RB", 0.0, 0.0, 1.5), ("slightly", "RB", 0.0, 0.0, 0.5)]
LEXICON_SCHEMA = "word string, pos string, polarity double, subjectivity double, intensity double"


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x")).alias("y")).collect()]


def test_clean_text(spark):
    cases = [(None, ""), (" \t", ""), ("<b>Gold</b>  up", "Gold up"), ("a<br>b", "ab"),
             ("x <a\nhref> y", "x <a href> y"), ("x <a\rb> y", "x y"), ("1 < 2 and 3 > 2", "1 2"),
             ("a\xa0b\x1fc", "a b c"), ("AT&amp;T", "AT&amp;T"), ("<script>var t=1;</script>hi", "var t=1;hi")]
    assert one_col(spark, [c[0] for c in cases], clean_text) == [c[1] for c in cases]


def test_commodities(spark):
    cases = [("Goldman sees turmoil", None, ["gold", "oil"]),
             ("Crude Oil and GOLD", "gold", ["gold", "oil", "crude"]),
             ("Cheap natural", "gas prices", ["natural gas"]),
             ("Platinum rallies", None, []), (None, None, [])]
    df = spark.createDataFrame([c[:2] for c in cases], "title string, content string")
    got = [r[0] for r in df.select(commodities(joined_text("title", "content"))).collect()]
    assert got == [c[2] for c in cases]


def test_commodities_whole_word(spark):
    got = one_col(spark, ["Goldman sees turmoil in gold"], lambda c: commodities(c, whole_word=True))
    assert got == [["gold"]]


def test_tickers(spark):
    cases = [("THE CEO of AAPL and AAPL", ["AAPL", "CEO"]), ("$TSLA BRK.B S&P U.S.", ["BRK", "TSLA"]),
             ("NASDAQ A GOOGL", ["GOOGL"]), ("BTC-USD", ["BTC", "USD"]),
             ("ÉTAT CAFÉ BTC_USD Q3 AB1", []), (None, [])]
    assert one_col(spark, [c[0] for c in cases], tickers) == [c[1] for c in cases]


def test_publish_time_features(spark):
    cases = [
        ("2024-01-07T09:00:00Z", dt.date(2024, 1, 7), 9, 1, True),
        ("2024-01-08T08:59:59Z", dt.date(2024, 1, 8), 8, 2, False),
        ("2024-01-08T16:59:59Z", dt.date(2024, 1, 8), 16, 2, True),
        ("2024-01-08T17:00:00Z", dt.date(2024, 1, 8), 17, 2, False),
        ("2024-01-07T23:30:00-05:00", dt.date(2024, 1, 7), 4, 2, False),
        ("2024-01-08 10:15:00", dt.date(2024, 1, 8), 10, 2, True),
        ("2024-01-08T10:15:00.123Z", dt.date(2024, 1, 8), 10, 2, True),
        ("2024-01-08", dt.date(2024, 1, 8), 0, 2, False),
        ("2024-02-30T10:00:00Z", None, None, None, False),
        ("0000-00-00T00:00:00Z", None, None, None, False),
        ("Tue, 02 Jun 2026 10:00:00 GMT", None, None, None, False),
        ("not-a-date", None, None, None, False), ("", None, None, None, False),
        (None, None, None, None, False),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "published_at string")
    cols = publish_time_columns()
    got = df.select(cols["publish_date"], cols["publish_hour"], cols["publish_day_of_week"],
                    cols["is_market_hours"]).collect()
    assert [tuple(r) for r in got] == [c[1:] for c in cases]


def test_date_and_hour_may_name_different_days(spark):
    df = spark.createDataFrame([("2024-01-07T23:30:00-05:00",)], "published_at string")
    cols = publish_time_columns()
    row = df.select(cols["publish_timestamp"].alias("ts"), cols["publish_date"].alias("d")).first()
    assert row["d"] == dt.date(2024, 1, 7)


@pytest.mark.parametrize("method", ["regex", "tokens", "join"])
def test_sentiment_cases(spark, method):
    lex = spark.createDataFrame(LEXICON, LEXICON_SCHEMA)
    cases = [("good", 0.5), ("very good", 0.75), ("not good", -0.25), ("not very bad", 0.375),
             ("slightly weak", -0.1875), ("very terrible", -1.0), ("good bad", 0.0), ("", 0.0),
             ("nothing here", 0.0), ("Good, GREAT!", 0.625), ("never, good", -0.25), ("goodness", 0.0)]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, title string")
    got = (with_sentiment(df, lex, text_cols=("title",), method=method)
           .orderBy("i").select("sentiment_polarity").collect())
    assert [r[0] for r in got] == [c[1] for c in cases]


def test_sentiment_methods_agree_on_odd_rows(spark, odd):
    from wirelens.sources.tables import read_table
    raw = read_table(spark, odd, "raw_articles").withColumn("rid", F.monotonically_increasing_id())
    lex = read_table(spark, odd, "sentiment_lexicon")
    results = []
    for m in ("regex", "tokens", "join"):
        s = with_sentiment(raw, lex, method=m).select("rid", "sentiment_polarity", "sentiment_subjectivity",
                                                      "sentiment_label")
        results.append(sorted(tuple(r) for r in s.collect()))
    assert results[0] == results[1] == results[2]


def test_label_thresholds(spark):
    got = one_col(spark, [0.1, -0.1, 0.1000001, -0.1000001, 0.0], sentiment_label, "double")
    assert got == ["neutral", "neutral", "positive", "negative", "neutral"]


def test_impact_score(spark):
    df = spark.createDataFrame([(0.0, 0, 0), (-0.5, 2, 3)], "p float, c int, t int")
    got = [r[0] for r in df.select(impact_score(F.col("p"), F.col("c"), F.col("t"))).collect()]
    assert got[0] == pytest.approx(0.7) and got[1] == pytest.approx(2.6)


def test_high_impact_limit_comes_before_dedup(spark):
    d = dt.date(2024, 1, 1)
    rows = [(t, f"u{i}", "gold", "positive", 0.5, float(s), [], [], d, None)
            for i, (t, s) in enumerate([("A", 5), ("A", 4), ("B", 3), ("C", 2)])]
    schema = ("title string, url string, topic string, sentiment_label string, sentiment_polarity float, "
              "impact_score double, mentioned_commodities array<string>, mentioned_tickers array<string>, "
              "publish_date date, publish_timestamp timestamp")
    silver = spark.createDataFrame(rows, schema)
    assert [r.title for r in high_impact_articles(silver, top_n=3).collect()] == ["A", "B"]
    assert [r.title for r in high_impact_articles(silver, top_n=3, dedup_first=True).collect()] == ["A", "B", "C"]


def test_responses(spark):
    # Made-up API responses for the test, including broken ones.
    two = '{"status":"ok","articles":[{"title":"a","author":"x","url":"u1"},{"title":"b","url":"u2"}]}'
    rows = [(1, "s", "gold", dt.datetime(2026, 6, 1, 12), 200, two, None),
            (2, "s", "gold", dt.datetime(2026, 6, 1, 12), 200, '{"articles":[{"title":"c"}]}', None),
            (3, "s", "gold", dt.datetime(2026, 6, 1, 12), 200, "{}", None),
            (4, "s", "silver", dt.datetime(2026, 6, 1, 12), 200, '{"status": "ok", "articles": [', None),
            (5, "s", "silver", dt.datetime(2026, 6, 1, 12), 429, '{"status":"error"}', None),
            (6, "s", "silver", dt.datetime(2026, 6, 1, 12), None, None, "ReadTimeout"),
            (7, "s", "silver", dt.datetime(2026, 6, 1, 12), 500, "<html></html>", None),
            (8, "s", "silver", dt.datetime(2026, 6, 1, 12), 200, "[]", None)]
    df = spark.createDataFrame(rows, "response_id bigint, source string, topic string, requested_at timestamp, "
                                     "status_code int, body string, error string")
    parsed = parse_payloads(df).orderBy("response_id", "position").collect()
    assert [(r.response_id, r.position, r.title, r.author) for r in parsed] == [
        (1, 0, "a", "x"), (1, 1, "b", None), (2, 0, "c", None)]
    report = {(r.topic): tuple(r[2:]) for r in fetch_status_report(df).collect()}
    assert report == {"gold": (3, 3, 0, 3), "silver": (5, 0, 5, 0)}
    bronze = bronze_rows(df).collect()
    assert len(bronze) == 3
    assert {r.extracted_at for r in bronze} == {"2026-06-01T12:00:00.000000+00:00"}
    assert {r.extraction_date for r in bronze} == {"2026-06-01"}
