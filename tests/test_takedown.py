"""Withdrawn articles leave every stored table."""

from __future__ import annotations

import glob

import duckdb
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck
from wirelens.operators.enrich import enrich_articles
from wirelens.plans import takedown as T
from wirelens.plans.common import new_table
from wirelens.plans.refresh import GOLD
from wirelens.schemas import BRONZE_PARTITIONS, SILVER_PARTITIONS
from wirelens.sources.tables import read_table


def stored(spark, data_dir, job):
    raw = read_table(spark, data_dir, "raw_articles")
    bronze, silver = new_table(spark, job, "bronze", BRONZE_PARTITIONS), new_table(spark, job, "silver", SILVER_PARTITIONS)
    bronze.append(raw)
    silver.append(enrich_articles(raw, read_table(spark, data_dir, "sentiment_lexicon")))
    gold = {name: new_table(spark, job, name) for name in GOLD}
    for name, table in gold.items():
        table.replace(GOLD[name](silver.read()))
    return bronze, silver, gold


def test_purge_equals_reference_sql(spark, odd, sf0001):
    for data_dir in (odd, sf0001):
        want = duck(data_dir).execute(T.PURGE_REMOVED_ARTICLES_SQL).fetchall()
        assert want
        assert_same_rows(T.purge_removed_articles(spark, data_dir).collect(), want)


def test_no_stored_file_keeps_withdrawn_text(spark, odd):
    bronze, silver, gold = stored(spark, odd, "test_purge")
    urls = [r[0] for r in T.withdrawn_urls(bronze.read()).collect()]
    keep = T.flag_withdrawn(silver.read(), T.withdrawn_urls(bronze.read())).where("not withdrawn").drop("withdrawn")
    want = {name: build(keep).collect() for name, build in GOLD.items()}
    files = {t: set(glob.glob(f"{t.path}/v*/*/*/**/*.parquet", recursive=True)) for t in (bronze, silver)}
    assert T.purge(bronze, silver, gold).count() > 0
    for name, table in gold.items():
        assert_same_rows(table.read().collect(), want[name])
    for table in (bronze, silver, gold["high_impact_articles"]):
        found = duckdb.sql(f"SELECT count(*) FROM read_parquet('{table.path}/**/*.parquet', union_by_name = true) "
                           "WHERE url IN (SELECT unnest($1)) OR title = '[Removed]'", params=[urls]).fetchall()
        assert found == [(0,)]
    assert any(files[t] & set(glob.glob(f"{t.path}/v*/*/*/**/*.parquet", recursive=True)) for t in (bronze, silver))
    assert T.purge(bronze, silver, gold).count() == 0


def test_a_stopped_purge_is_completed_by_the_next(spark, odd, monkeypatch):
    bronze, silver, gold = stored(spark, odd, "test_stopped_purge")
    urls = T.withdrawn_urls(bronze.read())
    want = T.flag_withdrawn(bronze.read(), urls).where("not withdrawn").drop("withdrawn").collect()
    with monkeypatch.context() as stop:  # after the remaining rows of Silver were stored, before they are in place
        stop.setattr(type(silver), "_put_in_place", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        try:
            T.purge(bronze, silver, gold)
        except KeyboardInterrupt:
            pass
    T.purge(bronze, silver, gold)
    assert_same_rows(bronze.read().collect(), want)
    assert silver.read().count() == len(want)
    assert gold["daily_sentiment"].read().agg(F.sum("article_count")).first()[0] == len(want)


def test_rewrites_leave_other_partitions_alone(spark):
    table = new_table(spark, "test_rewrite", "t", ["k"])
    table.append(spark.createDataFrame([("a b", 1), ("a b", 2), ("c%d", 3), (None, 4), ("e", 5)], "k string, v int"))
    before = table.fs.file_sizes(f"{table.path}/{table.current_version()}")
    hits = table.read().where("v in (2, 3, 4)")
    folders = table.partitions_with(hits)
    assert len(folders) == 3 and set(folders) < set(before)
    table.rewrite(folders, table.read_partitions(folders).where("v = 1"))
    assert sorted(map(tuple, table.read().collect())) == [("a b", 1), ("e", 5)]


def test_rewrites_shuffle_their_rows_once(spark, monkeypatch):
    table = new_table(spark, "test_rewrite_once", "t", ["k"])
    table.append(spark.range(20).selectExpr("id % 2 as k", "id as v"))
    hints, cls = [], type(table.read())
    hint = cls.hint
    monkeypatch.setattr(cls, "hint", lambda df, *args: hints.append(args[0]) or hint(df, *args))
    table.rewrite(["k=1"], table.read_partitions(["k=1"]).where("v > 10"))
    assert hints == ["rebalance"]
    assert sorted(r.v for r in table.read().collect()) == sorted([*range(0, 20, 2), 11, 13, 15, 17, 19])
