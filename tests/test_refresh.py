"""Tables that grow over several runs equal those of a single pass, also after a stopped run."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from wirelens.operators.enrich import enrich_articles
from wirelens.operators.gold import daily_sentiment
from wirelens.plans import refresh as RF
from wirelens.plans.common import lexicon
from wirelens.sources.responses import bronze_rows
from wirelens.sources.tables import read_table
from wirelens.tables import Table


def expected(spark, folder):
    rows = bronze_rows(read_table(spark, folder, "news_responses"))
    return daily_sentiment(enrich_articles(rows, lexicon(spark, folder))).collect()


def test_deliveries_add_up_to_one_pass(spark, odd):
    assert_same_rows(RF.run_news_refresh(spark, odd).collect(), expected(spark, odd))


def test_a_stopped_run_is_made_good_by_the_next(spark, sf0001, tmp_path, monkeypatch):
    landed, words, root = read_table(spark, sf0001, "news_responses"), lexicon(spark, sf0001), str(tmp_path)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(RF, "enrich_articles", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            RF.refresh(spark, landed, words, root)
    (tmp_path / "silver" / "delivery=partial.1").mkdir(parents=True)  # begun and never committed
    first, second = (RF.refresh(spark, landed, words, root) for _ in range(2))
    assert first["bronze"] == 0 and first["silver"] > 0 and second == {"bronze": 0, "silver": 0}
    assert_same_rows(Table(spark, f"{root}/gold/daily_sentiment").read().collect(), expected(spark, sf0001))


def test_a_refresh_reads_only_new_deliveries_into_gold(spark, odd, tmp_path, monkeypatch):
    landed, words, root = read_table(spark, odd, "news_responses"), lexicon(spark, odd), str(tmp_path)
    RF.refresh(spark, landed.where("requested_at < '2026-07-10'"), words, root)
    read, whole = [], RF.Deliveries.read
    monkeypatch.setattr(RF.Deliveries, "read", lambda self, schema, names=None: (
        read.append((self.path.rsplit("/", 1)[1], names)), whole(self, schema, names))[1])
    RF.refresh(spark, landed, words, root)
    assert {len(names) for path, names in read if path == "silver"} == {0, 1}  # 0: only its columns are asked for
    read.clear()
    version = Table(spark, f"{root}/gold/daily_sentiment").current_version()
    RF.refresh(spark, landed, words, root)
    assert Table(spark, f"{root}/gold/daily_sentiment").current_version() == version
    silver = enrich_articles(bronze_rows(landed), words)
    for name, build in RF.GOLD.items():
        assert_same_rows(Table(spark, f"{root}/gold/{name}").read().collect(), build(silver).collect())
