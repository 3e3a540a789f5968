"""New commodities reach stored Silver and Gold without enriching everything again."""

from __future__ import annotations

from tests.conftest import assert_same_rows
from wirelens.functions.text import EXTENDED_COMMODITY_KEYWORDS
from wirelens.operators.enrich import enrich_articles
from wirelens.plans import keywords
from wirelens.plans.common import new_table
from wirelens.plans.keywords import extend_commodities
from wirelens.plans.refresh import GOLD
from wirelens.schemas import SILVER_PARTITIONS
from wirelens.sources.tables import read_table


def test_extended_tables_equal_enrichment_with_the_longer_list(spark, sf0001, monkeypatch):
    searched, search = [], keywords.with_new_mentions
    monkeypatch.setattr(keywords, "with_new_mentions", lambda rows, *args: searched.append(rows) or search(rows, *args))
    lexicon = read_table(spark, sf0001, "sentiment_lexicon")
    raw = read_table(spark, sf0001, "raw_articles").replace({"gold": "Platinum and aluminum, gold"}, subset="content")
    some = raw.limit(40).withColumn("content", raw["title"]).withColumn("title", raw["topic"])
    raw = raw.unionByName(some.replace({"gold": "gold and platinum", "silver": "ALUMINUM"}, subset="title")).checkpoint()
    silver = new_table(spark, "test_keywords", "silver", SILVER_PARTITIONS)
    silver.append(enrich_articles(raw, lexicon))
    stamps = silver.read().select("transformation_timestamp").distinct().collect()
    gold = {name: new_table(spark, "test_keywords", name) for name in GOLD}
    assert extend_commodities(silver, gold).count() > 0
    assert len(searched) == 2  # all rows once, then those of the changed partitions
    want = enrich_articles(raw, lexicon, commodity_keywords=EXTENDED_COMMODITY_KEYWORDS)
    columns = [c for c in want.columns if not c.startswith("transformation")]
    assert_same_rows(silver.read().select(*columns).collect(), want.select(*columns).collect())
    assert silver.read().select("transformation_timestamp").distinct().collect() == stamps
    for name, build in GOLD.items():
        assert_same_rows(gold[name].read().collect(), build(want).collect())
    assert extend_commodities(silver, gold).count() == 0
