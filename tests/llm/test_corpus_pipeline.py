"""What each stage keeps, also of rows with null or repeated ids."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline as C
from tests.llm.conftest import SCHEMA

GOOD = " ".join(f"word{i} and" for i in range(60))
OTHER = " ".join(f"other{i} of" for i in range(60))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("labels"))
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def left(stage, spark, rows, folder):
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    return Counter((r.doc_id, r.text) for r in out.collect())


def test_quality_rules_judge_each_row_by_its_own_text(spark, folder):
    rows = [(1, GOOD), (1, "too short"), (None, OTHER), (None, None), (2, "again and " * 40), (3, GOOD), (3, GOOD)]
    assert left(C.drop_low_quality, spark, rows, folder) == Counter([(1, GOOD), (None, OTHER), (3, GOOD), (3, GOOD)])


def test_one_document_of_each_group_stays(spark, folder):
    near = GOOD + " end"
    rows = [(5, GOOD), (4, near), (None, GOOD), (4, OTHER), (4, OTHER), (None, "alone in the table"), (7, None), (8, None)]
    assert left(C.drop_near_duplicates, spark, rows, folder) == Counter(
        [(4, near), (4, OTHER), (None, "alone in the table"), (7, None), (8, None)])


def test_personal_data_is_named_instead_of_shown(spark, folder):
    rows = [(1, "write to a@b.cd now"), (1, GOOD), (None, None)]  # a made-up address
    assert left(C.redact_personal_data, spark, rows, folder) == Counter(
        [(1, "write to <email> now"), (1, GOOD), (None, None)])


def test_packing_places_every_document(spark, folder):
    docs = spark.createDataFrame([(i, GOOD, "en", f"s{i % 2}", len(GOOD)) for i in range(9)], SCHEMA)
    pieces = C.pack_sequences(spark, docs, folder).collect()
    assert {p.doc_id for p in pieces} == set(range(9))
    for i in range(9):
        own = sorted((p.start, p.length) for p in pieces if p.doc_id == i)
        assert [s for s, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) == next(p.doc_tokens for p in pieces if p.doc_id == i)
