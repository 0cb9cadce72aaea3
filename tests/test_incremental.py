"""Curated tables that grow by loads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quillguard.operators import curate
from quillguard.sources import incremental
from quillguard.sources.incremental import CuratedTables, load_by_month

JANUARY, MARCH = dt.datetime(2025, 1, 31, 23, 59, 59, 999999), dt.datetime(2025, 3, 1)


def comments(spark, rows):
    frame = spark.createDataFrame(rows, "comment_text string, toxicity double, created_date timestamp")
    return frame.select("*", *[F.lit(0.0).alias(c) for c in curate.SCORE_COLUMNS[1:]])


@pytest.fixture()
def raw(spark):
    return comments(spark, [("a", 0.1, JANUARY), ("a", 0.0, JANUARY), ("b", -1.0, JANUARY), ("b", 0.3, MARCH), ("a", 0.9, MARCH), (None, 0.2, MARCH),
                            (None, 0.1, None), ("A", 0.2, None), ("c", float("nan"), None)])


def test_loads_add_new_texts_only(spark, scratch, raw):
    tables = CuratedTables(scratch)
    got = {r.load_month: tuple(r[1:]) for r in load_by_month(raw, tables).collect()}
    assert got == {dt.date(2025, 1, 1): (3, 1, 1, 1, 1), dt.date(2025, 3, 1): (3, 0, 2, 1, 3), None: (3, 1, 1, 1, 4)}
    silver = {r.comment_text: r.toxicity for r in tables.silver(spark).collect()}
    assert silver == {"a": 0.0, "b": 0.3, None: 0.2, "A": 0.2} and tables.silver(spark).count() == 4
    whole = curate.gold_features(curate.silver_build(raw)).drop("feature_timestamp", "toxicity")
    assert tables.gold(spark).select(whole.columns).exceptAll(whole).count() == 0 and tables.gold(spark).count() == whole.count()

    again = load_by_month(raw, tables).collect()
    assert [r.added_count for r in again] == [0, 0, 0] and {r.silver_count for r in again} == {4}
    assert {r.comment_text: r.toxicity for r in tables.silver(spark).collect()} == silver


def test_a_broken_load_leaves_no_trace(spark, scratch, raw, monkeypatch):
    tables = CuratedTables(scratch)
    with monkeypatch.context() as broken:
        broken.setattr(incremental.curate, "gold_features", lambda silver: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            tables.load(raw)
    assert tables.silver(spark).count() == tables.gold(spark).count() == tables.loads(spark).count() == 0
    tables.load(raw)
    assert tables.silver(spark).count() == tables.gold(spark).count() == 4


def test_no_comments(spark, scratch):
    assert load_by_month(comments(spark, []), CuratedTables(scratch)).count() == 0
