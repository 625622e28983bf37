"""A stored panel that is extended equals one built at once, also after a stop. All posts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from barsense.operators.panel import ColumnTypesDifferError, union_panels
from barsense.operators.sentiment import prepare_lexicon
from barsense.plans import social
from barsense.plans.stored_panel import extend_panel, update_clean_panel
from barsense.sources import growing

BARS = "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume long, dividends double, stock_splits double"
POSTS = "post_id long, symbol string, ts timestamp_ntz, text string, likes long, retweets long, replies long, quotes long"
DAY = dt.datetime(2024, 1, 1)


def rows_of(df):
    return sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.collect())


@pytest.fixture
def landed(spark):
    draw = random.Random(8)
    bars = [(s, DAY + dt.timedelta(i), 1.0, 2.0, 0.5, 1.0 + i, i, 0.0, 0.0) for s in ("OLD", "GAPS", "NEW", "QUIET") for i in range(60)]
    posts = [
        (i, s, DAY + dt.timedelta(draw.randrange(60), hours=3), draw.choice(["a good day", "loss", "not good", None]), draw.choice([None, 4]), 1, 0, 2)
        for s, n in (("OLD", 90), ("GAPS", 6), ("NEW", 40))
        for i in range(n)
    ]
    lexicon = prepare_lexicon(spark, spark.createDataFrame([("good", 1.9, 0.7, 0.6)], "word string, valence double, polarity double, subjectivity double"))
    return spark.createDataFrame(bars, BARS), spark.createDataFrame(posts, POSTS), lexicon


def test_extended_panel_equals_one_built_at_once(spark, out_dir, landed, monkeypatch):
    bars, posts, lexicon = landed
    whole = social.clean_panel(bars, social.score_by_day(posts, lexicon))
    stored = whole.filter("symbol = 'OLD' AND ts < '2024-02-20' OR symbol = 'GAPS' AND ts < '2024-01-12'")
    table = os.path.join(out_dir, "growing-panel")
    growing.add_write(stored, table, 0)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(growing, "_publish", stop)
        with pytest.raises(KeyboardInterrupt):
            extend_panel(spark, table, bars, posts, lexicon)
    assert rows_of(growing.read_writes(spark, table).drop("write")) == rows_of(stored)

    updated = extend_panel(spark, table, bars, posts, lexicon)
    assert rows_of(updated.drop("is_new")) == rows_of(whole)
    assert rows_of(updated.filter("NOT is_new").drop("is_new")) == rows_of(stored)
    again = extend_panel(spark, table, bars, posts, lexicon)
    assert rows_of(again.drop("is_new")) == rows_of(whole) and again.filter("is_new").isEmpty()


def test_two_runs_cannot_make_the_same_write(spark, out_dir):
    table = os.path.join(out_dir, "growing-twice")
    assert growing.writes(spark, table) == []
    growing.add_write(spark.range(3), table, 0)
    with pytest.raises(growing.WriteTakenError):
        growing.add_write(spark.range(5), table, 0)
    growing.add_write(spark.range(2), table, 1)
    assert growing.writes(spark, table) == [0, 1]
    assert growing.read_writes(spark, table).count() == 5 and growing.read_writes(spark, table, [1]).count() == 2


def test_stored_rows_stay_as_they_are(spark, data_root, out_dir):
    for folder in ("sf0.001", "odd"):
        table = os.path.join(out_dir, f"panel-{folder}")
        first = update_clean_panel(spark, os.path.join(data_root, folder), table)
        total, new = first.count(), first.filter("is_new").count()
        assert new > 0 and first.select("symbol", "ts").distinct().count() == total
        second = update_clean_panel(spark, os.path.join(data_root, folder), table)
        assert second.count() == total and second.filter("is_new").isEmpty()


def test_panels_with_different_columns_become_one(spark):
    a = spark.createDataFrame([("A", 1)], "symbol string, x long")
    b = spark.createDataFrame([(2.0, "B")], "y double, symbol string")
    assert [tuple(r) for r in union_panels({"a": a, "b": b}).orderBy("symbol").collect()] == [("A", 1, None), ("B", None, 2.0)]
    with pytest.raises(ColumnTypesDifferError, match="x: bigint in a, string in c"):
        union_panels({"a": a, "c": spark.createDataFrame([("C", "1")], "symbol string, x string")})
