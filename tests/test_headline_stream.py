"""The headline stream across batches and stops, and snapshots of missing keys. All titles are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from barsense.operators import sentiment as sent
from barsense.plans import serving
from barsense.sources.growing import add_write, read_writes
from barsense.streaming.headlines import headline_sentiment_batch, headline_sentiment_stream

HEADLINES = "headline_id long, symbol string, published_at timestamp, fetched_at timestamp, title string, publisher string"
NOON = dt.datetime(2024, 3, 1, 12)


def headline(i, symbol, published, fetched, title):
    return i, symbol, NOON + dt.timedelta(published), NOON + dt.timedelta(fetched), title, "p"


def lexicon(spark):
    return sent.prepare_lexicon(spark, spark.createDataFrame([("fine", 1.9, 0.7, 0.6)], "word string, valence double, polarity double, subjectivity double"))


def test_repeats_count_once_over_all_batches(spark, out_dir):
    landing, state = (os.path.join(out_dir, "headlines", x) for x in ("landing", "state"))
    batches = [
        [headline(1, "A", 0, 0.5, "fine day"), headline(2, "A", 0, 1, "loss"), headline(3, "B", 0, 1, ""), headline(4, "A", 0, 9, "late")],
        # A repeat with another publication time, one that was fetched before the row that came first, and one that has a title now.
        [headline(1, "A", 2, 2, "fine day again"), headline(2, "A", -1, 0.2, "fine"), headline(3, "B", 0, 2, "fine")],
    ]
    for rows in batches:
        spark.createDataFrame(rows, HEADLINES).coalesce(1).write.mode("append").parquet(landing)
        got = headline_sentiment_stream(spark, landing, state, lexicon(spark))
    want = headline_sentiment_batch(spark.createDataFrame([x for rows in batches for x in rows], HEADLINES), lexicon(spark))
    assert sorted(got.select(want.columns).collect()) == sorted(want.collect())
    assert {(r.symbol, r.day.day): r.news_count for r in want.collect()} == {("A", 29): 1, **{("A", i): 2 for i in range(1, 7)}, ("A", 7): 1}


def test_only_missing_snapshots_are_added(spark, out_dir):
    store = os.path.join(out_dir, "snapshots")
    heads = spark.createDataFrame([headline(1, "A", 0, 0.5, "fine day"), headline(2, "A", 1, 1.5, "loss")], HEADLINES)
    first, last = dt.date(2024, 3, 1), dt.date(2024, 3, 3)
    symbols = spark.createDataFrame([("A",), ("B",)], "symbol string")
    serving.refresh_snapshots(spark, store, heads, lexicon(spark), symbols, first, first)
    before = {(r.symbol, r.day): r for r in read_writes(spark, store).drop("write").collect()}
    after = {(r.symbol, r.day): r for r in serving.refresh_snapshots(spark, store, heads, lexicon(spark), symbols, first, last).collect()}
    assert len(before) == 2 and len(after) == 6 and all(after[k] == r for k, r in before.items())
    assert [after["A", dt.date(2024, 3, i)].news_count for i in (1, 2, 3)] == [1, 2, 2]
    assert serving.refresh_snapshots(spark, store, heads, lexicon(spark), symbols, first, last).count() == 6


def test_two_runs_at_once_store_no_key_twice(spark, out_dir, monkeypatch):
    store = os.path.join(out_dir, "snapshots-twice")
    heads = spark.createDataFrame([headline(1, "A", 0, 0.5, "fine day")], HEADLINES)
    job = (spark, store, heads, lexicon(spark), spark.createDataFrame([("A",)], "symbol string"), dt.date(2024, 3, 1), dt.date(2024, 3, 2))

    def overtaken(*args):
        monkeypatch.setattr(serving, "add_write", add_write)
        serving.refresh_snapshots(*job)
        add_write(*args)

    monkeypatch.setattr(serving, "add_write", overtaken)
    assert serving.refresh_snapshots(*job).count() == 2
