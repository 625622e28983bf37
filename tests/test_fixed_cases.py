"""Rows that once gave wrong results: odd times, zero closes, NaN dividends and unreadable stores."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from barsense.functions.timeparse import parse_wall_clock
from barsense.plans import serving
from barsense.sources.landed import clean_bars

BARS = "symbol string, datetime string, open double, high double, low double, close double, volume long, dividends double, stock_splits double"


def test_times_that_do_not_exist(spark):
    rows = [("2024-01-02 10:20:60",), ("2024-01-02\n",), ("2024-01-02 10:20:59+05:30",), ("2024-01-02",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(parse_wall_clock("t")).collect()]
    assert got == [None, None, dt.datetime(2024, 1, 2, 10, 20, 59), dt.datetime(2024, 1, 2)]


def test_only_prices_lose_nan(spark):
    row = clean_bars(spark.createDataFrame([("A", "2024-01-02", math.nan, 2.0, 1.0, 1.5, 10, math.nan, 0.0)], BARS)).first()
    assert row.open is None and math.isnan(row.dividends)


def test_volatility_forecast_with_a_zero_close(spark, out_dir):
    day = dt.date(2024, 1, 1)
    rows = [("A", str(day + dt.timedelta(i)), 1.0, 1.0, 1.0, 0.0 if i == 30 else 10.0 + i % 3, 5, 0.0, 0.0) for i in range(40)]
    spark.createDataFrame(rows, BARS).write.parquet(f"{out_dir}/zero-close/bars.parquet")
    assert len(serving.volatility_forecast(spark, f"{out_dir}/zero-close").collect()) == 1


def test_an_unreadable_store_is_not_an_empty_one(spark, out_dir, monkeypatch):
    monkeypatch.setattr(serving.sent, "headline_sentiment_as_of", lambda *args: None)
    spark.createDataFrame([("made up, not a table",)], "value string").write.text(f"{out_dir}/broken-store")
    with pytest.raises(Exception, match="(?i)infer|parquet"):
        serving.refresh_snapshots(spark, f"{out_dir}/broken-store", None, None, None, day := dt.date(2024, 1, 1), day)
