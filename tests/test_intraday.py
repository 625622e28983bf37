"""Candles made of bars of single seconds."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from barsense.plans.intraday import candles, intraday_bar_panel, intraday_bars, intraday_candles

SCHEMA = "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume long"


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-03-01 {text}")


def test_candles_by_hand(spark):
    rows = [
        ("A", at("10:07:31"), None, 5.0, 4.0, 4.5, 10),
        ("A", at("10:07:40"), 4.0, 7.0, None, 6.0, 30),
        ("A", at("10:09:59"), 5.0, 6.0, 3.0, None, 5),
        ("A", at("10:10:00"), None, None, None, None, None),
    ]
    got = {(r.length, r.start): tuple(r)[3:] for r in candles(spark.createDataFrame(rows, SCHEMA)).collect()}
    price = (4.5 * 10 + 6 * 30) / 40
    assert got == {
        ("1m", at("10:07:00")): (4.0, 7.0, 4.0, 6.0, 40, 2, price),
        ("1m", at("10:09:00")): (5.0, 6.0, 3.0, None, 5, 1, None),
        ("1m", at("10:10:00")): (None, None, None, None, None, 1, None),
        ("5m", at("10:05:00")): (4.0, 7.0, 3.0, 6.0, 45, 3, price),
        ("5m", at("10:10:00")): (None, None, None, None, None, 1, None),
        ("15m", at("10:00:00")): (4.0, 7.0, 3.0, 6.0, 45, 4, price),
        ("1d", at("00:00:00")): (4.0, 7.0, 3.0, 6.0, 45, 4, price),
    }


def test_panel_has_every_bar_and_candles_every_volume(spark, data_root):
    for folder in ("sf0.001", "odd"):
        path = os.path.join(data_root, folder)
        bars = intraday_bars(spark, path)
        panel = intraday_bar_panel(spark, path)
        assert panel.count() == panel.select("symbol", "ts").distinct().count() == bars.count()
        totals = intraday_candles(spark, path).groupBy("length").agg(F.sum("bars"), F.sum("volume")).collect()
        want = bars.agg(F.count(F.lit(1)), F.sum("volume")).first()
        assert len(totals) == 4 and all(tuple(r)[1:] == tuple(want) for r in totals)
