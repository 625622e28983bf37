"""Indicators over ranges of a series equal those over the whole series."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from barsense.operators import indicators as ind
from barsense.operators.long_series import INDICATORS, long_series_indicators

SCHEMA = "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume long"
START = dt.datetime(2024, 1, 1, 9, 15)


def series(symbol: str, n: int, seed: int, gap: range = range(0)):
    draw = random.Random(seed)
    rows, close = [], 100.0
    for i in range(n):
        close = max(1.0, round(close + draw.choice([0, 0, 0.05, -0.05, 0.1]), 2)) if not 700 < i < 760 else close
        missing = draw.random() < 0.02 or i in gap
        rows.append((symbol, START + dt.timedelta(seconds=i), close, close + 0.1 * draw.randrange(3), close - 0.05, None if missing else close, draw.choice([None, 0, 5, 90])))
    return rows


def whole_series(bars):
    rows = ind.ema_macd(bars, research=False)
    for add in (ind.period_returns, ind.moving_averages, ind.rolling_volatility, ind.rsi, ind.average_true_range, ind.bollinger, ind.volume_features, ind.range_position):
        rows = add(rows)
    return rows.selectExpr("symbol", "ts", *[c for c in INDICATORS if c != "spread"], "try_divide(high - low, close) AS spread")


def test_ranges_equal_the_whole_series(spark):
    # the first series has no close for longer than a range, the second none at its start, the third none at all
    rows = series("LONG", 1900, 1, gap=range(800, 1400)) + series("LATE", 700, 2, gap=range(0, 300)) + series("NONE", 300, 3, gap=range(300)) + series("ONE", 1, 4)
    random.Random(5).shuffle(rows)
    bars = spark.createDataFrame(rows, SCHEMA)
    want = {(r.symbol, r.ts): r for r in whole_series(bars).collect()}
    got = long_series_indicators(bars, rows_per_range=256).collect()
    assert len(got) == len(want) == len(rows)
    for row in got:
        for name in INDICATORS:
            x, y = row[name], want[row.symbol, row.ts][name]
            assert (x is None) == (y is None), (name, row)
            assert x is None or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), (name, x, y, row)


def test_averages_by_hand(spark):
    bars = spark.createDataFrame([("A", START + dt.timedelta(seconds=i), x, x, x, x, 1) for i, x in enumerate([10.0, 23.0])], SCHEMA)
    second = long_series_indicators(bars).orderBy("ts").collect()[1]
    assert second.ema_12 == pytest.approx(12.0) and second.ema_26 == pytest.approx(10 + 26 / 27)
    assert second.macd_signal == pytest.approx(0.2 * (2 - 26 / 27)) and second.return_1 == pytest.approx(1.3)


def test_a_range_holds_at_least_the_longest_window(spark):
    with pytest.raises(ValueError):
        long_series_indicators(spark.createDataFrame([], SCHEMA), rows_per_range=100)
