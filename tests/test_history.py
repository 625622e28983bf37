"""Split adjustment, replayed signals, scored answers and stored-panel jobs on small tables worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from barsense.plans import features, history, stored_panel
from barsense.plans.history import merge_candles
from barsense.plans.modeling import prediction_diagnostics
from barsense.plans.stored_panel import mood_portfolios
from barsense.sources.tables import MissingColumnsError

DAY = dt.datetime(2024, 1, 1)
BARS = "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume bigint, stock_splits double"


def bars(spark, closes, splits=None):
    rows = [("A", DAY + dt.timedelta(i), c, c, c, c, 10, (splits or {}).get(i, 0.0)) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, BARS)


def test_split_adjustment(spark):
    out = history.adjust_for_splits(bars(spark, [100.0, 102.0, 51.0, 52.0], {1: float("nan"), 2: 2.0, 3: -1.0})).orderBy("ts").collect()
    assert [(r.close, r.volume, r.split_factor) for r in out] == [(50.0, 20.0, 2.0), (51.0, 20.0, 2.0), (51.0, 10.0, 1.0), (52.0, 10.0, 1.0)]


def test_replayed_signals(spark):
    rising = history.replay_signals(bars(spark, [float(100 + i) for i in range(30)])).first()
    # Up to the fifth bar both averages are the same, which is no buy.
    assert (rising.signals, rising.buys, rising.majority_baseline) == (27, 22, 1.0)
    assert rising.hit_rate == pytest.approx(22 / 27) and rising.mean_return_sell > rising.mean_return_buy > 0


def test_scored_answers(spark):
    friday = dt.datetime(2024, 1, 5, 9)
    answers = spark.createDataFrame(
        [(1, "A", 100.0, 110.0, "BUY", "moving_average", "stored", friday), (2, "A", 100.0, 90.0, "SELL", "moving_average", "stored", friday + dt.timedelta(60)),
         (3, "B", None, None, None, "no_data", None, friday), (4, "A", 100.0, 100.0, None, "quote_only", "live", friday)],
        "request_id long, symbol string, current_price double, predicted_price double, signal string, method string, source string, requested_at timestamp_ntz")
    # The target is Wednesday the 10th, which has no close; the 11th has.
    got = {r.request_id: r for r in history.score_answers(answers, bars(spark, [*[100.0] * 9, None, 125.0, 130.0])).collect()}
    assert got[1].actual_date == dt.date(2024, 1, 11) and got[1].actual_price == 125.0 and got[1].direction_hit
    assert got[1].error_pct == pytest.approx(12.0) and got[1].no_change_error_pct == pytest.approx(20.0)
    assert [got[i].outcome for i in (1, 2, 3, 4)] == ["scored", "pending", "no_forecast", "scored"]
    assert got[4].direction_hit is None and got[2].direction_hit is None


def test_lead_lag(spark):
    mood = [0.1, 0.5, 0.2, 0.9, 0.3, 0.7, 0.4, 0.8]
    closes = [100.0]
    for x in [0.0, *mood[:-2]]:
        closes.append(closes[-1] * (1 + x))
    rows = [("A", DAY + dt.timedelta(i), c, m, 0.0) for i, (c, m) in enumerate(zip(closes, mood, strict=True))]
    rows += [("B", DAY, 1.0, 0.5, 0.5)]
    panel = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, close double, positive_mean double, negative_mean double")
    got = {(r.symbol, r.lag): r for r in stored_panel.lead_lag(panel).collect()}
    assert len(got) == 22 and got["A", 2].correlation == pytest.approx(1.0) and got["A", 2].pairs == 6
    assert got["B", 0].pairs == 0 and got["B", 0].correlation is None


def test_lead_lag_of_moods_that_hardly_differ(spark):
    moods = [0.5 - 2**-54, 0.5, 0.5, 0.5, 0.5]
    closes = [100.0, 150.0, 150.0, 150.0, 150.0]
    rows = [("A", DAY + dt.timedelta(i), c, m, 0.0) for i, (c, m) in enumerate(zip(closes, moods, strict=True))]
    panel = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, close double, positive_mean double, negative_mean double")
    got = {r.lag: r for r in stored_panel.lead_lag(panel).collect()}
    assert got[1].correlation == pytest.approx(-1.0) and got[1].pairs == 4
    assert got[0].correlation is None and got[0].pairs == 4


def test_distinct_panel(spark):
    nan = float("nan")
    rows = [("A", DAY, 1.0, 1.0, 1.0, 5.0, 7), ("A", DAY, 1.0, 1.0, 1.0, nan, 7), ("A", DAY, 1.0, 1.0, 1.0, 9.0, None)]
    panel = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume bigint")
    assert [r.close for r in stored_panel.distinct_panel(panel).collect()] == [5.0]
    with pytest.raises(MissingColumnsError):
        stored_panel.distinct_panel(panel.drop("low"))


def test_split_needs_no_features(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    want = features.split_table(spark, folder).select("symbol", "ts", "row_idx", "split").collect()
    assert sorted(features.chronological_split(spark, folder).collect()) == sorted(want)


def test_candles_complete_the_stored_bars(spark):
    at = dt.datetime(2024, 3, 1)
    bars = [("A", at, 1.0, None, 1.0, 1.5, 9, 0.0, 0.0), ("A", at + dt.timedelta(1), 2.0, 2.0, 2.0, 2.0, 9, 0.0, 0.0), ("B", at, 1.0, 1.0, 1.0, None, 1, 0.0, 0.0)]
    bars = spark.createDataFrame(bars, "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume long, dividends double, stock_splits double")
    noon = dt.datetime(2024, 3, 3, 12)
    candles = [
        (1, " a", noon, at, 1.0, 7.0, 1.0, 1.504, 5),
        (2, "A", noon, at + dt.timedelta(1), 2.0, 2.0, 2.0, 2.1, 5),
        (3, "A", noon, at + dt.timedelta(2), 3.0, 3.0, 3.0, 3.0, 5),  # that day isn't over
        (4, "B", noon, at, None, None, None, None, 5),
        (5, "C", noon, at, 4.0, 4.0, 4.0, 4.0, 5),
        (6, "C", noon + dt.timedelta(1), at, 4.0, 4.0, 4.0, 4.5, 5),
    ]
    candles = spark.createDataFrame(candles, "request_id long, symbol string, requested_at timestamp_ntz, ts timestamp_ntz, open double, high double, low double, close double, volume long")
    merged = merge_candles(bars, candles)
    got = {(r.symbol, r.ts.day): (r.high, r.close, r.volume, r.dividends, r.origin, r.conflict) for r in merged.collect()}
    assert got == {
        ("A", 1): (7.0, 1.5, 9, 0.0, "filled", False),
        ("A", 2): (2.0, 2.0, 9, 0.0, "stored", True),
        ("B", 1): (1.0, None, 1, 0.0, "stored", False),
        ("C", 1): (4.0, 4.5, 5, None, "added", False),
    }
    again = merge_candles(merged.drop("origin", "conflict", "candle_close"), candles)
    assert {(r.symbol, r.ts.day): (r.high, r.close, r.volume) for r in again.collect()} == {k: v[:3] for k, v in got.items()}


def test_portfolios_by_mood(spark):
    day = lambda i: dt.datetime(2024, 3, 1 + i)
    # later closes give returns of 10 % for A, -50 % for B and 0 % for C, whose split changes nothing
    closes = {"A": [10, 11, 11], "B": [10, 5, 5], "C": [10, 5, 5]}
    moods = {"A": (0.5, 0.1), "B": (0.5 + 1e-12, 0.1), "C": (0.0, 0.3)}
    rows = [(s, day(i), *[float(c)] * 4, 1, 2.0 if (s, i) == ("C", 1) else 0.0, *moods[s]) for s, series in closes.items() for i, c in enumerate(series)]
    panel = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume long, stock_splits double, positive_mean double, negative_mean double")
    (first, second) = mood_portfolios(panel, horizon=1).orderBy("ts").collect()
    assert (first.stocks, first.picks) == (3, 1)
    assert (first.top_return, first.bottom_return, first.market_return) == pytest.approx((0.1, 0.0, -0.4 / 3))
    assert second.market_return == 0


def test_diagnostics_of_one_model(spark):
    rows = [("A", dt.datetime(2024, 1, 1) + dt.timedelta(i), 10.0 + i % 7, 10.0 + i % 7 + (i % 5), float(i % 11)) for i in range(100)]
    test = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, actual double, predicted double, vol double")
    shares = spark.createDataFrame([("x", 0.75), ("y", 0.25)], "feature string, share double")
    got = {(r.diagnostic, r.scope, r.measure): r.value for r in prediction_diagnostics(test, shares).collect()}
    assert got["hold_out", "all", "test_rmse"] == pytest.approx(6**0.5) and got["symbol", "A", "rows"] == 100 and got["recent", "A", "rows"] == 10
    assert [got["error", "all", f"p{k}"] for k in (25, 50, 75, 95)] == pytest.approx([1, 2, 3, 4])
    assert got["importance", "x", "share"] == 0.75 and {k[1] for k in got if k[0] == "volatility"} == {"high", "low"}
