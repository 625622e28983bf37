"""Operators on small hand-built tables: worked examples and brute-force checks."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from barsense.functions.calendar import add_weekdays
from barsense.functions.text import clean_text
from barsense.functions.timeparse import parse_wall_clock
from barsense.operators import evaluation as ev
from barsense.operators import indicators as ind
from barsense.operators import splits as spl

D0 = dt.datetime(2024, 1, 1)


def bars(spark, closes, symbol="A", highs=None, lows=None):
    rows = []
    for i, c in enumerate(closes):
        h = highs[i] if highs else c
        lo = lows[i] if lows else c
        rows.append((symbol, D0 + dt.timedelta(days=i), c, h, lo, c, 1000))
    return spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume bigint")


def col(df, name, order="ts"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_clean_text_examples(spark):
    df = spark.createDataFrame([("@bob #INFY up 5%! http://x.co",), ("don't",), ("a - b",), (None,)], "t string")
    got = [r[0] for r in df.select(clean_text(F.col("t"))).collect()]
    assert got == ["INFY up 5!", "dont", "a  b", ""]


def test_parse_wall_clock(spark):
    df = spark.createDataFrame([("2024-01-02 00:00:00+05:30",), ("2024-01-02",), ("2024-01-02T05:06:07",),
                                ("junk",), ("2023-02-30",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_wall_clock(F.col("s"))).collect()]
    assert got == [dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 2, 5, 6, 7), None, None, None]


def test_add_weekdays(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 5),), (dt.date(2024, 1, 6),), (dt.date(2024, 1, 8),)], "d date")
    assert [r[0] for r in df.select(add_weekdays(F.col("d"), 3)).collect()] == [
        dt.date(2024, 1, 10), dt.date(2024, 1, 10), dt.date(2024, 1, 11)]


def test_ema_worked_example(spark):
    out = ind.ema_macd(bars(spark, [10.0, 20.0, 30.0]), fast=3, slow=3, signal=3)
    assert col(out, "ema_3") == pytest.approx([10, 15, 22.5])
    assert col(out, "ema_n_3") == pytest.approx([10, 16.6667, 24.2857], abs=1e-4)


def test_ema_matches_recursion_with_gaps(spark):
    closes = [None, 5.0, 7.0, None, 6.0] + [float(i % 7 + 1) for i in range(600)]
    out = ind.ema_macd(bars(spark, closes), fast=3, slow=26)
    a = 2 / 27
    e, want = None, []
    for c in closes:
        if c is not None:
            e = c if e is None else a * c + (1 - a) * e
        want.append(e)
    got = col(out, "ema_26")
    for g, w in zip(got, want):
        assert (g is None and w is None) or math.isclose(g, w, rel_tol=1e-12)


def test_rsi_rising(spark):
    out = ind.rsi(bars(spark, [float(i) for i in range(1, 21)]))
    assert col(out, "rsi_14") == [50.0] * 20
    assert col(out, "rsi_full") == [None] * 13 + [100.0] * 7


def test_atr_example(spark):
    out = ind.average_true_range(bars(spark, [10.0, 14.0], highs=[11.0, 15.0], lows=[9.0, 13.0]))
    assert col(out, "atr_14") == pytest.approx([2.0, 3.5])


def test_bollinger_flat(spark):
    out = ind.bollinger(bars(spark, [5.0] * 25))
    assert set(col(out, "bb_pct")) == {None} and set(col(out, "bb_position")) == {None}


def test_forward_targets_example(spark):
    out = ind.forward_targets(bars(spark, [10.0, 11.0, 12.0, 10.0, 22.0]))
    assert [(r.direction, r.forward_return) for r in out.orderBy("ts").collect()] == [(0, 0.0), (1, 1.0)]


def test_autocorr_matches_numpy(spark):
    import numpy as np

    closes = [float(x) for x in np.cumsum(np.random.default_rng(1).normal(size=40)) + 100]
    out = ind.rolling_autocorr(bars(spark, closes))
    got = col(out, "autocorr_3")
    for t in range(19, 40):
        frame = np.array(closes[t - 19: t + 1])
        want = np.corrcoef(frame[:-3], frame[3:])[0, 1]
        assert got[t] == pytest.approx(want, rel=1e-9)
    assert got[18] is None and set(col(out, "autocorr_20")) == {None}


def test_trend_fit_flat_is_zero(spark):
    assert col(ind.rolling_trend_fit(bars(spark, [3.0] * 20)), "trend_r2_20")[-1] == 0.0


def folds(spark, fn, **kw):
    n = spark.createDataFrame([(100,)], "n bigint")
    return {(r.fold, r.role): (r.lo, r.hi) for r in fn(n, **kw).collect()}


def test_walk_forward_folds(spark):
    f = folds(spark, spl.walk_forward_folds)
    assert [f[(i, "validate")] for i in range(5)] == [(20, 36), (36, 52), (52, 68), (68, 84), (84, 100)]


def test_embargoed_folds(spark):
    f = folds(spark, spl.embargoed_folds)
    assert sorted({k[0] for k in f}) == [1, 2, 3, 4]
    assert f[(1, "train")] == (0, 15) and f[(1, "test")] == (20, 40)


def test_purged_folds(spark):
    f = folds(spark, spl.purged_folds)
    assert f[(0, "train")] == (0, 14) and f[(0, "validate")] == (26, 36)


def test_chronological_index_is_global_time_order(spark):
    rows = [(s, dt.datetime(2024, 1, 1 + d)) for d in range(10) for s in ("B", "A", "C") if (d + ord(s)) % 4]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz")
    got = {(r.symbol, r.ts): r.row_idx for r in spl.chronological_index(df).collect()}
    want = {k: i for i, k in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == want


def test_roc_auc_brute_force(spark):
    import random

    rnd = random.Random(3)
    rows = [(rnd.randint(0, 1), round(rnd.random(), 1)) for _ in range(300)]
    df = spark.createDataFrame(rows, "label int, p_up double").withColumn("k", F.lit(1))
    got = ev.roc_auc(df, ["k"]).first().auc
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    want = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert got == pytest.approx(want)


def test_blend_moments_give_direct_mse(spark):
    import numpy as np

    rnd = np.random.default_rng(5)
    rows = [(float(a), float(b), float(c), float(y)) for a, b, c, y in rnd.normal(100, 5, size=(200, 4))]
    wide = spark.createDataFrame(rows, "last_close double, mean_5 double, drift double, actual double")
    m = ev.blend_moments(wide)
    w = np.array([0.5, 0.3, 0.2])
    arr = np.array(rows)
    direct = float(np.mean((arr[:, :3] @ w - arr[:, 3]) ** 2))
    p = np.array([[m[f"pp_{min(i, j)}_{max(i, j)}"] for j in range(3)] for i in range(3)])
    q = np.array([m[f"py_{i}"] for i in range(3)])
    assert float(w @ p @ w - 2 * w @ q + m["yy"]) == pytest.approx(direct, rel=1e-9)
