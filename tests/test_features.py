"""Properties of the production feature builder: causal, per symbol, ordered and complete."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from barsense.operators.features import PRODUCTION_FEATURES, production_features, symbol_vocabulary
from barsense.operators.panel import backward_fill

PANEL = ("symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume bigint, "
         "news_count bigint, positive_mean double, neutral_mean double, negative_mean double, "
         "news_count_7d_avg double, news_count_30d_avg double")


def panel_rows(symbol, n, seed, gaps=()):
    rng = np.random.default_rng(seed)
    close = 100 + np.cumsum(rng.normal(size=n))
    rows = []
    for i in range(n):
        c = float(close[i])
        miss = i in gaps
        rows.append((symbol, dt.datetime(2020, 1, 1) + dt.timedelta(days=i), c - 0.5, c + 1.0, c - 1.0,
                     None if miss else c, int(1000 + 10 * i), None if miss else int(i % 5), float(rng.random()),
                     float(rng.random()), float(rng.random()), None, float(i % 3)))
    return rows


def build(spark, rows):
    df = spark.createDataFrame(rows, PANEL)
    return {(r.symbol, r.ts): r for r in production_features(df, symbol_vocabulary(df)).collect()}


def test_columns_in_order_and_no_nulls(spark):
    out = build(spark, panel_rows("A", 300, 1, gaps=(10, 11, 150)))
    r = next(iter(out.values()))
    assert list(r.asDict())[2:] == PRODUCTION_FEATURES
    assert all(v is not None for row in out.values() for v in row)


def test_later_rows_and_other_symbols_do_not_change_features(spark):
    a = panel_rows("A", 300, 1, gaps=(10, 150))
    b = panel_rows("B", 280, 2)
    full = build(spark, a + b)
    cut = build(spark, a[:200] + panel_rows("B", 280, 3))
    for k, row in cut.items():
        if k[0] != "A":
            continue
        want = full[k].asDict()
        for f, v in row.asDict().items():
            if f in ("symbol", "ts"):
                continue
            assert np.isclose(v, want[f], rtol=1e-12, atol=1e-12), (k, f)


def test_backward_fill_only_differs_where_gaps_are_filled(spark):
    rows = panel_rows("A", 120, 4, gaps=(50,))
    df = spark.createDataFrame(rows, PANEL)
    voc = symbol_vocabulary(df)
    fwd = production_features(df, voc, fill="forward").orderBy("ts").collect()
    bwd = production_features(df, voc, fill="backward").orderBy("ts").collect()
    assert fwd[0].sma_50 == 0.0 and bwd[0].sma_50 == bwd[19].sma_50 != 0.0
    assert [r.close for r in fwd[60:]] == [r.close for r in bwd[60:]]


def test_backward_fill_reads_each_row_once(spark):
    start = dt.datetime(2020, 1, 1)
    values = [None, None, 3.0, None, 5.0, None]
    rows = [(s, start + dt.timedelta(days=i), v) for s in "AB" for i, v in enumerate(values)]
    out = backward_fill(spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, x double"), ["x"], default=0.0)
    assert [r.x for r in out.orderBy("symbol", "ts").collect()] == 2 * [3.0, 3.0, 3.0, 5.0, 5.0, 0.0]
    # a frame up to the last row is aggregated anew for every row
    assert "unboundedfollowing" not in out._jdf.queryExecution().optimizedPlan().toString()


def test_symbol_code_is_alphabetical(spark):
    out = build(spark, panel_rows("ZZ", 30, 5) + panel_rows("AA", 30, 6) + panel_rows("MM", 30, 7))
    codes = {k[0]: v.symbol_code for k, v in out.items()}
    assert codes == {"AA": 0.0, "MM": 1.0, "ZZ": 2.0}
