"""Indicator values against pandas rolling windows over a random series with gaps."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from barsense.operators import indicators as ind

N = 160


@pytest.fixture(scope="module")
def series() -> pd.DataFrame:
    draw = np.random.default_rng(11)
    close = 100 + draw.normal(0, 1, N).cumsum()
    p = pd.DataFrame({"close": close, "high": close + draw.random(N), "low": close - draw.random(N), "open": close + 0.1, "volume": draw.integers(0, 50, N).astype(float)})
    p["positive_mean"] = draw.random(N)
    p.loc[[7, 60, 61], "close"] = np.nan
    p.loc[[9, 90], "volume"] = np.nan
    return p


@pytest.fixture(scope="module")
def bars(spark, series):
    rows = [("A", dt.datetime(2024, 1, 1) + dt.timedelta(i), *[None if np.isnan(x) else float(x) for x in r]) for i, r in enumerate(series.itertuples(index=False))]
    # another symbol whose rows must not leak into the first one's windows
    rows += [("B", dt.datetime(2024, 1, 1) + dt.timedelta(i), *[1e6] * 6) for i in range(N)]
    names = ", ".join(f"{c} double" for c in series.columns)
    return spark.createDataFrame(rows, f"symbol string, ts timestamp_ntz, {names}").repartition(5)


def check(df, want: dict):
    rows = df.filter("symbol = 'A'").orderBy("ts").collect()
    assert len(rows) == N
    for name, values in want.items():
        for i, (row, y) in enumerate(zip(rows, values, strict=True)):
            x = row[name]
            missing = y is None or (isinstance(y, float) and np.isnan(y))
            assert (x is None) == missing, (name, i, x, y)
            assert missing or x == (y if isinstance(y, str) else pytest.approx(y, rel=1e-9, abs=1e-9)), (name, i, x, y)


def returns(close: pd.Series, k: int = 1) -> pd.Series:
    return close / close.shift(k) - 1


def slope(window: np.ndarray) -> float:
    return np.polyfit(np.arange(len(window)), window, 1)[0]


def test_lags_and_returns(bars, series):
    c = series["close"]
    check(ind.lagged_values(bars, ["close", "volume"]), {f"{x}_lag_{k}": series[x].shift(k) for x in ("close", "volume") for k in (1, 2, 3)})
    check(ind.period_returns(bars), {**{f"return_{k}": returns(c, k) for k in (1, 3, 5, 10)}, "abs_return_1": returns(c).abs()})


def test_moving_averages(bars, series):
    c = series["close"]
    want = {f"sma_{n}": c.rolling(n, m).mean() for n, m in [(7, 1), (14, 1), (50, 20), (200, 80)]} | {f"sma_full_{n}": c.rolling(n).mean() for n in (3, 5, 10, 20, 50)}
    check(ind.moving_averages(bars), want | {f"close_{name}": c / x for name, x in want.items()})


def test_macd(bars, series):
    c = series["close"]

    def recursive(x: pd.Series, span: int) -> pd.Series:
        """A gap repeats the average before it."""
        return x.dropna().ewm(span=span, adjust=False).mean().reindex(x.index).ffill()

    fast, slow = recursive(c, 12), recursive(c, 26)
    signal = recursive(fast - slow, 9)
    want = {"ema_12": fast, "ema_26": slow, "macd": fast - slow, "macd_signal": signal, "macd_hist": fast - slow - signal}
    fast, slow = (c.ewm(span=n, adjust=True).mean() for n in (12, 26))
    signal = (fast - slow).ewm(span=9, adjust=True).mean()
    check(ind.ema_macd(bars), want | {"ema_n_12": fast, "ema_n_26": slow, "macd_n": fast - slow, "macd_n_signal": signal, "macd_n_hist": fast - slow - signal})


def test_volatility(bars, series):
    r = returns(series["close"])
    check(ind.rolling_volatility(bars), {"volatility_7": r.rolling(7, 2).std(), "volatility_10": r.rolling(10).std(), "close_std_5": series["close"].rolling(5).std()})
    short, long = (np.sqrt((r**2).rolling(n).sum()) for n in (5, 20))
    check(ind.realized_volatility(bars), {"realized_vol_5": short, "realized_vol_20": long, "vol_ratio": short / (long + 1e-8)})


def test_volume(bars, series):
    v = series["volume"]
    mean = v.rolling(5).mean()
    want = {
        "volume_sma_5": mean, "volume_sma_20": v.rolling(20).mean(), "volume_ratio": v / mean,
        "volume_zscore_20": (v - v.rolling(20, 5).mean()) / v.rolling(20, 5).std(), "volume_slope_5": v.rolling(5).apply(slope, raw=True),
    }
    check(ind.volume_features(bars), want)


def test_bands_and_trend_fit(bars, series):
    c = series["close"]
    m, s = c.rolling(20, 5).mean(), c.rolling(20, 5).std()
    full, spread = c.rolling(20).mean(), c.rolling(20).std()
    want = {"bb_pct": (c - m + 2 * s) / (4 * s), "bb_upper": full + 2 * spread, "bb_lower": full - 2 * spread, "bb_width": 4 * spread / full}
    check(ind.bollinger(bars), want | {"bb_position": (c - full + 2 * spread) / (4 * spread)})
    fit = c.rolling(20).apply(lambda w: np.corrcoef(np.arange(20), w)[0, 1] ** 2, raw=True)
    check(ind.rolling_trend_fit(bars), {"trend_r2_20": fit})


def test_ranges_and_ratios(bars, series):
    p = series
    low, high = p["low"].rolling(14).min(), p["high"].rolling(14).max()
    k = 100 * (p["close"] - low) / (high - low)
    check(ind.stochastic(bars), {"stoch_k": k, "stoch_d": k.rolling(3).mean()})
    check(ind.williams_r(bars), {"williams_r": k - 100})
    low, high = p["low"].rolling(252, 60).min(), p["high"].rolling(252, 60).max()
    check(ind.range_position(bars), {"price_pct_252": (p["close"] - low) / (high - low)})
    want = {"high_low_ratio": p["high"] / p["low"], "open_close_ratio": p["open"] / p["close"], "spread": (p["high"] - p["low"]) / p["close"]}
    want |= {"dollar_volume": p["close"] * p["volume"], "sentiment_price_ratio": p["positive_mean"] / (p["close"] + 1e-8)}
    check(ind.price_ratios(bars), want)


def test_trend_state_and_regimes(bars, series):
    c = series["close"]
    short, long = c.rolling(20).mean(), c.rolling(50).mean()
    strength = (short - long).abs() / long
    regime = pd.Series(np.where(short > long, 1, -1))
    want = {"trend_strength": strength, "market_regime": regime, "trend_consistency": (10 + regime.rolling(10).sum().abs()) / 20}
    check(ind.trend_state(bars), want)
    vol = np.sqrt((returns(c) ** 2).rolling(20).sum())
    volatility = np.where(vol > vol.rolling(50).mean(), "High", "Low")
    trend = np.where(strength > strength.rolling(50).mean(), "Strong", "Weak")
    assert len(set(volatility)) == 2
    check(ind.market_regimes(bars), {"volatility_regime": volatility, "trend_regime": trend, "regime": [f"{a}_{b}" for a, b in zip(volatility, trend, strict=True)]})
    mean = c.rolling(10).mean()
    check(ind.change_point_score(bars), {"change_point_score": (c - mean).abs() / (mean + 1e-8)})
