"""Technical indicators over a bar panel.

Each function takes a DataFrame with ``symbol``, ``ts`` and the price columns
and returns it with indicator columns added.  All windows partition by the
symbol and order by time, so the indicators of one call share one exchange
and one sort; nothing crosses symbols.  Ratios use ``try_divide`` (null on a
zero or null divisor).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsense.functions.numeric import col_of, safe_div
from barsense.operators.panel import (
    by_symbol,
    lag,
    lead,
    rolling_max,
    rolling_mean,
    rolling_min,
    rolling_std,
    rolling_sum,
    row_index,
    trailing,
)

EPS = 1e-8


# --------------------------------------------------------------------------- returns


def simple_return(x: Column | str = "close", k: int = 1) -> Column:
    """``x / x[k rows earlier] - 1``; null if either is null, the earlier value is 0 or missing."""
    return safe_div(col_of(x), lag(x, k)) - F.lit(1.0)


def period_returns(df: DataFrame, periods=(1, 3, 5, 10), price: str = "close") -> DataFrame:
    cols = {f"return_{k}": simple_return(price, k) for k in periods}
    out = df.withColumns(cols)
    if 1 in periods:
        out = out.withColumn("abs_return_1", F.abs(F.col("return_1")))
    return out


def lagged_values(df: DataFrame, cols, offsets=(1, 2, 3)) -> DataFrame:
    """``x_lag_k``: the value ``k`` rows earlier in the same symbol."""
    return df.withColumns({f"{c}_lag_{k}": lag(c, k) for k in offsets for c in cols})


# --------------------------------------------------------------------------- moving averages

PRODUCTION_SMA = ((7, 1), (14, 1), (50, 20), (200, 80))
RESEARCH_SMA = (3, 5, 10, 20, 50)


def moving_averages(df: DataFrame, price: str = "close") -> DataFrame:
    """Production SMAs over ``n/m`` frames and research SMAs over full frames, with close ratios."""
    smas = {f"sma_{n}": rolling_mean(price, n, m) for n, m in PRODUCTION_SMA}
    smas.update({f"sma_full_{n}": rolling_mean(price, n) for n in RESEARCH_SMA})
    out = df.withColumns(smas)
    ratios = {f"close_sma_{n}": safe_div(price, f"sma_{n}") for n, _ in PRODUCTION_SMA}
    ratios.update({f"close_sma_full_{n}": safe_div(price, f"sma_full_{n}") for n in RESEARCH_SMA})
    return out.withColumns(ratios)


# --------------------------------------------------------------------------- exponential averages


def ema_depth(span: float, tolerance: float = 1e-15) -> int:
    """Rows after which a weight ``(1 - alpha)^i`` falls below ``tolerance``."""
    beta = 1.0 - 2.0 / (span + 1.0)
    return int(math.ceil(math.log(tolerance) / math.log(beta)))


def _blocked_decay_sums(df: DataFrame, pos: str, items: dict[str, tuple[Column, float]], depth: int,
                        key: str, time: str) -> DataFrame:
    """Adds, per ``out -> (value, beta)``, ``out = sum over rows j <= t of beta^(pos_t - pos_j) * value_j``.

    Rows are cut into blocks of ``depth`` positions (``pos`` counts from 1).
    Inside a block the running sum of ``beta^-k * value`` (``k`` the offset
    in the block) stays within double range and is rescaled by ``beta^k``;
    the sum carried from earlier blocks is the previous block's final value
    decayed by ``beta^(k+1)``.  Older blocks weigh below ``beta^depth``
    (under 1e-15 for the depths used), so the result is exact to double
    precision with O(1) window work per row and no per-row loop.  All sums
    over the same positions share one block window and one carry window.
    """
    k = (F.col(pos) - 1) % depth
    staged = df.withColumns({"_bk": k, "_bb": F.floor((F.col(pos) - 1) / depth)})
    kd = F.col("_bk").cast("double")
    inner = Window.partitionBy(key, "_bb").orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    staged = staged.withColumns(
        {
            f"_bl_{o}": F.sum(F.coalesce(v, F.lit(0.0)) * F.pow(F.lit(beta), -kd)).over(inner) * F.pow(F.lit(beta), kd)
            for o, (v, beta) in items.items()
        }
    )
    ends = by_symbol(key, time).rowsBetween(Window.unboundedPreceding, -1)
    staged = staged.withColumns(
        {f"_bc_{o}": F.last(F.when(F.col("_bk") == depth - 1, F.col(f"_bl_{o}")), ignorenulls=True).over(ends) for o in items}
    )
    staged = staged.withColumns(
        {
            o: F.col(f"_bl_{o}") + F.coalesce(F.col(f"_bc_{o}"), F.lit(0.0)) * F.pow(F.lit(beta), kd + 1.0)
            for o, (_, beta) in items.items()
        }
    )
    return staged.drop("_bk", "_bb", *[f"_bl_{o}" for o in items], *[f"_bc_{o}" for o in items])


def add_recursive_emas(df: DataFrame, x: str, spans: dict[str, float], key: str = "symbol", time: str = "ts") -> DataFrame:
    """Adds ``out`` per ``out -> span``: ``e = alpha*x + (1-alpha)*e_prev``, seeded with the first non-null value.

    Null inputs repeat the previous average.  Over the non-null values
    ``x_1..x_n`` of a symbol, ``e_n = alpha * sum(beta^(n-j) x_j) + beta^n x_1``
    (a virtual start equal to the seed), computed with
    :func:`_blocked_decay_sums` over the running non-null count; a null row
    adds nothing at the same count, so it repeats the previous value.
    """
    c = F.col(x).cast("double")
    running = by_symbol(key, time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = df.withColumns({"_en": F.greatest(F.count(c).over(running), F.lit(1)), "_ex": F.first(c, ignorenulls=True).over(running)})
    depth = max(ema_depth(s) for s in spans.values())
    items = {f"_es_{o}": (c, 1.0 - 2.0 / (s + 1.0)) for o, s in spans.items()}
    summed = _blocked_decay_sums(staged, "_en", items, depth, key, time)
    outs = {}
    for o, s in spans.items():
        alpha = 2.0 / (s + 1.0)
        ema = F.lit(alpha) * F.col(f"_es_{o}") + F.pow(F.lit(1.0 - alpha), F.col("_en").cast("double")) * F.col("_ex")
        outs[o] = F.when(F.col("_ex").isNotNull(), ema)
    return summed.withColumns(outs).drop("_en", "_ex", *[f"_es_{o}" for o in spans])


def add_normalised_emas(df: DataFrame, x: str, spans: dict[str, float], key: str = "symbol", time: str = "ts") -> DataFrame:
    """Adds ``out`` per ``out -> span``: ``sum((1-alpha)^i x[t-i]) / sum((1-alpha)^i)`` over non-null values,
    ``i`` counting rows back.

    Numerators and denominators are :func:`_blocked_decay_sums` over the row
    position (a null row adds 0 to both).
    """
    v = F.col(x).cast("double")
    staged = df.withColumn("_ep", F.row_number().over(by_symbol(key, time)))
    depth = max(ema_depth(s) for s in spans.values())
    items = {}
    for o, s in spans.items():
        beta = 1.0 - 2.0 / (s + 1.0)
        items[f"_num_{o}"] = (v, beta)
        items[f"_den_{o}"] = (F.when(v.isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0)), beta)
    summed = _blocked_decay_sums(staged, "_ep", items, depth, key, time)
    return summed.withColumns({o: safe_div(f"_num_{o}", f"_den_{o}") for o in spans}).drop("_ep", *items)


def add_recursive_ema(df: DataFrame, x: str, span: float, out: str, key: str = "symbol", time: str = "ts") -> DataFrame:
    """Adds one recursive EMA column (see :func:`add_recursive_emas`)."""
    return add_recursive_emas(df, x, {out: span}, key, time)


def add_normalised_ema(df: DataFrame, x: str, span: float, out: str, key: str = "symbol", time: str = "ts") -> DataFrame:
    """Adds one weight-normalised EMA column (see :func:`add_normalised_emas`)."""
    return add_normalised_emas(df, x, {out: span}, key, time)


def ema_macd(df: DataFrame, price: str = "close", fast: int = 12, slow: int = 26, signal: int = 9,
             research: bool = True) -> DataFrame:
    """Recursive ``ema_*`` and ``macd*``; with ``research``, also weight-normalised ``ema_n_*`` and ``macd_n*``."""
    out = add_recursive_emas(df, price, {f"ema_{fast}": fast, f"ema_{slow}": slow})
    if research:
        out = add_normalised_emas(out, price, {f"ema_n_{fast}": fast, f"ema_n_{slow}": slow})
    out = out.withColumn("macd", F.col(f"ema_{fast}") - F.col(f"ema_{slow}"))
    if research:
        out = out.withColumn("macd_n", F.col(f"ema_n_{fast}") - F.col(f"ema_n_{slow}"))
    out = add_recursive_ema(out, "macd", signal, "macd_signal")
    if research:
        out = add_normalised_ema(out, "macd_n", signal, "macd_n_signal")
    out = out.withColumn("macd_hist", F.col("macd") - F.col("macd_signal"))
    if research:
        out = out.withColumn("macd_n_hist", F.col("macd_n") - F.col("macd_n_signal"))
    return out


# --------------------------------------------------------------------------- oscillators


def rsi(df: DataFrame, price: str = "close", n: int = 14) -> DataFrame:
    """Production ``rsi_14`` (n/1 frames, flat or loss-free frames give 50) and research ``rsi_full``.

    Both use simple means of gains and losses, not Wilder's smoothing.  The
    research variant counts a missing change as 0, needs ``n`` rows, gives
    100 when there is no loss and null when there is neither gain nor loss;
    ``rsi_signal`` flags it above 70 (+1) and below 30 (-1).
    """
    delta = F.col(price) - lag(price, 1)
    out = df.withColumn("_delta", delta)
    gain = F.when(F.col("_delta").isNotNull(), F.greatest(F.col("_delta"), F.lit(0.0)))
    loss = F.when(F.col("_delta").isNotNull(), F.greatest(-F.col("_delta"), F.lit(0.0)))
    g0 = F.coalesce(gain, F.lit(0.0))
    l0 = F.coalesce(loss, F.lit(0.0))
    w = trailing(n)
    out = out.withColumns(
        {
            "_mg": rolling_mean(gain, n, 1),
            "_ml": rolling_mean(loss, n, 1),
            "_rows": F.count(F.lit(1)).over(w),
            "_mg0": F.avg(g0).over(w),
            "_ml0": F.avg(l0).over(w),
        }
    )
    prod = F.when(F.col("_ml").isNull() | (F.col("_ml") == 0), F.lit(50.0)).otherwise(
        F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + F.col("_mg") / F.col("_ml"))
    )
    research = (
        F.when(F.col("_rows") < n, F.lit(None).cast("double"))
        .when((F.col("_mg0") == 0) & (F.col("_ml0") == 0), F.lit(None).cast("double"))
        .when(F.col("_ml0") == 0, F.lit(100.0))
        .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + F.col("_mg0") / F.col("_ml0")))
    )
    out = out.withColumns({"rsi_14": prod, "rsi_full": research})
    sig = F.when(F.col("rsi_full") > 70, F.lit(1)).when(F.col("rsi_full") < 30, F.lit(-1)).otherwise(F.lit(0))
    return out.withColumn("rsi_signal", sig).drop("_delta", "_mg", "_ml", "_rows", "_mg0", "_ml0")


def true_range(df: DataFrame) -> Column:
    prev = lag("close", 1)
    return F.greatest(
        F.col("high") - F.col("low"),
        F.abs(F.col("high") - prev),
        F.abs(F.col("low") - prev),
    )


def average_true_range(df: DataFrame, n: int = 14) -> DataFrame:
    """``true_range`` (null terms ignored) and its n/1 mean ``atr_14``."""
    out = df.withColumn("true_range", true_range(df))
    return out.withColumn(f"atr_{n}", rolling_mean("true_range", n, 1))


def bollinger(df: DataFrame, price: str = "close", n: int = 20, k: float = 2.0) -> DataFrame:
    """Production ``bb_pct`` over 20/5 and research bands, position and width over full frames."""
    m = rolling_mean(price, n, 5)
    s = rolling_std(price, n, 5)
    out = df.withColumns(
        {
            "_pm": m,
            "_ps": F.when(s != 0, s),
            "_rm": rolling_mean(price, n),
            "_rs": rolling_std(price, n),
        }
    )
    out = out.withColumns(
        {
            "bb_pct": safe_div(F.col(price) - (F.col("_pm") - F.lit(k) * F.col("_ps")), F.lit(2 * k) * F.col("_ps")),
            "bb_upper": F.col("_rm") + F.lit(k) * F.col("_rs"),
            "bb_lower": F.col("_rm") - F.lit(k) * F.col("_rs"),
        }
    )
    band = F.col("bb_upper") - F.col("bb_lower")
    out = out.withColumns(
        {
            "bb_position": safe_div(F.col(price) - F.col("bb_lower"), F.when(band != 0, band)),
            "bb_width": safe_div(band, F.col("_rm")),
        }
    )
    return out.drop("_pm", "_ps", "_rm", "_rs")


# --------------------------------------------------------------------------- volatility


def rolling_volatility(df: DataFrame, price: str = "close") -> DataFrame:
    """Sample std of daily returns over 7/2 and full 10 rows, and of the close over full 5 rows."""
    out = df.withColumn("_r", simple_return(price, 1))
    out = out.withColumns(
        {
            "volatility_7": rolling_std("_r", 7, 2),
            "volatility_10": rolling_std("_r", 10),
            "close_std_5": rolling_std(price, 5),
        }
    )
    return out.drop("_r")


def realized_volatility(df: DataFrame, price: str = "close", short: int = 5, long: int = 20) -> DataFrame:
    """``sqrt(sum r^2)`` over full frames (a sum, not a mean) and ``short / (long + 1e-8)``."""
    out = df.withColumn("_r2", F.pow(simple_return(price, 1), 2))
    out = out.withColumns(
        {
            f"realized_vol_{short}": F.sqrt(rolling_sum("_r2", short)),
            f"realized_vol_{long}": F.sqrt(rolling_sum("_r2", long)),
        }
    )
    out = out.withColumn(
        "vol_ratio", safe_div(F.col(f"realized_vol_{short}"), F.col(f"realized_vol_{long}") + F.lit(EPS))
    )
    return out.drop("_r2")


# --------------------------------------------------------------------------- volume


def volume_features(df: DataFrame, volume: str = "volume") -> DataFrame:
    """Volume means (full 5, 20), relative volume, 20/5 z-score and the full 5-row LS slope."""
    v = F.col(volume).cast("double")
    pos = row_index().cast("double")
    w5 = trailing(5)
    out = df.withColumns(
        {
            "volume_sma_5": rolling_mean(v, 5),
            "volume_sma_20": rolling_mean(v, 20),
            "_zm": rolling_mean(v, 20, 5),
            "_zs": rolling_std(v, 20, 5),
            "_pos": pos,
        }
    )
    slope = F.when(F.count(v).over(w5) == 5, F.regr_slope(v, F.col("_pos")).over(w5))
    out = out.withColumns(
        {
            "volume_ratio": safe_div(v, F.col("volume_sma_5")),
            "volume_zscore_20": safe_div(v - F.col("_zm"), F.col("_zs")),
            "volume_slope_5": slope,
        }
    )
    return out.drop("_zm", "_zs", "_pos")


# --------------------------------------------------------------------------- trend and range


def rolling_trend_fit(df: DataFrame, price: str = "close", n: int = 20) -> DataFrame:
    """R² of the close on row position over a full frame; a flat frame gives 0."""
    w = trailing(n)
    out = df.withColumn("_pos", row_index().cast("double"))
    c = F.col(price)
    full = F.count(c).over(w) == n
    cov = F.covar_samp(c, F.col("_pos")).over(w)
    vy = F.var_samp(c).over(w)
    vx = F.var_samp(F.col("_pos")).over(w)
    r2 = F.when(vy == 0, F.lit(0.0)).otherwise(safe_div(cov * cov, vx * vy))
    return out.withColumn(f"trend_r2_{n}", F.when(full, r2)).drop("_pos")


def rolling_autocorr(df: DataFrame, price: str = "close", lags=(1, 3, 5, 10, 20), n: int = 20) -> DataFrame:
    """Pearson correlation of the ``n-k`` pairs ``(x[j], x[j+k])`` inside each full ``n``-row frame.

    The pairs of a frame ending at row ``t`` are ``(x[t-k-i], x[t-i])`` for
    ``i < n-k``, i.e. ``(lag(x, k), x)`` over the last ``n-k`` rows.
    """
    c = F.col(price)
    full = F.count(c).over(trailing(n)) == n
    out = df.withColumns({f"_lag{k}": lag(price, k) for k in lags if k < n})
    cols = {}
    for k in lags:
        m = n - k
        if m < 2:
            cols[f"autocorr_{k}"] = F.lit(None).cast("double")
            continue
        w = trailing(m)
        a, b = F.col(f"_lag{k}"), c
        corr = safe_div(F.covar_samp(a, b).over(w), F.stddev_samp(a).over(w) * F.stddev_samp(b).over(w))
        cols[f"autocorr_{k}"] = F.when(full, corr)
    return out.withColumns(cols).drop(*[f"_lag{k}" for k in lags if k < n])


def stochastic(df: DataFrame, n: int = 14, d: int = 3) -> DataFrame:
    """``stoch_k = 100 (c - LL) / (HH - LL)`` over full frames and its full 3-row mean ``stoch_d``."""
    out = df.withColumns({"_ll": rolling_min("low", n), "_hh": rolling_max("high", n)})
    rng = F.col("_hh") - F.col("_ll")
    out = out.withColumn("stoch_k", F.lit(100.0) * safe_div(F.col("close") - F.col("_ll"), rng))
    return out.withColumn("stoch_d", rolling_mean("stoch_k", d)).drop("_ll", "_hh")


def williams_r(df: DataFrame, n: int = 14) -> DataFrame:
    out = df.withColumns({"_ll": rolling_min("low", n), "_hh": rolling_max("high", n)})
    rng = F.col("_hh") - F.col("_ll")
    out = out.withColumn("williams_r", F.lit(-100.0) * safe_div(F.col("_hh") - F.col("close"), rng))
    return out.drop("_ll", "_hh")


def range_position(df: DataFrame, n: int = 252, min_periods: int = 60) -> DataFrame:
    """Position of the close in the trailing ``n``-row high-low range (``min_periods`` values each)."""
    out = df.withColumns(
        {f"high_{n}": rolling_max("high", n, min_periods), f"low_{n}": rolling_min("low", n, min_periods)}
    )
    return out.withColumn(
        f"price_pct_{n}",
        safe_div(F.col("close") - F.col(f"low_{n}"), F.col(f"high_{n}") - F.col(f"low_{n}")),
    )


def support_resistance(df: DataFrame, n: int = 20) -> DataFrame:
    out = df.withColumns({"support_level": rolling_min("low", n), "resistance_level": rolling_max("high", n)})
    return out.withColumns(
        {
            "support_distance": safe_div(F.col("close") - F.col("support_level"), F.col("close")),
            "resistance_distance": safe_div(F.col("resistance_level") - F.col("close"), F.col("close")),
        }
    )


def trend_state(df: DataFrame, price: str = "close") -> DataFrame:
    """Trend strength and sign from the full 20- and 50-row means, and the 10-row regime consistency."""
    out = df.withColumns({"_ma20": rolling_mean(price, 20), "_ma50": rolling_mean(price, 50), "_rn": row_index()})
    out = out.withColumns(
        {
            "trend_strength": safe_div(F.abs(F.col("_ma20") - F.col("_ma50")), F.col("_ma50")),
            "market_regime": F.when(F.col("_ma20") > F.col("_ma50"), F.lit(1)).otherwise(F.lit(-1)),
        }
    )
    consistency = (F.lit(10.0) + F.abs(F.sum("market_regime").over(trailing(10)))) / F.lit(20.0)
    out = out.withColumn("trend_consistency", F.when(F.col("_rn") >= 10, consistency))
    return out.drop("_ma20", "_ma50", "_rn")


def change_point_score(df: DataFrame, price: str = "close", n: int = 10) -> DataFrame:
    m = rolling_mean(price, n)
    out = df.withColumn("_m", m)
    return out.withColumn(
        "change_point_score", safe_div(F.abs(F.col(price) - F.col("_m")), F.col("_m") + F.lit(EPS))
    ).drop("_m")


def market_regimes(df: DataFrame, n: int = 50) -> DataFrame:
    """High/Low volatility and Strong/Weak trend against each measure's full ``n``-row mean."""
    out = realized_volatility(df)
    out = trend_state(out)
    out = out.withColumns(
        {"_vm": rolling_mean("realized_vol_20", n), "_sm": rolling_mean("trend_strength", n)}
    )
    vol = F.when(F.col("realized_vol_20") > F.col("_vm"), F.lit("High")).otherwise(F.lit("Low"))
    trend = F.when(F.col("trend_strength") > F.col("_sm"), F.lit("Strong")).otherwise(F.lit("Weak"))
    out = out.withColumns({"volatility_regime": vol, "trend_regime": trend})
    return out.withColumn("regime", F.concat_ws("_", "volatility_regime", "trend_regime")).drop("_vm", "_sm")


# --------------------------------------------------------------------------- ratios and targets


def price_ratios(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "high_low_ratio": safe_div("high", "low"),
            "open_close_ratio": safe_div("open", "close"),
            "spread": safe_div(F.col("high") - F.col("low"), F.col("close")),
            "dollar_volume": F.col("close") * F.col("volume").cast("double"),
            "sentiment_price_ratio": safe_div("positive_mean", F.col("close") + F.lit(EPS)),
        }
    )


def forward_targets(df: DataFrame, horizon: int = 3, price: str = "close") -> DataFrame:
    """``future_close`` ``horizon`` rows ahead, ``direction`` (strictly up) and ``forward_return``.

    Rows whose close is null or zero, or that have no future close, are dropped.
    """
    out = df.withColumn("future_close", lead(price, horizon))
    out = out.where(F.col(price).isNotNull() & (F.col(price) != 0) & F.col("future_close").isNotNull())
    return out.withColumns(
        {
            "direction": (F.col("future_close") > F.col(price)).cast("int"),
            "forward_return": F.col("future_close") / F.col(price) - F.lit(1.0),
        }
    )


def next_close_target(df: DataFrame, price: str = "close") -> DataFrame:
    return df.withColumn("target", lead(price, 1))
