"""Jobs over the bar history: loading, indicators, charts and rule-based forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsense.functions.calendar import add_weekdays
from barsense.operators import indicators as ind
from barsense.operators.forecast import (
    drift_forecast as drift_rule,
    moving_average_forecast as ma_rule,
    newest_rows,
    signal_board,
)
from barsense.plans import inputs
from barsense.sources.landed import BAR_COLUMNS, POST_COLUMNS
from barsense.sources.store import new_output_dir, write_table

KEY = ["symbol", "ts"]


def load_bars(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read landed bars under the declared schema, parse times, collapse repeats and write the clean table."""
    clean = inputs.bars(spark, data_dir).select(*BAR_COLUMNS)
    return write_table(clean, new_output_dir(spark, "bars", out_dir))


def load_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read landed posts under the declared schema, parse times and write the posts table (repeats kept)."""
    clean = inputs.posts(spark, data_dir).select(*POST_COLUMNS)
    return write_table(clean, new_output_dir(spark, "posts", out_dir))


def _bars_with(spark, data_dir, fn, cols) -> DataFrame:
    return fn(inputs.bars(spark, data_dir)).select(*KEY, *cols)


def period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple returns over 1, 3, 5 and 10 rows and the absolute daily return."""
    return _bars_with(spark, data_dir, ind.period_returns,
                      ["return_1", "abs_return_1", "return_3", "return_5", "return_10"])


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production and research simple moving averages of the close, with close ratios."""
    cols = [f"sma_{n}" for n in (7, 14, 50, 200)] + [f"close_sma_{n}" for n in (7, 14, 50, 200)]
    cols += [f"sma_full_{n}" for n in (3, 5, 10, 20, 50)] + [f"close_sma_full_{n}" for n in (3, 5, 10, 20, 50)]
    return _bars_with(spark, data_dir, ind.moving_averages, cols)


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive and weight-normalised EMAs of the close with MACD line, signal and histogram."""
    cols = ["ema_12", "ema_26", "macd", "macd_signal", "macd_hist",
            "ema_n_12", "ema_n_26", "macd_n", "macd_n_signal", "macd_n_hist"]
    return _bars_with(spark, data_dir, ind.ema_macd, cols)


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-row RSI, production and research variants, with the research signal."""
    return _bars_with(spark, data_dir, ind.rsi, ["rsi_14", "rsi_full", "rsi_signal"])


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """True range and its 14-row mean."""
    return _bars_with(spark, data_dir, ind.average_true_range, ["true_range", "atr_14"])


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-row Bollinger band position (production) and bands, position, width (research)."""
    return _bars_with(spark, data_dir, ind.bollinger, ["bb_pct", "bb_upper", "bb_lower", "bb_position", "bb_width"])


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling standard deviations of daily returns (7/2, full 10) and of the close (full 5)."""
    return _bars_with(spark, data_dir, ind.rolling_volatility, ["volatility_7", "volatility_10", "close_std_5"])


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """5- and 20-row realized volatility and their ratio."""
    return _bars_with(spark, data_dir, ind.realized_volatility, ["realized_vol_5", "realized_vol_20", "vol_ratio"])


def volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume means, relative volume, 20-row z-score and 5-row trend slope."""
    return _bars_with(spark, data_dir, ind.volume_features,
                      ["volume_sma_5", "volume_sma_20", "volume_ratio", "volume_zscore_20", "volume_slope_5"])


def rolling_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """R² of the close on row position over 20 rows."""
    return _bars_with(spark, data_dir, ind.rolling_trend_fit, ["trend_r2_20"])


def rolling_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelation of the close at lags 1, 3, 5, 10, 20 inside each trailing 20-row frame."""
    return _bars_with(spark, data_dir, ind.rolling_autocorr,
                      ["autocorr_1", "autocorr_3", "autocorr_5", "autocorr_10", "autocorr_20"])


def stochastic_oscillator(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-row stochastic %K and its 3-row mean %D."""
    return _bars_with(spark, data_dir, ind.stochastic, ["stoch_k", "stoch_d"])


def williams_r(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-row Williams %R."""
    return _bars_with(spark, data_dir, ind.williams_r, ["williams_r"])


def range_position_52w(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of the close in the trailing 252-row range."""
    return _bars_with(spark, data_dir, ind.range_position, ["high_252", "low_252", "price_pct_252"])


def support_resistance(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-row support and resistance levels and distances to them."""
    return _bars_with(spark, data_dir, ind.support_resistance,
                      ["support_level", "resistance_level", "support_distance", "resistance_distance"])


def trend_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend strength, regime sign and 10-row regime consistency."""
    return _bars_with(spark, data_dir, ind.trend_state, ["trend_strength", "market_regime", "trend_consistency"])


def change_point_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of the close from its 10-row mean, relative to the mean."""
    return _bars_with(spark, data_dir, ind.change_point_score, ["change_point_score"])


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility and trend regime labels against their 50-row means."""
    return _bars_with(spark, data_dir, ind.market_regimes, ["volatility_regime", "trend_regime", "regime"])


def forward_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close three rows ahead, direction and forward return; unlabelled rows dropped."""
    out = ind.forward_targets(inputs.bars(spark, data_dir), horizon=3)
    return out.select(*KEY, "close", "future_close", "direction", "forward_return")


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Research rows with the next-close target, dropping rows missing close, volume or target."""
    from barsense.functions.numeric import clean_double

    b = inputs.bars(spark, data_dir)
    out = ind.next_close_target(b).withColumns({"close": clean_double("close"), "target": clean_double("target")})
    out = out.where(F.col("close").isNotNull() & F.col("volume").isNotNull() & F.col("target").isNotNull())
    return out.select(*KEY, "open", "high", "low", "close", "volume", "target")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar and cyclical features of each bar's own date."""
    from barsense.operators.features import calendar_columns

    b = inputs.bars(spark, data_dir)
    return b.select(*KEY, *calendar_columns(F.col("ts")))


def next_trading_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each distinct bar date, the date three weekdays later."""
    days = inputs.bars(spark, data_dir).select(F.to_date("ts").alias("day")).distinct()
    return days.select("day", add_weekdays(F.col("day"), 3).alias("target_date"))


def latest_bars_per_symbol(spark: SparkSession, data_dir: str, n: int = 260) -> DataFrame:
    """Each symbol's newest ``n`` bars, ``rn`` = 1 for the newest."""
    return newest_rows(inputs.bars(spark, data_dir), n).select(*BAR_COLUMNS, F.col("rn").cast("int"))


def moving_average_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: forecast from the 5/20-row close-average gap, capped at 5%."""
    return ma_rule(inputs.bars(spark, data_dir))


def drift_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: damped drift of the newest close from the mean of the five closes before it."""
    return drift_rule(inputs.bars(spark, data_dir))


def daily_signal_board(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every symbol's three-trading-day forecast, signal and confidence, written partitioned by last day."""
    board = signal_board(ma_rule(inputs.bars(spark, data_dir)))
    return write_table(board, new_output_dir(spark, "signal_board", out_dir), partition_by=["last_day"]).select(
        *board.columns
    )

