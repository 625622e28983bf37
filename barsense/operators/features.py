"""Feature tables: calendar features, the 52 production features, the wide research set,
symbol codes and regime indicators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsense.functions.numeric import safe_div
from barsense.operators import indicators as ind
from barsense.operators.panel import backward_fill, forward_fill, lag, rolling_mean


def calendar_columns(ts: Column) -> list[Column]:
    """Weekday (Monday 0), month, quarter, day of year, ISO week, month start/end flags and cycles."""
    d = F.to_date(ts)
    two_pi = 2.0 * math.pi
    return [
        F.weekday(d).alias("weekday"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("iso_week"),
        (F.dayofmonth(d) == 1).cast("int").alias("is_month_start"),
        (d == F.last_day(d)).cast("int").alias("is_month_end"),
        F.sin(F.lit(two_pi) * F.dayofyear(d) / F.lit(365.25)).alias("doy_sin"),
        F.cos(F.lit(two_pi) * F.dayofyear(d) / F.lit(365.25)).alias("doy_cos"),
        F.sin(F.lit(two_pi) * F.month(d) / F.lit(12.0)).alias("month_sin"),
        F.cos(F.lit(two_pi) * F.month(d) / F.lit(12.0)).alias("month_cos"),
    ]


# --------------------------------------------------------------------------- symbol codes

def symbol_vocabulary(df: DataFrame, key: str = "symbol") -> DataFrame:
    """Distinct symbols in ascending binary order with codes 0, 1, 2, ...

    The ordering window runs over the distinct symbols only (one row per
    listed symbol), never over a fact table.
    """
    syms = df.select(key).where(F.col(key).isNotNull()).distinct()
    return syms.withColumn("symbol_code", (F.row_number().over(Window.orderBy(key)) - 1).cast("int"))


def encode_symbols(df: DataFrame, vocabulary: DataFrame, source: Column, max_symbols: int = 1_000_000) -> DataFrame:
    """Adds ``symbol_code`` for ``source``; symbols outside the vocabulary share code 0."""
    from barsense.operators.joins import join_small

    voc = vocabulary.select(F.col("symbol").alias("_voc_symbol"), F.col("symbol_code").alias("_voc_code"))
    keyed = df.withColumn("_voc_symbol", source)
    out = join_small(keyed, voc, on="_voc_symbol", how="left", max_rows=max_symbols)
    return out.withColumn("symbol_code", F.coalesce(F.col("_voc_code"), F.lit(0)).cast("int")).drop(
        "_voc_symbol", "_voc_code"
    )


# --------------------------------------------------------------------------- production features

PRODUCTION_INPUTS = [
    "open", "high", "low", "close", "volume", "news_count", "positive_mean", "neutral_mean", "negative_mean",
    "news_count_7d_avg", "news_count_30d_avg",
]
PRODUCTION_FEATURES = (
    PRODUCTION_INPUTS
    + [f"{c}_lag_{k}" for k in (1, 2, 3) for c in ("close", "volume", "positive_mean", "news_count")]
    + ["return_1", "sma_7", "sma_14", "ema_12", "ema_26", "macd", "volatility_7"]
    + ["rsi_14", "atr_14", "bb_pct", "return_5", "return_10", "close_sma_7", "close_sma_14", "macd_signal",
       "macd_hist", "volume_zscore_20"]
    + ["sentiment_momentum_7"]
    + [f"negative_mean_lag_{k}" for k in (1, 2, 3)]
    + ["sma_50", "sma_200", "close_sma_50", "close_sma_200", "price_pct_252"]
    + ["spread", "weekday", "symbol_code"]
)


def production_features(panel: DataFrame, vocabulary: DataFrame, fill: str = "forward",
                        extra: tuple[str, ...] = ()) -> DataFrame:
    """The 52 production features, in their fixed order, for every panel row.

    Missing inputs (null values or absent columns) become 0 first and every feature is computed from those
    values; the remaining gaps (warm-up rows, zero divisors) then take the
    symbol's latest earlier value and finally 0.  ``fill='backward'`` takes
    the earliest *later* value instead, which looks ahead in time.  All
    windows share the symbol partitioning.  ``extra`` columns are carried.
    """
    present = {c: F.col(c).cast("double") for c in PRODUCTION_INPUTS if c in panel.columns}
    base = panel.select(
        "symbol", "ts", *extra, *[F.coalesce(present.get(c, F.lit(0.0)), F.lit(0.0)).alias(c) for c in PRODUCTION_INPUTS]
    )
    base = encode_symbols(base, vocabulary, F.col("symbol"))
    x = ind.lagged_values(base, ["close", "volume", "positive_mean", "news_count", "negative_mean"])
    x = ind.period_returns(x, periods=(1, 5, 10))
    x = x.withColumns(
        {
            "sma_7": rolling_mean("close", 7, 1),
            "sma_14": rolling_mean("close", 14, 1),
            "sma_50": rolling_mean("close", 50, 20),
            "sma_200": rolling_mean("close", 200, 80),
            "_pos7": rolling_mean("positive_mean", 7, 1),
        }
    )
    x = x.withColumns({f"close_sma_{n}": safe_div("close", f"sma_{n}") for n in (7, 14, 50, 200)})
    x = ind.ema_macd(x, research=False)
    x = ind.rolling_volatility(x)
    x = ind.rsi(x)
    x = ind.average_true_range(x)
    x = ind.bollinger(x)
    x = ind.volume_features(x)
    x = ind.range_position(x)
    x = x.withColumns(
        {
            "sentiment_momentum_7": F.col("_pos7") - lag("_pos7", 1),
            "spread": safe_div(F.col("high") - F.col("low"), F.col("close")),
            "weekday": F.weekday(F.to_date("ts")),
        }
    )
    out = x.select("symbol", "ts", *extra, *[F.col(c).cast("double").alias(c) for c in PRODUCTION_FEATURES])
    if fill == "backward":
        return backward_fill(out, PRODUCTION_FEATURES, default=0.0)
    return forward_fill(out, PRODUCTION_FEATURES, default=0.0)


def labelled_rows(panel: DataFrame, horizon: int = 3, min_rows: int = 50) -> DataFrame:
    """Rows with forward labels, of symbols that have at least ``min_rows`` of them; needs ``symbol``, ``ts`` and ``close``."""
    labelled = ind.forward_targets(panel, horizon=horizon)
    counted = labelled.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("symbol")))
    return counted.where(F.col("_n") >= min_rows).drop("_n")


def training_rows(panel: DataFrame, vocabulary: DataFrame, horizon: int = 3, min_rows: int = 50,
                  fill: str = "forward") -> DataFrame:
    """Labelled production rows: codes over ``vocabulary`` (all panel symbols), forward labels, a minimum history,
    then features.

    Features are computed over the kept labelled rows only, so their frames
    skip the dropped rows.
    """
    kept = labelled_rows(panel, horizon, min_rows)
    feats = production_features(kept, vocabulary, fill=fill, extra=("direction", "forward_return"))
    return feats.select("symbol", "ts", *PRODUCTION_FEATURES, "direction", "forward_return")


# --------------------------------------------------------------------------- regimes

def one_hot(df: DataFrame, cols: list[str], levels: dict[str, list[str]]) -> DataFrame:
    """0/1 indicator per level of each column except its alphabetically first level.

    ``levels`` lists the levels present per column (a small summary, e.g.
    from :func:`present_levels`); indicator names are ``column_level`` in
    lower case.
    """
    out = {}
    for c in cols:
        for lv in sorted(levels[c])[1:]:
            out[f"{c}_{lv}".lower()] = (F.col(c) == F.lit(lv)).cast("int")
    return df.withColumns(out)


def present_levels(df: DataFrame, cols: list[str]) -> dict[str, list[str]]:
    """Distinct non-null levels of each categorical column (a handful of labels, collected)."""
    row = df.agg(*[F.collect_set(c).alias(c) for c in cols]).first()
    return {c: sorted(row[c]) for c in cols}
