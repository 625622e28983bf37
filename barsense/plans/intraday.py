"""Jobs over bars of single seconds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsense.functions.numeric import safe_div
from barsense.operators.long_series import long_series_indicators
from barsense.sources.landed import clean_bars
from barsense.sources.tables import read_table

#: Candle lengths in minutes; a day's candle starts at midnight.
CANDLE_MINUTES = {"1m": 1, "5m": 5, "15m": 15, "1d": 1440}


def intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars of single seconds: one row per (symbol, ts)."""
    return clean_bars(read_table(spark, data_dir, "intraday_bars")).drop("dividends", "stock_splits")


def intraday_bar_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price and volume indicators of every second with a bar; windows count bars and run on from day to day."""
    return long_series_indicators(intraday_bars(spark, data_dir))


def candles(bars: DataFrame, lengths: dict[str, int] | None = None) -> DataFrame:
    """Bars rolled up into candles of several ``lengths`` (minutes), each with its volume-weighted average price.

    Bars become minutes first, spread by symbol and minute; longer candles
    are made of those, so no task sees a symbol's single bars.
    """
    lengths = lengths or CANDLE_MINUTES

    def bounds(first: Column, last: Column) -> list[Column]:
        return [F.min(first).alias("open"), F.max(last).alias("close"), F.max("high").alias("high"), F.min("low").alias("low")]

    both = F.col("close").isNotNull() & F.col("volume").isNotNull()
    priced = lambda column: F.when(F.col(column).isNotNull(), F.struct("ts", column))
    minute = (F.hour("ts") * 60 + F.minute("ts")).alias("minute")
    minutes = bars.groupBy("symbol", F.to_date("ts").alias("day"), minute).agg(
        *bounds(priced("open"), priced("close")),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
        F.sum(F.when(both, F.col("close") * F.col("volume"))).alias("value"),
        F.sum(F.when(both, F.col("volume"))).alias("traded"),
    )
    spans = F.array(*[F.struct(F.lit(name).alias("length"), (F.col("minute") - F.col("minute") % n).alias("at")) for name, n in lengths.items()])
    spread = minutes.select("*", F.inline(spans))
    rolled = spread.groupBy("symbol", "length", "day", "at").agg(*bounds(F.col("open"), F.col("close")), *[F.sum(c).alias(c) for c in ("volume", "bars", "value", "traded")])
    start = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(mins=F.col("at"))
    return rolled.select(
        "symbol", "length", start.alias("start"), "open.open", "high", "low", "close.close", "volume", "bars", safe_div("value", "traded").alias("vwap")
    )


def intraday_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candles of 1, 5 and 15 minutes and of whole days that charts show."""
    return candles(intraday_bars(spark, data_dir))
