"""Indicators over series that are too long for one task, such as bars of single seconds.

A symbol's rows are numbered across tasks and cut into ranges of equal size.
Every range also gets the last rows of the one before it, as many as the
longest window needs, so the ordinary indicator functions run on ranges
instead of symbols.  Exponential averages never forget entirely; their state
at the end of each range is carried into the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsense.functions.numeric import safe_div
from barsense.operators import indicators as ind
from barsense.operators.ranges import running
from barsense.sources.store import new_output_dir, write_table

INDICATORS = [
    "return_1", "return_5", "return_10", "sma_7", "sma_14", "sma_50", "sma_200", "close_sma_7", "close_sma_14", "close_sma_50",
    "close_sma_200", "ema_12", "ema_26", "macd", "macd_signal", "macd_hist", "volatility_7", "rsi_14", "atr_14", "bb_pct",
    "volume_zscore_20", "price_pct_252", "spread",
]
#: Earlier rows that a row's windows reach back to: 252 rows with the row itself.
REACH = 251
SPANS = {"fast": 12, "slow": 26, "signal": 9}
STATE = ["fast", "slow", "signal"]


def _beta(name: str) -> float:
    return 1.0 - 2.0 / (SPANS[name] + 1.0)


def cut_into_ranges(bars: DataFrame, size: int) -> DataFrame:
    """``bars`` with ``symbol`` as a struct of ``name`` and ``range``, and ``at``, the row's place in that range from 1.

    The last ``REACH`` rows of a range come again at the start of the next one, with ``at`` 0 or less.
    """
    if size < REACH:
        raise ValueError(f"a range must hold at least {REACH} rows")
    rows = running(bars, ["symbol"], ["ts"], {"row": ("sum", F.lit(1).cast("long"))})
    own = F.floor((F.col("row") - 1) / size)
    near_end = F.col("row") - own * size > size - REACH
    rows = rows.withColumn("range", F.explode(F.when(near_end, F.array(own, own + 1)).otherwise(F.array(own))))
    return rows.withColumns({"symbol": F.struct(F.col("symbol").alias("name"), "range"), "at": F.col("row") - F.col("range") * size}).drop("row", "range")


def _range_averages(rows: DataFrame) -> DataFrame:
    """Adds each range's share in the exponential averages, as if all had started from 0 with the range.

    ``_fast`` and ``_slow`` are averages of the close after ``_n`` closes.
    ``_signal`` averages their difference; ``_of_fast`` and ``_of_slow`` say
    how much of a fast or slow average from before the range is in it.
    """
    closes = Window.partitionBy("symbol").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = F.col("at") > 0
    close = F.when(own, F.col("close"))
    rows = rows.withColumns({"_n": F.count(close).over(closes), "_first": F.first(close, ignorenulls=True).over(closes)})
    rows = rows.withColumns({"_pos": F.greatest("_n", F.lit(1)), "_row": F.greatest("at", F.lit(1))})
    depth = ind.ema_depth(SPANS["slow"])
    prices = {f"_{x}": ((1 - _beta(x)) * close, _beta(x)) for x in ("fast", "slow")}
    rows = ind._blocked_decay_sums(rows, "_pos", prices, depth, "symbol", "ts")
    weight = 1 - _beta("signal")
    inputs = {"_signal": F.col("_fast") - F.col("_slow")} | {f"_of_{x}": F.pow(F.lit(_beta(x)), F.col("_n")) for x in ("fast", "slow")}
    parts = {name: (F.when(own, weight * x), _beta("signal")) for name, x in inputs.items()}
    return ind._blocked_decay_sums(rows, "_row", parts, depth, "symbol", "ts").drop("_pos", "_row")


def _carry(ranges: pd.DataFrame) -> pd.DataFrame:
    """One symbol's state at the start of each range, from the last row of every range before it."""

    def states() -> Iterator[tuple[float | None, ...]]:
        fast = slow = None
        signal = 0.0
        for r in ranges.itertuples():
            yield fast, slow, signal
            if fast is None:
                if pd.isna(r.first_close):
                    continue
                fast = slow = r.first_close
            signal = r.signal + fast * r.of_fast - slow * r.of_slow + _beta("signal") ** r.at * signal
            fast = r.fast + _beta("fast") ** r.n * fast
            slow = r.slow + _beta("slow") ** r.n * slow

    ranges = ranges.sort_values("range")
    out = pd.DataFrame(list(states()), columns=[f"start_{x}" for x in STATE], dtype=float)
    return pd.concat([ranges[["name", "range"]].reset_index(drop=True), out], axis=1)


def long_series_indicators(bars: DataFrame, rows_per_range: int = 16_384) -> DataFrame:
    """The production price and volume indicators of ``bars`` (one row per ``symbol`` and ``ts``).

    Values are those that the functions in ``indicators`` give for whole
    symbols; ``rows_per_range`` decides only how the work is spread.  Warm-up
    nulls stay.
    """
    rows = _range_averages(cut_into_ranges(bars, rows_per_range))
    for add in (ind.period_returns, ind.moving_averages, ind.rolling_volatility, ind.rsi, ind.average_true_range, ind.bollinger, ind.volume_features, ind.range_position):
        rows = add(rows)
    rows = rows.withColumn("spread", safe_div(F.col("high") - F.col("low"), F.col("close"))).filter("at > 0")
    averages = ["ema_12", "ema_26", "macd", "macd_signal", "macd_hist"]
    local = ["at", "_n", "_first", "_fast", "_slow", "_signal", "_of_fast", "_of_slow"]
    rows = rows.select(F.inline(F.array("symbol")), *[c for c in bars.columns if c != "symbol"], *[c for c in INDICATORS if c not in averages], *local)
    rows = write_table(rows, new_output_dir(bars.sparkSession, "long_series"))

    last = rows.groupBy("name", "range").agg(F.max_by(F.struct(*local), "at").alias("end"))
    ends = last.select("name", "range", "end.at", *[F.col(f"end._{x}").alias(x) for x in ("n", "fast", "slow", "signal", "of_fast", "of_slow")], F.col("end._first").alias("first_close"))
    starts = ends.groupBy("name").applyInPandas(_carry, "name string, range long, start_fast double, start_slow double, start_signal double")

    started = F.coalesce("start_fast", "_first").isNotNull()
    before = {x: F.coalesce(f"start_{x}", "_first") for x in ("fast", "slow")}
    average = {x: F.when(started, F.col(f"_{x}") + F.pow(F.lit(_beta(x)), F.col("_n")) * before[x]) for x in before}
    signal = F.col("_signal") + F.col("_of_fast") * before["fast"] - F.col("_of_slow") * before["slow"]
    signal = F.when(started, signal + F.pow(F.lit(_beta("signal")), F.col("at")) * F.col("start_signal"))
    out = rows.join(starts, ["name", "range"]).withColumns({"ema_12": average["fast"], "ema_26": average["slow"], "macd_signal": signal})
    out = out.withColumn("macd", F.col("ema_12") - F.col("ema_26")).withColumn("macd_hist", F.col("macd") - F.col("macd_signal"))
    return out.withColumnRenamed("name", "symbol").select(*bars.columns, *INDICATORS)
