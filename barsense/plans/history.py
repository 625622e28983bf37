"""Jobs over the whole bar history: split adjustment, and forecasts held against what followed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsense.functions.calendar import add_weekdays
from barsense.functions.numeric import safe_div
from barsense.operators import indicators as ind
from barsense.operators.joins import asof_latest
from barsense.plans import inputs
from barsense.plans.serving import CASCADE_COLUMNS, answered_requests, bar_state
from barsense.sources.payloads import parse_candles
from barsense.sources.store import new_output_dir, write_table


def adjust_for_splits(bars: DataFrame) -> DataFrame:
    """Prices divided and volumes multiplied by the product of all later split ratios of the symbol.

    A ratio that is null, NaN, zero or negative counts as 1.  The bar that
    records a split already trades at the new price.
    """
    later = Window.partitionBy("symbol").orderBy(F.col("ts").desc()).rowsBetween(Window.unboundedPreceding, -1)
    valid = (F.col("stock_splits") > 0) & ~F.isnan("stock_splits")
    ratio = F.when(valid, F.col("stock_splits")).otherwise(1.0)
    out = bars.withColumn("split_factor", F.coalesce(F.product(ratio).over(later), F.lit(1.0)))
    prices = [(F.col(c) / F.col("split_factor")).alias(c) for c in ("open", "high", "low", "close")]
    return out.select("symbol", "ts", *prices, (F.col("volume") * F.col("split_factor")).alias("volume"), "split_factor")


def split_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean bar history with splits taken out, so that none looks like a crash."""
    return adjust_for_splits(inputs.bars(spark, data_dir))


def replay_signals(bars: DataFrame, horizon: int = 3) -> DataFrame:
    """How often each symbol's moving-average signal was right and what following it returned ``horizon`` rows on."""
    rows = ind.forward_targets(bar_state(bars), horizon=horizon)
    rows = rows.withColumns({"buy": F.col("_move") >= 1e-12, "up": F.col("forward_return") > 0})
    n, gain = F.count(F.lit(1)), F.col("forward_return")
    return rows.groupBy("symbol").agg(
        n.alias("signals"),
        F.count_if("buy").alias("buys"),
        (F.count_if(F.col("buy") == F.col("up")) / n).alias("hit_rate"),
        (F.greatest(F.count_if("up"), F.count_if(~F.col("up"))) / n).alias("majority_baseline"),
        F.avg(F.when(F.col("buy"), gain)).alias("mean_return_buy"),
        F.avg(F.when(~F.col("buy"), gain)).alias("mean_return_sell"),
        F.avg(F.when(F.col("buy"), gain).otherwise(-gain)).alias("signal_return"),
    )


def backtest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The moving-average signal replayed over every symbol's history."""
    return replay_signals(inputs.bars(spark, data_dir))


def score_answers(answers: DataFrame, bars: DataFrame, horizon: int = 3) -> DataFrame:
    """Answered forecast requests with the first close on or after their target date, and how far off they were.

    The first bar on or after a date is the latest one at or before it when
    time runs backwards, so this is one as-of join.
    """
    due = answers.withColumn("prediction_date", add_weekdays(F.to_date("requested_at"), horizon))
    due = due.withColumn("_due", -F.unix_date("prediction_date"))
    closes = bars.where(F.col("close").isNotNull()).withColumn("day", F.to_date("ts"))
    closes = closes.select("symbol", (-F.unix_date("day")).alias("_at"), F.struct("day", "close").alias("_bar"))
    out = asof_latest(due, closes, "symbol", "_due", "_at", "_bar", out="_actual")
    answered = F.col("method") != "no_data"
    out = out.withColumns({"actual_date": F.when(answered, F.col("_actual.day")), "actual_price": F.when(answered, F.col("_actual.close"))})
    actual = F.col("actual_price")
    outcome = F.when(~answered, "no_forecast").when(actual.isNull(), "pending").otherwise("scored")
    error = lambda price: 100 * safe_div(F.abs(F.col(price) - actual), actual)
    hit = (F.col("signal") == "BUY") == (actual > F.col("current_price"))
    return out.select(
        "request_id", "symbol", "method", "source", "signal", "current_price", "predicted_price", "prediction_date",
        "actual_date", "actual_price", outcome.alias("outcome"), error("predicted_price").alias("error_pct"),
        error("current_price").alias("no_change_error_pct"), hit.alias("direction_hit"),
    )


def score_served_forecasts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every answered request against the price that followed; also writes a summary per method and source."""
    root = new_output_dir(spark, "scored_forecasts", out_dir)
    answers = answered_requests(spark, data_dir).select(*CASCADE_COLUMNS, "requested_at")
    scored = write_table(score_answers(answers, inputs.bars(spark, data_dir)), f"{root}/requests")
    summary = scored.groupBy("method", "source").agg(
        F.count_if(F.col("outcome") == "scored").alias("scored"),
        F.avg("error_pct").alias("error_pct"),
        F.avg("no_change_error_pct").alias("no_change_error_pct"),
        F.avg(F.col("direction_hit").cast("double")).alias("hit_rate"),
    )
    write_table(summary, f"{root}/summary")
    return scored


FILLED = ["open", "high", "low", "close", "volume"]


def merge_candles(bars: DataFrame, candles: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Clean ``bars`` completed by broker ``candles``: missing days are added and missing values filled.

    A candle counts if it has a close and its day was over when it was
    requested; of several for one bar, the latest requested does.  Stored
    values always stay.  ``origin`` is ``stored``, ``filled`` or ``added``;
    ``conflict`` marks closes that differ by more than ``tolerance``, with
    the broker's in ``candle_close``.
    """
    usable = candles.where(F.col("close").isNotNull() & (F.to_date("ts") < F.to_date("requested_at")))
    order = ["requested_at", "request_id", "volume", "close", "open", "high", "low"]
    newest = usable.groupBy(F.upper(F.trim("symbol")).alias("symbol"), "ts").agg(F.max(F.struct(*order)).alias("candle"))
    both = bars.withColumn("stored", F.lit(True)).join(newest, ["symbol", "ts"], "full")
    values = {c: F.coalesce(F.col(c), F.col(f"candle.{c}")) for c in FILLED}
    filled = [F.col(c).isNull() & F.col(f"candle.{c}").isNotNull() for c in FILLED]
    origin = F.when(F.col("stored").isNull(), "added").when(F.greatest(*filled), "filled").otherwise("stored")
    differ = F.abs(F.col("close") - F.col("candle.close")) > tolerance
    return both.select(
        "symbol", "ts", *[x.alias(c) for c, x in values.items()], "dividends", "stock_splits",
        origin.alias("origin"), F.coalesce(differ, F.lit(False)).alias("conflict"), F.col("candle.close").alias("candle_close"),
    )


def refresh_bar_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The bar history brought up to date from landed candles; also writes the conflicts with both closes."""
    root = new_output_dir(spark, "bar_history", out_dir)
    merged = merge_candles(inputs.bars(spark, data_dir), parse_candles(inputs.table(spark, data_dir, "candle_payloads")))
    merged = write_table(merged, f"{root}/merged")
    write_table(merged.where("conflict").select("symbol", "ts", "close", "candle_close"), f"{root}/conflicts")
    return merged.drop("candle_close")
