"""Serving jobs: chart payloads, broker payloads, the forecast cascade and user-facing reports."""

from __future__ import annotations

import datetime as dt
import warnings
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsense.functions.calendar import add_weekdays, format_price
from barsense.functions.numeric import safe_div
from barsense.operators import evaluation as ev
from barsense.operators import indicators as ind
from barsense.operators import sentiment as sent
from barsense.operators.forecast import apply_move, confidence_label, moving_average_forecast, newest_rows
from barsense.operators.joins import asof_latest
from barsense.plans import inputs
from barsense.plans.social import lexicon
from barsense.sources import payloads as pay
from barsense.sources.growing import WriteTakenError, add_write, read_writes, writes
from barsense.sources.landed import BAR_COLUMNS
from barsense.sources.store import new_output_dir, write_table

# ------------------------------------------------------------------------------- charts


def chart_series_of(bars: DataFrame, n: int = 100) -> DataFrame:
    """Each symbol's newest ``n`` bars in time order as candles, dates, closes and volumes, with the last close and time.

    The per-symbol lists are bounded by ``n``: the newest-rows filter runs
    (partially, before the shuffle) ahead of the collection.
    """
    recent = newest_rows(bars, n)
    agg = recent.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct("ts", "open", "high", "low", "close", "volume"))).alias("candles")
    )
    last = F.element_at("candles", -1)
    return agg.select(
        "symbol",
        "candles",
        F.transform("candles", lambda c: F.to_date(c["ts"])).alias("dates"),
        F.transform("candles", lambda c: c["close"]).alias("prices"),
        F.transform("candles", lambda c: c["volume"]).alias("volumes"),
        last["close"].alias("last_close"),
        last["ts"].alias("last_ts"),
    )


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's chart payload of its newest 100 bars."""
    return chart_series_of(inputs.bars(spark, data_dir), 100)


def requested_symbols(requests: DataFrame) -> DataFrame:
    """Distinct requested symbols, trimmed and upper-cased; null and empty requests ignored."""
    s = F.upper(F.trim("symbol"))
    return requests.select(s.alias("symbol")).where(F.col("symbol").isNotNull() & (F.col("symbol") != "")).distinct()


def chart_history_window(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2024, 12, 31),
                         days: int = 140) -> DataFrame:
    """Bars of the requested symbols over the trailing ``days`` calendar days up to ``as_of``."""
    b = inputs.bars(spark, data_dir, first_day=as_of - dt.timedelta(days=days), last_day=as_of)
    req = requested_symbols(inputs.table(spark, data_dir, "forecast_requests"))
    return b.join(req, "symbol", "left_semi").select(*BAR_COLUMNS)


def list_symbols(spark: SparkSession, data_dir: str, limit: int = 12) -> DataFrame:
    """The first ``limit`` symbols of the bar history in name order, ranked from 1."""
    syms = inputs.bars(spark, data_dir).select("symbol").distinct().orderBy("symbol").limit(limit)
    return syms.select(F.row_number().over(Window.orderBy("symbol")).cast("int").alias("rank"), "symbol")


def append_forecast_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's chart closes plus its moving-average forecast price as one more, flagged point."""
    b = inputs.bars(spark, data_dir)
    series = chart_series_of(b, 100).select("symbol", F.explode(F.arrays_zip("dates", "prices")).alias("_p"))
    hist = series.select("symbol", F.col("_p.dates").alias("day"), F.col("_p.prices").alias("price"), F.lit(False).alias("is_forecast"))
    fc = moving_average_forecast(b).select(
        "symbol", add_weekdays(F.col("last_day"), 3).alias("day"), F.col("predicted_price").alias("price"),
        F.lit(True).alias("is_forecast"),
    )
    return hist.unionByName(fc)


# ------------------------------------------------------------------------------- broker payloads


def parse_candle_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed daily bars, one per candle of each usable landed candle response."""
    return pay.parse_candles(inputs.table(spark, data_dir, "candle_payloads"))


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's last traded price from its newest usable landed quote."""
    return pay.latest_quotes(inputs.table(spark, data_dir, "quote_payloads"))


# ------------------------------------------------------------------------------- cascade

CASCADE_COLUMNS = ["request_id", "symbol", "current_price", "predicted_price", "price_change", "price_change_pct",
                   "signal", "confidence_score", "method", "source"]


def bar_state(bars: DataFrame, short: int = 5, long: int = 20) -> DataFrame:
    """Per bar with a close: the moving-average forecast that bar would give as the newest one."""
    b = bars.where(F.col("close").isNotNull())
    b = b.withColumns({"_ma_s": ind.rolling_mean("close", short, 1), "_ma_l": ind.rolling_mean("close", long, 1)})
    trend = F.coalesce(safe_div(F.col("_ma_s") - F.col("_ma_l"), F.col("_ma_l")), F.lit(0.0))
    return b.withColumn("_move", F.least(F.greatest(trend, F.lit(-0.05)), F.lit(0.05)))


def _ma_fields(close, move) -> dict:
    out = apply_move(close, move)
    out.update(
        {
            "signal": F.when(move > 0, F.lit("BUY")).otherwise(F.lit("SELL")),
            "confidence_score": F.lit(0.5),
        }
    )
    return out


def cascade(requests: DataFrame, quotes: DataFrame, candles: DataFrame, bars: DataFrame, min_live: int = 50) -> DataFrame:
    """Answers each request from the best data available at its time.

    Quote and at least ``min_live`` live candles: moving-average forecast on
    the candles (source 'live').  Quote only: flat at the quote
    ('quote_only').  No quote: moving-average forecast on stored bars dated
    before the request day ('stored'); nothing at all: 'no_data'.  Every
    point-in-time lookup is an as-of join (one sort per symbol), so no
    request is compared with rows it cannot use.
    """
    req = requests.select("request_id", F.upper(F.col("symbol")).alias("symbol"), "requested_at")
    req = req.withColumn("_day", F.to_date("requested_at").cast("timestamp_ntz"))
    q = pay.usable_quotes(quotes).select("symbol", "requested_at", "quote_id", F.struct("ltp").alias("_q"))
    with_q = asof_latest(req, q, "symbol", "requested_at", "requested_at", "_q", tie="quote_id", out="_quote")
    # latest candle payload at or before the request (usable or not)
    cp = candles.select("symbol", "requested_at", "request_id", F.struct(F.col("request_id").alias("pid")).alias("_c"))
    with_c = asof_latest(with_q, cp, "symbol", "requested_at", "requested_at", "_c", tie="request_id", out="_payload")
    parsed = pay.parse_candles(candles).where(F.col("close").isNotNull())
    live = parsed.groupBy("request_id").agg(F.count(F.lit(1)).alias("_n_live"))
    live_fc = moving_average_forecast(parsed, key="request_id").select(
        F.col("request_id").alias("_pid"), F.struct("current_price", "predicted_price", "price_change", "price_change_pct",
                                                   "signal").alias("_live")
    )
    j = with_c.withColumn("_pid", F.col("_payload.pid"))
    j = j.join(live.withColumnRenamed("request_id", "_pid"), "_pid", "left").join(live_fc, "_pid", "left")
    state = bar_state(bars).select("symbol", "ts", F.struct(F.col("close").alias("c"), "_move").alias("_s"))
    j = asof_latest(j, state, "symbol", "_day", "ts", "_s", strict=True, out="_stored")
    has_q = F.col("_quote").isNotNull()
    enough = has_q & (F.coalesce(F.col("_n_live"), F.lit(0)) >= min_live)
    st = _ma_fields(F.col("_stored.c"), F.col("_stored._move"))
    ltp = F.col("_quote.ltp")

    def pick(name: str, quote_only):
        return (
            F.when(enough, F.col(f"_live.{name}") if name != "confidence_score" else F.lit(0.5))
            .when(has_q, quote_only)
            .when(F.col("_stored").isNotNull(), st[name])
        )

    return j.select(
        "request_id",
        "symbol",
        pick("current_price", ltp).alias("current_price"),
        pick("predicted_price", ltp).alias("predicted_price"),
        pick("price_change", F.lit(0.0)).alias("price_change"),
        pick("price_change_pct", F.lit(0.0)).alias("price_change_pct"),
        pick("signal", F.lit(None).cast("string")).alias("signal"),
        pick("confidence_score", F.lit(None).cast("double")).alias("confidence_score"),
        F.when(enough, "moving_average").when(has_q, "quote_only").when(F.col("_stored").isNotNull(), "moving_average")
        .otherwise("no_data").alias("method"),
        F.when(has_q, "live").when(F.col("_stored").isNotNull(), "stored").alias("source"),
        "requested_at",
        "_pid",
    )


def answered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cascade's answers with the time of each request."""
    return cascade(
        inputs.table(spark, data_dir, "forecast_requests"),
        inputs.table(spark, data_dir, "quote_payloads"),
        inputs.table(spark, data_dir, "candle_payloads"),
        inputs.bars(spark, data_dir),
    )


def forecast_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each forecast request answered from live quote and candles, quote only, or stored bars."""
    return answered_requests(spark, data_dir).select(*CASCADE_COLUMNS)


def report(answers: DataFrame, horizon: int = 3) -> DataFrame:
    """The user-facing report of answered requests: target date, formatted prices, confidence label, model details."""
    label = F.when(F.col("method") == "no_data", F.lit(None).cast("string")).when(
        F.col("method") == "quote_only", F.lit("low")
    ).otherwise(confidence_label(F.col("confidence_score")))
    return answers.select(
        "request_id",
        "symbol",
        format_price("current_price").alias("current_price_formatted"),
        format_price("predicted_price").alias("predicted_price_formatted"),
        "price_change",
        "price_change_pct",
        add_weekdays(F.to_date("requested_at"), horizon).alias("prediction_date"),
        label.alias("confidence"),
        "confidence_score",
        F.struct(
            F.col("method").alias("name"), F.col("method").alias("method"), F.col("signal").alias("signal"),
            F.lit(f"{horizon} Days").alias("horizon"),
        ).alias("model_info"),
        F.col("source").alias("data_source"),
    )


def forecast_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The report users see for each answered forecast request; written."""
    return write_table(report(answered_requests(spark, data_dir)), new_output_dir(spark, "forecast_report", out_dir))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy rule per symbol: direction from two stand-in return forecasts, size from 7-row volatility."""
    b = inputs.bars(spark, data_dir)
    preds = ev.baseline_predictions(b).where(F.col("model").isin("mean_5", "drift"))
    both = preds.groupBy("symbol", "ts").agg(
        F.count(F.lit(1)).alias("_n"),
        F.first("close").alias("close"),
        F.avg(safe_div("predicted", "close") - F.lit(1.0)).alias("_e"),
    ).where(F.col("_n") == 2)
    newest = newest_rows(both, 1)
    vol = ind.rolling_volatility(b).select("symbol", "ts", "volatility_7")
    j = newest.join(vol, ["symbol", "ts"], "left")
    v = F.when(F.col("volatility_7").isNull() | (F.col("volatility_7") <= 0), F.lit(0.015)).otherwise(F.col("volatility_7"))
    sign = F.when(F.col("_e") > 0, F.lit(1.0)).otherwise(F.lit(-1.0))
    move = F.least(F.greatest(sign * v * F.lit(3 ** 0.5), F.lit(-0.12)), F.lit(0.12))
    out = j.withColumn("_move", move).withColumns(apply_move(F.col("close"), F.col("_move")))
    return out.select(
        "symbol", "current_price", "predicted_price", "price_change", "price_change_pct",
        F.when(F.col("_e") > 0, "BUY").otherwise("SELL").alias("signal"),
        F.lit(0.55).alias("confidence_score"), F.lit("volatility").alias("method"),
    )


# ------------------------------------------------------------------------------- snapshots


def refresh_snapshots(spark: SparkSession, store: str, headlines: DataFrame, lex: DataFrame, symbols: DataFrame,
                      first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Appends snapshots for the (symbol, day) keys the store lacks; stored entries are never rewritten.

    The store is a growing table.  Missing keys are found with an anti join
    on the stored keys, computed from the headlines and added in one write,
    so a run that stops adds nothing, and one that follows finds no missing
    key.  If another run has added to the store meanwhile, the missing keys
    are looked up again, so no key is ever stored twice.
    """
    while True:
        known = writes(spark, store)
        stored = read_writes(spark, store).select("symbol", "day") if known else None
        new = sent.headline_sentiment_as_of(headlines, lex, symbols, first_day, last_day, stored=stored)
        new = new.select("symbol", "day", *sent.SNAPSHOT_COLUMNS, F.lit("computed").alias("source"),
                         F.current_timestamp().alias("written_at"))
        with suppress(WriteTakenError):
            add_write(new, store, known[-1] + 1 if known else 0)
            return read_writes(spark, store).drop("write")


def seed_snapshots(spark: SparkSession, data_dir: str, store: str) -> None:
    """Starts a store with the valid cached snapshots."""
    cache = sent.valid_snapshots(inputs.table(spark, data_dir, "sentiment_cache"))
    add_write(cache.select("symbol", "day", *sent.SNAPSHOT_COLUMNS, F.lit("stored").alias("source"), "written_at"), store, 0)


def refresh_sentiment_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                first_day: dt.date = dt.date(2024, 11, 2), last_day: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Seeds a new store with the valid cached snapshots, then fills every missing bar-symbol day."""
    store = new_output_dir(spark, "sentiment_store", out_dir)
    seed_snapshots(spark, data_dir, store)
    symbols = inputs.bars(spark, data_dir).select("symbol").distinct()
    h = inputs.table(spark, data_dir, "headlines")
    out = refresh_snapshots(spark, store, h, lexicon(spark, data_dir), symbols, first_day, last_day)
    keys = symbols.withColumn("day", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))))
    return out.join(keys, ["symbol", "day"], "left_semi").select(
        "symbol", "day", *sent.SNAPSHOT_COLUMNS, "source", "written_at"
    )



# ------------------------------------------------------------------------------- serving with the bundle

SENTIMENT_FEATURES = {
    "positive_mean": "positive_mean", "neutral_mean": "neutral_mean", "negative_mean": "negative_mean",
    "news_count": "news_count", "news_count_7d_avg": "news_count_7d_avg", "news_count_30d_avg": "news_count_30d_avg",
    "positive_mean_lag_1": "positive_mean", "positive_mean_lag_2": "positive_mean", "positive_mean_lag_3": "positive_mean",
    "news_count_lag_1": "news_count", "news_count_lag_2": "news_count", "news_count_lag_3": "news_count",
    "negative_mean_lag_1": "negative_mean", "negative_mean_lag_2": "negative_mean", "negative_mean_lag_3": "negative_mean",
}


def model_answers(spark: SparkSession, data_dir: str, answers: DataFrame, bundle_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecasts of a saved bundle's models for the requests that the cascade answered from bars; written.

    The newest feature row of those bars, with the request day's refreshed
    sentiment snapshot, is scored by the direction and magnitude models.
    """
    from barsense.operators import models as mdl
    from barsense.operators.features import PRODUCTION_FEATURES, encode_symbols, production_features
    from barsense.plans.modeling import model_rule

    candles = inputs.table(spark, data_dir, "candle_payloads")
    bars = inputs.bars(spark, data_dir)
    direction, magnitude, vocab, _ = mdl.load_bundle(spark, bundle_dir)
    out = answers.withColumn("day", F.to_date("requested_at"))
    # sentiment snapshots of the requested symbols for the request days, refreshed into a new store
    days = out.where(F.col("symbol").isNotNull()).agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    store = new_output_dir(spark, "serving_sentiment", out_dir)
    seed_snapshots(spark, data_dir, store)
    req_syms = out.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    snaps = refresh_snapshots(spark, store, inputs.table(spark, data_dir, "headlines"), lexicon(spark, data_dir),
                              req_syms, days["lo"], days["hi"])
    snaps = snaps.select("symbol", "day", *[F.coalesce(F.col(c), F.lit(v)).cast("double").alias(f"_s_{c}")
                                            for c, v in sent.SNAPSHOT_DEFAULTS.items()])
    # price features over stored history and over each live payload's candles
    zero_social = {c: F.lit(0.0) for c in ("news_count", "positive_mean", "neutral_mean", "negative_mean",
                                            "news_count_7d_avg", "news_count_30d_avg")}
    stored_feats = production_features(bars.join(req_syms, "symbol", "left_semi").withColumns(zero_social), vocab)
    live = pay.parse_candles(candles).where(F.col("close").isNotNull())
    live = live.withColumn("_real", F.col("symbol")).withColumn("symbol", F.concat_ws("#", "symbol", F.col("request_id").cast("string")))
    live_feats = production_features(live.withColumns(zero_social), vocab, extra=("_real", "request_id"))
    live_new = newest_rows(live_feats, 1).drop("rn")
    feat_struct = F.struct(*PRODUCTION_FEATURES)
    st = asof_latest(out.withColumn("_dayts", F.col("day").cast("timestamp_ntz")),
                     stored_feats.select("symbol", "ts", feat_struct.alias("_f")),
                     "symbol", "_dayts", "ts", "_f", strict=True, out="_fs")
    st = st.join(live_new.select(F.col("request_id").alias("_pid"), feat_struct.alias("_fl")), "_pid", "left")
    use_live = F.col("source") == "live"
    chosen = F.when(use_live, F.col("_fl")).otherwise(F.col("_fs"))
    scored_in = st.withColumn("_f", chosen).where(F.col("_f").isNotNull() & F.col("method").isin("moving_average"))
    scored_in = scored_in.join(snaps, ["symbol", "day"], "left")
    cols = {}
    for f in PRODUCTION_FEATURES:
        src = SENTIMENT_FEATURES.get(f)
        if src is not None:
            cols[f] = F.coalesce(F.col(f"_s_{src}"), F.lit(sent.SNAPSHOT_DEFAULTS[src])).cast("double")
        elif f == "sentiment_momentum_7":
            cols[f] = F.lit(0.0)
        else:
            cols[f] = F.col(f"_f.{f}")
    scored_in = scored_in.withColumns(cols)
    scored_in = encode_symbols(scored_in.drop("symbol_code"), vocab, F.col("symbol"))
    scored = mdl.regression(magnitude, mdl.up_probability(direction, scored_in.withColumn("close", F.col("current_price"))),
                            "predicted_return")
    ruled = model_rule(scored.select("request_id", "symbol", "close", "p_up", "predicted_return"), keep=["request_id"])
    fields = ["predicted_price", "price_change", "price_change_pct", "signal", "confidence_score"]
    return write_table(ruled.select("request_id", F.struct(*fields).alias("_m")), new_output_dir(spark, "model_answers", out_dir))


def serve(spark: SparkSession, data_dir: str, bundle_dir: str | None, out_dir: str | None = None) -> DataFrame:
    """Answers every forecast request end to end: by the bundle's models where possible, else by the cascade's rules.

    A bundle that can't be loaded, or whose models can't score the requests,
    leaves the rules' answers and a warning.
    """
    out = answered_requests(spark, data_dir)
    modelled = None
    if bundle_dir:
        try:
            modelled = model_answers(spark, data_dir, out, bundle_dir, out_dir)
        except (PySparkException, Py4JJavaError) as failure:
            warnings.warn(f"no forecasts from the models in {bundle_dir}: {failure}", stacklevel=2)
    if modelled is None:
        fields = "predicted_price double, price_change double, price_change_pct double, signal string, confidence_score double"
        modelled = spark.createDataFrame([], f"request_id long, _m struct<{fields}>")
    out = out.join(modelled, "request_id", "left")
    has_model = F.col("_m").isNotNull()
    final = out.select(
        "request_id",
        "symbol",
        "current_price",
        F.when(has_model, F.col("_m.predicted_price")).otherwise(F.col("predicted_price")).alias("predicted_price"),
        F.when(has_model, F.col("_m.price_change")).otherwise(F.col("price_change")).alias("price_change"),
        F.when(has_model, F.col("_m.price_change_pct")).otherwise(F.col("price_change_pct")).alias("price_change_pct"),
        F.when(has_model, F.col("_m.signal")).otherwise(F.col("signal")).alias("signal"),
        F.when(has_model, F.col("_m.confidence_score")).otherwise(F.col("confidence_score")).alias("confidence_score"),
        F.when(has_model, F.lit("model")).otherwise(F.col("method")).alias("method"),
        "source",
        "requested_at",
    )
    rep = report(final).select(
        "request_id", "symbol", "price_change_pct", "confidence", "prediction_date", F.col("data_source"),
        F.col("model_info.signal").alias("signal"), F.col("model_info.method").alias("method"),
    )
    prices = final.select("request_id", "current_price", "predicted_price")
    served = rep.join(prices, "request_id").select(
        "request_id", "symbol", "current_price", "predicted_price", "price_change_pct", "signal", "confidence", "method",
        "data_source", "prediction_date",
    )
    return write_table(served, new_output_dir(spark, "served_forecasts", out_dir))


def serve_forecasts(spark: SparkSession, data_dir: str, bundle_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """All forecast requests answered, with the models saved in ``bundle_dir`` if it is given."""
    return serve(spark, data_dir, bundle_dir, out_dir)
