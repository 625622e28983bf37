"""Jobs building feature tables, labels, splits, folds, scaling and correlation-based selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsense.operators import features as feat
from barsense.operators import indicators as ind
from barsense.operators import splits as spl
from barsense.operators.panel import forward_fill
from barsense.operators.scaling import apply_robust_scale, robust_stats
from barsense.operators.selection import correlation_ranking, mutual_information
from barsense.plans import inputs
from barsense.plans.social import panel, panel_symbols
from barsense.sources.store import new_output_dir, write_table

KEY = ["symbol", "ts"]
FEATURES = feat.PRODUCTION_FEATURES


def price_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar shape ratios, traded value and sentiment-to-price ratio of every panel row."""
    cols = ["high_low_ratio", "open_close_ratio", "spread", "dollar_volume", "sentiment_price_ratio"]
    return ind.price_ratios(panel(spark, data_dir)).select(*KEY, *cols)


def lagged_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values one, two and three rows earlier of close, volume, sentiment means and news count."""
    cols = ["close", "volume", "positive_mean", "negative_mean", "news_count"]
    out = ind.lagged_values(panel(spark, data_dir), cols)
    return out.select(*KEY, *[f"{c}_lag_{k}" for k in (1, 2, 3) for c in cols])


def production_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 52 production features in their fixed order for every panel row (forward-filled warm-up)."""
    vocab = feat.symbol_vocabulary(panel_symbols(spark, data_dir))
    return feat.production_features(panel(spark, data_dir), vocab, fill="forward")


def production_features_reference_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 52 production features with the look-ahead warm-up fill (next later value, then 0), for comparison."""
    vocab = feat.symbol_vocabulary(panel_symbols(spark, data_dir))
    return feat.production_features(panel(spark, data_dir), vocab, fill="backward")


def training_set(spark: SparkSession, data_dir: str, out_dir: str | None = None, cleaned: DataFrame | None = None) -> DataFrame:
    """Labelled rows with the 52 production features, direction and forward return; written once for all who use them.

    ``cleaned`` is the clean panel, for callers that have it already.
    """
    vocab = feat.symbol_vocabulary(panel_symbols(spark, data_dir))
    rows = feat.training_rows(panel(spark, data_dir) if cleaned is None else cleaned, vocab, horizon=3, min_rows=50)
    return write_table(rows, new_output_dir(spark, "training_set", out_dir))


def label_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and labels of the training rows, written to the shared folder.

    Which rows are kept follows from closes and from which symbols have
    posts, so no post is scored and no feature is built.
    """
    closes = inputs.bars(spark, data_dir).select(*KEY, "close").join(panel_symbols(spark, data_dir), "symbol", "left_semi")
    return write_table(feat.labelled_rows(closes, horizon=3, min_rows=50), new_output_dir(spark, "labels"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up and down shares of the training labels and the majority-class baseline."""
    t = label_table(spark, data_dir)
    out = t.agg(F.count(F.lit(1)).alias("rows"), F.avg("direction").alias("up_share"))
    out = out.withColumn("down_share", F.lit(1.0) - F.col("up_share"))
    return out.withColumn("majority_baseline", F.greatest("up_share", "down_share"))


def split_table(spark: SparkSession, data_dir: str, cleaned: DataFrame | None = None) -> DataFrame:
    """Training rows with ``row_idx`` and ``split`` (lazy)."""
    return spl.chronological_split(training_set(spark, data_dir, cleaned=cleaned))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-ordered row numbers of the training rows and the 80/20 train/test mark."""
    return spl.chronological_split(label_table(spark, data_dir)).select(*KEY, "row_idx", "split")


def _train_count(spark, data_dir) -> DataFrame:
    return chronological_split(spark, data_dir).where(F.col("split") == "train").agg(F.count(F.lit(1)).alias("n"))


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five expanding walk-forward folds over the train split."""
    return spl.walk_forward_folds(_train_count(spark, data_dir), k=5)


def embargoed_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embargoed time-series folds over the train split."""
    return spl.embargoed_folds(_train_count(spark, data_dir), k=5, embargo=5)


def purged_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purged walk-forward folds over the train split."""
    return spl.purged_folds(_train_count(spark, data_dir), k=5, purge=5, embargo=5)


def encode_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model symbol codes of requested symbols; unknown, empty or null requests share code 0."""
    vocab = feat.symbol_vocabulary(panel_symbols(spark, data_dir))
    req = inputs.table(spark, data_dir, "forecast_requests")
    out = feat.encode_symbols(req, vocab, F.upper(F.col("symbol")))
    return out.select("request_id", "symbol", "symbol_code")


def one_hot_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 indicators of the regime labels, leaving out each column's alphabetically first level."""
    cols = ["volatility_regime", "trend_regime", "regime"]
    reg = ind.market_regimes(inputs.bars(spark, data_dir)).select(*KEY, *cols)
    levels = feat.present_levels(reg, cols)
    out = feat.one_hot(reg, cols, levels)
    return out.drop(*cols)


def _robust(spark, data_dir, approximate: bool):
    split = split_table(spark, data_dir)
    stats = robust_stats(split.where(F.col("split") == "train"), FEATURES, approximate=approximate)
    return split, stats


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features scaled by train-split median and IQR (binary features unscaled, nulls to 0)."""
    split, stats = _robust(spark, data_dir, approximate=False)
    scaled = apply_robust_scale(split, FEATURES, stats.collect())
    return scaled.select(*KEY, "split", *FEATURES)


def approx_robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate train-split medians and quartiles per feature (sketches, rank error below 0.001 n)."""
    _, stats = _robust(spark, data_dir, approximate=True)
    return stats.select("feature", "median", "q25", "q75", "iqr")


CORRELATION_CANDIDATES = [c for c in FEATURES if c not in ("open", "high", "low", "close", "volume")]


def select_by_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 features by absolute correlation with the forward return, above 0.05."""
    return correlation_ranking(training_set(spark, data_dir), CORRELATION_CANDIDATES, "forward_return")


def mutual_information_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned mutual information of each production feature with the forward return."""
    t = training_set(spark, data_dir)
    return mutual_information(t, FEATURES, "forward_return", bins=10).select("feature", "mi", "rank")


def research_table(bars: DataFrame, daily: DataFrame | None = None) -> DataFrame:
    """The wide research feature table over bars (and the daily social panel when given).

    Research indicator variants (full frames, weight-normalised EMAs),
    ratios, calendar and cyclical features, regimes and the next-close
    target; rows missing close, volume or target are dropped and the rest
    forward-filled per symbol, then zero-filled.
    """
    from barsense.functions.numeric import clean_double
    from barsense.plans.social import clean_panel

    base = clean_panel(bars, daily) if daily is not None else bars
    x = ind.lagged_values(base, ["close", "volume"], offsets=(1, 2, 3, 5))
    if daily is not None:
        x = ind.lagged_values(x, ["news_count", "likes", "retweets", "replies", "quotes",
                                  "positive_mean", "neutral_mean", "negative_mean"], offsets=(1, 2))
        x = ind.price_ratios(x)
    x = ind.period_returns(x, periods=(1, 3, 5, 10))
    x = ind.moving_averages(x)
    x = ind.ema_macd(x, research=True)
    x = ind.rsi(x)
    x = ind.bollinger(x)
    x = ind.rolling_volatility(x)
    x = ind.volume_features(x)
    x = ind.rolling_trend_fit(x)
    x = ind.rolling_autocorr(x)
    x = ind.stochastic(x)
    x = ind.williams_r(x)
    x = ind.support_resistance(x)
    x = ind.change_point_score(x)
    x = ind.market_regimes(x)
    x = x.select("*", *feat.calendar_columns(F.col("ts")))
    x = ind.next_close_target(x)
    x = x.withColumns({"close": clean_double("close"), "target": clean_double("target")})
    x = x.where(F.col("close").isNotNull() & F.col("volume").isNotNull() & F.col("target").isNotNull())
    numeric = [f.name for f in x.schema.fields if f.name not in ("symbol", "ts") and f.dataType.typeName() in ("double", "long", "integer")]
    return forward_fill(x, numeric, default=0)


def research_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide research feature table with the next-close target."""
    from barsense.plans.social import stored_daily_social

    return research_table(inputs.bars(spark, data_dir), stored_daily_social(spark, data_dir))

