"""Model jobs: direction and return models, forests, validation, tuning, stacking, selection and the model bundle.

Parameters default to the production settings; every job takes them as
arguments so smaller settings can be used for quick runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsense.operators import evaluation as ev
from barsense.operators import models as mdl
from barsense.operators.features import PRODUCTION_FEATURES, production_features, symbol_vocabulary
from barsense.operators.forecast import apply_move, newest_rows
from barsense.operators.indicators import rolling_volatility
from barsense.operators.panel import lead
from barsense.operators.selection import elimination_schedule
from barsense.operators.splits import walk_forward_folds as fold_table
from barsense.plans import inputs
from barsense.plans.features import select_by_correlation, split_table
from barsense.plans.social import panel, panel_symbols
from barsense.plans.stored_panel import distinct_panel, panel_training_rows
from barsense.sources.store import new_output_dir, write_table

FEATURES = PRODUCTION_FEATURES
KEY = ["symbol", "ts"]


def _split(spark, data_dir, cleaned: DataFrame | None = None) -> DataFrame:
    """Training rows with row index and split, persisted before any fit."""
    return split_table(spark, data_dir, cleaned).persist()


def _fold_dicts(split: DataFrame, k: int = 5) -> list[dict]:
    n = split.where(F.col("split") == "train").agg(F.count(F.lit(1)).alias("n"))
    rows = fold_table(n, k).collect()
    out = {}
    for r in rows:
        d = out.setdefault(r["fold"], {"fold": r["fold"]})
        pre = "train" if r["role"] == "train" else "val"
        d[f"{pre}_lo"], d[f"{pre}_hi"] = r["lo"], r["hi"]
    return [out[k] for k in sorted(out)]


def fit_direction_classifier(spark: SparkSession, data_dir: str, params: mdl.BoostParams = mdl.DIRECTION_PRESET) -> DataFrame:
    """Boosted-tree probability that the close is higher three rows ahead, fitted on train, scored on test."""
    s = _split(spark, data_dir)
    model = mdl.fit(mdl.direction_pipeline(FEATURES, params), s.where(F.col("split") == "train"), "direction")
    scored = mdl.up_probability(model, s.where(F.col("split") == "test"))
    return scored.select(*KEY, "direction", "p_up", "predicted")


def fit_return_regressor(spark: SparkSession, data_dir: str, params: mdl.BoostParams = mdl.DIRECTION_PRESET) -> DataFrame:
    """Boosted-tree regressor of the three-row forward return, fitted on train, scored on test."""
    s = _split(spark, data_dir)
    model = mdl.fit(mdl.regressor_pipeline(FEATURES, params), s.where(F.col("split") == "train"), "forward_return")
    scored = mdl.regression(model, s.where(F.col("split") == "test"), "predicted_return")
    agree = ((F.col("predicted_return") > 0) == (F.col("forward_return") > 0)).cast("int")
    return scored.select(*KEY, "forward_return", "predicted_return", agree.alias("direction_agree"))


def _with_next_close(split: DataFrame) -> DataFrame:
    return split.withColumn("next_close", lead("close", 1)).where(F.col("next_close").isNotNull())


def fit_forest_regressor(spark: SparkSession, data_dir: str, params: mdl.ForestParams = mdl.FOREST_PRESET) -> DataFrame:
    """Random forest of the next row's close, fitted on train, scored on test."""
    s = _with_next_close(_split(spark, data_dir))
    model = mdl.fit(mdl.regressor_pipeline(FEATURES, params), s.where(F.col("split") == "train"), "next_close")
    scored = mdl.regression(model, s.where(F.col("split") == "test"), "predicted_close")
    return scored.select(*KEY, "next_close", "predicted_close")


def walk_forward_cross_validation(spark: SparkSession, data_dir: str,
                                  params: mdl.BoostParams = mdl.DIRECTION_PRESET) -> DataFrame:
    """Direction classifier over the five walk-forward folds, with a summary row."""
    s = _split(spark, data_dir)
    return mdl.cross_validate_direction(spark, s, _fold_dicts(s), FEATURES, params)


def tune_hyperparameters(spark: SparkSession, data_dir: str, trials: int = 20, space: mdl.SearchSpace = mdl.SearchSpace(),
                         out_dir: str | None = None) -> DataFrame:
    """Seeded random search of boosted-tree settings by mean walk-forward MSE; the best refitted and saved."""
    s = _split(spark, data_dir)
    path = new_output_dir(spark, "tuned_model", out_dir)
    return mdl.tune_regressor(spark, s, _fold_dicts(s), FEATURES, "forward_return", space, trials, model_path=path)


def stack_models(spark: SparkSession, data_dir: str, boosted: mdl.BoostParams = mdl.NEXT_CLOSE_PRESET,
                 forest: mdl.ForestParams = mdl.FOREST_PRESET) -> DataFrame:
    """Elastic-net stack of a boosted regressor and a forest on out-of-fold predictions of the next close."""
    s = _with_next_close(_split(spark, data_dir))
    out = mdl.stack_regressors(s.where(F.col("split") == "train"), s.where(F.col("split") == "test"), FEATURES,
                               "next_close", {"boosted": boosted, "forest": forest})
    return out.select(*KEY, "next_close", "pred_boosted", "pred_forest", "stacked")


def importance_table(spark: SparkSession, pairs: list[tuple[str, float]], coverage: float = 0.8) -> DataFrame:
    """Rank, share, cumulative share, top-10 flag and the feature count within ``coverage``."""
    df = spark.createDataFrame(pairs, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), "feature")
    tot = F.sum("importance").over(Window.partitionBy(F.lit(1)))
    out = df.withColumns({"rank": F.row_number().over(w).cast("int"), "share": F.col("importance") / tot})
    out = out.withColumn("cumulative_share", F.sum("share").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    out = out.withColumn("top10", F.col("rank") <= 10)
    out = out.withColumn(
        "features_for_80",
        F.count(F.when(F.col("cumulative_share") <= coverage, True)).over(Window.partitionBy(F.lit(1))).cast("int"),
    )
    return out.select("rank", "feature", "importance", "share", "cumulative_share", "top10", "features_for_80")


def importance_report(spark: SparkSession, data_dir: str, params: mdl.BoostParams = mdl.DIRECTION_PRESET) -> DataFrame:
    """Ranked feature importances of the direction model with shares and 80% coverage count."""
    s = _split(spark, data_dir)
    model = mdl.fit(mdl.direction_pipeline(FEATURES, params), s.where(F.col("split") == "train"), "direction")
    return importance_table(spark, mdl.importances(model, FEATURES))


# --------------------------------------------------------------------------- selection


def recursive_feature_elimination(spark: SparkSession, data_dir: str, keep: int = 30, trees: int = 100,
                                  depth: int = 8) -> DataFrame:
    """Drops the least important tenth of the initial features per round of a refitted forest until ``keep`` remain."""
    return _eliminated(spark, _split(spark, data_dir).where(F.col("split") == "train"), keep, trees, depth)


def _eliminated(spark, train: DataFrame, keep: int = 30, trees: int = 100, depth: int = 8) -> DataFrame:
    remaining = list(FEATURES)
    dropped: dict[str, int] = {}
    schedule = elimination_schedule(len(FEATURES), keep)
    for rnd, target in enumerate(schedule[1:], start=1):
        rf = RandomForestRegressor(featuresCol="features", labelCol="_label", numTrees=trees, maxDepth=depth, seed=42)
        data = mdl.with_label(VectorAssembler(inputCols=remaining, outputCol="features").transform(train), "forward_return")
        imp = rf.fit(data).featureImportances.toArray()
        order = sorted(zip(remaining, imp), key=lambda x: (x[1], x[0]))
        for name, _ in order[: len(remaining) - target]:
            dropped[name] = rnd
        remaining = [f for f in remaining if f not in dropped]
    rows = [(f, f not in dropped, dropped.get(f)) for f in FEATURES]
    return spark.createDataFrame(rows, "feature string, kept boolean, elimination_round int")


def lasso_selection(spark: SparkSession, data_dir: str, folds: int = 5, threshold: float = 0.001) -> DataFrame:
    """L1 regression with its penalty chosen by time-ordered k-fold validation; keeps ``|coef| > threshold``."""
    return _penalised(spark, _split(spark, data_dir).where(F.col("split") == "train"), folds, threshold)


def _penalised(spark, train: DataFrame, folds: int = 5, threshold: float = 0.001) -> DataFrame:
    n = train.count()
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train)
    data = mdl.with_label(data, "forward_return").withColumn("_fold", F.floor(F.col("row_idx") * folds / F.lit(n)).cast("int"))
    lr = LinearRegression(featuresCol="features", labelCol="_label", elasticNetParam=1.0, standardization=False)
    grid = ParamGridBuilder().addGrid(lr.regParam, [10.0 ** e for e in (-6, -5, -4, -3, -2, -1)]).build()
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=RegressionEvaluator(labelCol="_label"),
                        numFolds=folds, foldCol="_fold", parallelism=4)
    coefs = cv.fit(data).bestModel.coefficients.toArray()
    rows = [(f, float(c), abs(float(c)) > threshold) for f, c in zip(FEATURES, coefs)]
    return spark.createDataFrame(rows, "feature string, coef double, kept boolean")


def combine_selections(spark: SparkSession, data_dir: str, cap: int = 50) -> DataFrame:
    """Distinct union of the elimination and L1 selections, best rank first, capped; correlation ranking if empty.

    Both select from the same training rows, side by side.
    """
    train = _split(spark, data_dir).where(F.col("split") == "train")
    rfe, las = mdl.run_concurrently(lambda select: select(spark, train).where("kept"), [_eliminated, _penalised], 2)
    rfe = rfe.select("feature", F.lit(1).alias("r"))
    las = las.select("feature", F.row_number().over(Window.orderBy(F.abs("coef").desc(), "feature")).alias("r"))
    best = rfe.unionByName(las).groupBy("feature").agg(F.min("r").alias("r"))
    top = best.orderBy("r", "feature").limit(cap)
    out = top.select(F.row_number().over(Window.orderBy("r", "feature")).cast("int").alias("position"), "feature")
    if out.isEmpty():
        return select_by_correlation(spark, data_dir).select(F.col("rank").alias("position"), "feature")
    return out


# --------------------------------------------------------------------------- production training and bundle


def _fit_pair(train: DataFrame, params: mdl.BoostParams, *others):
    """The direction and the return model, fitted side by side with whatever the ``others`` do; their results follow."""
    fits = [
        lambda: mdl.fit(mdl.direction_pipeline(FEATURES, params), train, "direction"),
        lambda: mdl.fit(mdl.regressor_pipeline(FEATURES, params), train, "forward_return"),
        *others,
    ]
    return mdl.run_concurrently(lambda fit: fit(), fits, len(fits))


def _train_models(spark, data_dir, params: mdl.BoostParams, cv: bool = True):
    s = _split(spark, data_dir)
    train, test = s.where(F.col("split") == "train"), s.where(F.col("split") == "test")
    validate = [lambda: mdl.cross_validate_direction(spark, s, _fold_dicts(s), FEATURES, params)] if cv else []
    direction, magnitude, *validated = _fit_pair(train, params, *validate)
    scored = mdl.up_probability(direction, test).select("direction", "p_up").persist()
    m = mdl.fold_metrics(scored)
    rep = {r["metric"]: r["value"] for r in ev.classification_metrics(scored.withColumnRenamed("direction", "label")).collect()}
    counts = s.agg(
        F.count(F.when(F.col("split") == "train", True)).alias("train_rows"),
        F.count(F.when(F.col("split") == "test", True)).alias("test_rows"),
        F.avg("direction").alias("up_share"),
        F.avg(F.when(F.col("split") == "test", F.col("direction"))).alias("test_up"),
    ).first()
    cv_acc = [None, None]
    if validated:
        folds = validated[0].where("fold IS NULL").first()
        cv_acc = [folds["accuracy"], folds["std_accuracy"]]

    def r4(v):
        return None if v is None else round(float(v), 4)

    meta = {
        "horizon": 3, "n_features": len(FEATURES), "train_rows": counts["train_rows"], "test_rows": counts["test_rows"],
        "up_share": r4(counts["up_share"]), "down_share": r4(1 - counts["up_share"]),
        "majority_baseline": r4(max(counts["test_up"], 1 - counts["test_up"])),
        "accuracy": r4(rep["accuracy"]), "balanced_accuracy": r4(rep["balanced_accuracy"]), "auc": r4(m["auc"]),
        "f1_up": r4(rep["f1_up"]), "lift": r4(rep["lift"]), "cv_accuracy_mean": r4(cv_acc[0]), "cv_accuracy_std": r4(cv_acc[1]),
    }
    return s, direction, magnitude, meta


METADATA_SCHEMA = (
    "horizon int, n_features int, train_rows bigint, test_rows bigint, up_share double, down_share double, "
    "majority_baseline double, accuracy double, balanced_accuracy double, auc double, f1_up double, lift double, "
    "cv_accuracy_mean double, cv_accuracy_std double"
)


def train_direction_models(spark: SparkSession, data_dir: str, params: mdl.BoostParams = mdl.DIRECTION_PRESET,
                           out_dir: str | None = None) -> DataFrame:
    """Trains, validates, evaluates and saves the direction and magnitude models; returns the metadata row."""
    s, direction, magnitude, meta = _train_models(spark, data_dir, params)
    path = new_output_dir(spark, "model_bundle", out_dir)
    vocab = symbol_vocabulary(panel_symbols(spark, data_dir))
    symbols = [r["symbol"] for r in vocab.orderBy("symbol_code").collect()]
    mdl.save_bundle(path, direction, magnitude, vocab,
                    mdl.BundleMetadata(3, FEATURES, meta["train_rows"], meta["test_rows"], symbols, meta))
    cols = [c.split()[0] for c in METADATA_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(meta[c] for c in cols)], METADATA_SCHEMA)


def model_bundle_roundtrip(spark: SparkSession, data_dir: str, params: mdl.BoostParams = mdl.DIRECTION_PRESET,
                           out_dir: str | None = None) -> DataFrame:
    """Saves the trained bundle, loads it in a new session and scores the test rows with both copies."""
    s, direction, magnitude, meta = _train_models(spark, data_dir, params, cv=False)
    path = new_output_dir(spark, "model_bundle", out_dir)
    vocab = symbol_vocabulary(panel_symbols(spark, data_dir))
    symbols = [r["symbol"] for r in vocab.orderBy("symbol_code").collect()]
    saved = mdl.BundleMetadata(3, FEATURES, meta["train_rows"], meta["test_rows"], symbols, meta)
    mdl.save_bundle(path, direction, magnitude, vocab, saved)
    test = s.where(F.col("split") == "test")
    before = mdl.regression(magnitude, mdl.up_probability(direction, test), "return_before").select(
        *KEY, F.col("p_up").alias("p_up_before"), "return_before")
    fresh = spark.newSession()
    d2, m2, _, loaded = mdl.load_bundle(fresh, path)
    if loaded != saved:
        raise AssertionError("loaded bundle metadata differs from the saved metadata")
    after = mdl.regression(m2, mdl.up_probability(d2, test), "return_after").select(
        *KEY, F.col("p_up").alias("p_up_after"), "return_after")
    return before.join(after, KEY).select(*KEY, "p_up_before", "p_up_after", "return_before", "return_after")


def model_rule(scored: DataFrame, cap: float = 0.15, keep: list[str] | None = None) -> DataFrame:
    """BUY when ``p >= 0.5``; move ``±min(|m|, cap)`` signed by the classifier; confidence ``round(p, 4)``."""
    p, m = F.col("p_up"), F.col("predicted_return")
    move = F.when(p >= 0.5, F.least(F.abs(m), F.lit(cap))).otherwise(-F.least(F.abs(m), F.lit(cap)))
    out = scored.withColumn("_move", move).withColumns(apply_move(F.col("close"), F.col("_move")))
    return out.select(
        *(keep or []), "symbol", "current_price", "predicted_price", "price_change", "price_change_pct",
        F.when(p >= 0.5, "BUY").otherwise("SELL").alias("signal"), F.round(p, 4).alias("confidence_score"),
        F.lit("model").alias("method"),
    )


def model_forecast(spark: SparkSession, data_dir: str, params: mdl.BoostParams = mdl.DIRECTION_PRESET) -> DataFrame:
    """Three-day forecast per symbol from its newest production-feature row, by the direction and return models.

    One clean panel serves the training rows and the newest rows, whose features are built while the models are fitted.
    """
    cleaned = panel(spark, data_dir)
    s = _split(spark, data_dir, cleaned)
    vocab = symbol_vocabulary(panel_symbols(spark, data_dir))
    newest = newest_rows(production_features(cleaned, vocab), 1).drop("rn")
    direction, magnitude, newest = _fit_pair(
        s.where(F.col("split") == "train"), params, lambda: write_table(newest, new_output_dir(spark, "newest_features")))
    scored = mdl.regression(magnitude, mdl.up_probability(direction, newest), "predicted_return")
    return model_rule(scored)



# --------------------------------------------------------------------------- research study


def research_model_training(spark: SparkSession, data_dir: str, top_k: int = 20,
                            boosted: mdl.BoostParams = mdl.NEXT_CLOSE_PRESET,
                            forest: mdl.ForestParams = mdl.FOREST_PRESET) -> DataFrame:
    """The research study: wide features, selection, scaling, boosted, forest and stacked models, a blend, diagnostics.

    The wide research table (next-close target) is split 80/20 in time
    order; the ``top_k`` features most correlated with the target on the
    train rows are scaled by train medians and IQRs; a boosted regressor, a
    forest and their elastic-net stack are fitted on train rows; their test
    predictions, an equal-weight blend and the last-close baseline are
    ranked by :func:`barsense.operators.evaluation.model_leaderboard`.
    """
    from barsense.operators import splits as spl
    from barsense.operators.scaling import apply_robust_scale, robust_stats
    from barsense.operators.selection import correlation_ranking
    from barsense.plans.features import research_table
    from barsense.plans.social import stored_daily_social

    wide = research_table(inputs.bars(spark, data_dir), stored_daily_social(spark, data_dir))
    numeric = [f.name for f in wide.schema.fields
               if f.dataType.typeName() in ("double", "long", "integer")
               and f.name not in ("target", "open", "high", "low", "close", "volume", "dividends", "stock_splits")]
    split = write_table(spl.chronological_split(wide), new_output_dir(spark, "research_rows"))
    train = split.where(F.col("split") == "train")
    chosen = [r["feature"] for r in correlation_ranking(train, numeric, "target", min_abs=0.0, k=top_k).collect()]
    stats = robust_stats(train, chosen).collect()
    scaled = apply_robust_scale(split, chosen, stats).select(*KEY, "row_idx", "split", "close", "target", *chosen).persist()
    tr, te = scaled.where(F.col("split") == "train"), scaled.where(F.col("split") == "test")
    stacked = mdl.stack_regressors(tr, te, chosen, "target", {"boosted": boosted, "forest": forest})
    preds = stacked.select(*KEY, "target", "pred_boosted", "pred_forest", "stacked")
    with_close = preds.join(te.select(*KEY, "close"), KEY)
    models = F.array(
        F.struct(F.lit("boosted").alias("model"), F.col("pred_boosted").alias("predicted")),
        F.struct(F.lit("forest").alias("model"), F.col("pred_forest").alias("predicted")),
        F.struct(F.lit("stacked").alias("model"), F.col("stacked").alias("predicted")),
        F.struct(F.lit("blend_equal").alias("model"),
                 ((F.col("pred_boosted") + F.col("pred_forest") + F.col("stacked")) / 3).alias("predicted")),
        F.struct(F.lit("last_close").alias("model"), F.col("close").alias("predicted")),
    )
    long = with_close.select(*KEY, F.col("target").alias("actual"), "close", F.explode(models).alias("_m"))
    long = long.select(*KEY, "_m.model", F.lit("test").alias("split"), "close", "actual", "_m.predicted")
    return ev.model_leaderboard(long)


def _numbers(report: DataFrame, diagnostic: str, scope: str | None = None) -> DataFrame:
    """A report's numeric columns as rows of ``diagnostic``, ``scope``, ``measure`` and ``value``."""
    measures = [c for c, kind in report.dtypes if c != scope and kind in ("double", "bigint", "int")]
    named = report.select((F.col(scope) if scope else F.lit("all")).alias("scope"), *[F.col(c).cast("double").alias(c) for c in measures])
    return named.unpivot(["scope"], measures, "measure", "value").select(F.lit(diagnostic).alias("diagnostic"), "scope", "measure", "value")


def prediction_diagnostics(test: DataFrame, importance: DataFrame) -> DataFrame:
    """The six diagnostics of one model's test predictions, a row per number.

    ``test`` has ``symbol``, ``ts``, ``predicted``, ``actual`` and ``vol``,
    the volatility to split by; ``importance`` has ``feature`` and ``share``.
    """
    test = test.withColumns({"model": F.lit("model"), "split": F.lit("test")})
    strata = ev.volatility_strata(test.where(F.col("vol").isNotNull()))
    reports = [
        _numbers(ev.regression_metrics(test).select("test_rmse", "test_r2"), "hold_out"),
        _numbers(ev.per_symbol_metrics(test), "symbol", "symbol"),
        _numbers(ev.recent_metrics(test), "recent", "symbol"),
        _numbers(strata, "volatility", "stratum"),
        _numbers(ev.error_distribution(test).drop("rows"), "error"),
        _numbers(importance.select("feature", "share"), "importance", "feature"),
    ]
    return reduce(DataFrame.unionByName, reports)


def price_model_diagnostics(spark: SparkSession, data_dir: str, params: mdl.ForestParams = mdl.FOREST_PRESET,
                            out_dir: str | None = None) -> DataFrame:
    """Diagnostics of the next-close forest fitted on the stored clean panel; saves the forest and its test predictions."""
    root = new_output_dir(spark, "price_model", out_dir)
    rows = panel_training_rows(distinct_panel(inputs.table(spark, data_dir, "clean_panel")), root)
    volatility = rolling_volatility(rows.select(*KEY, "close")).select(*KEY, "volatility_10")
    labelled = _with_next_close(rows.join(volatility, KEY)).persist()
    model = mdl.fit(mdl.regressor_pipeline(FEATURES, params), labelled.where(F.col("split") == "train"), "next_close")
    model.save(f"{root}/forest")
    scored = mdl.regression(model, labelled.where(F.col("split") == "test"), "predicted")
    test = scored.select(*KEY, "predicted", F.col("next_close").alias("actual"), F.col("volatility_10").alias("vol"))
    test = write_table(test, f"{root}/test_predictions")
    labelled.unpersist()
    return prediction_diagnostics(test, importance_table(spark, mdl.importances(model, FEATURES)))
