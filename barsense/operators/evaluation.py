"""Evaluation of forecasts held in a predictions table.

A predictions table has one row per (symbol, ts, model) with ``split``,
``close``, ``actual`` (the next close), ``predicted``, ``label`` (1 when the
next close is higher) and ``p_up``.  Every metric here is an aggregate over
that table; per-symbol orderings use windows partitioned by (model, symbol),
never an unpartitioned window over the rows.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsense.functions.numeric import safe_div
from barsense.operators.panel import lag, lead, rolling_mean
from barsense.operators.ranks import percentiles, running_counts

MODELS = ["last_close", "mean_5", "drift"]


def baseline_predictions(bars: DataFrame, test_from: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Three stand-in next-close forecasters and an up-probability from 5-row momentum.

    ``last_close`` predicts the close, ``mean_5`` the mean of the last 5
    non-null closes, ``drift`` ``close + (close - close[5 rows earlier]) / 5``.
    ``p_up = clamp(0.5 + 5 * r5, 0, 1)`` to 2 dp (0.5 without ``r5``).
    Rows with null close, actual or prediction are left out.
    """
    c = F.col("close")
    c5 = lag("close", 5)
    per_bar = bars.select(
        "symbol",
        "ts",
        c,
        lead("close", 1).alias("actual"),
        rolling_mean("close", 5, 1).alias("_m5"),
        (c + (c - c5) / F.lit(5.0)).alias("_dr"),
        (safe_div(c, c5) - F.lit(1.0)).alias("_r5"),
    )
    p_up = F.when(F.col("_r5").isNull(), F.lit(0.5)).otherwise(
        F.round(F.least(F.greatest(F.lit(0.5) + F.lit(5.0) * F.col("_r5"), F.lit(0.0)), F.lit(1.0)), 2)
    )
    models = F.array(
        F.struct(F.lit("last_close").alias("model"), c.alias("predicted")),
        F.struct(F.lit("mean_5").alias("model"), F.col("_m5").alias("predicted")),
        F.struct(F.lit("drift").alias("model"), F.col("_dr").alias("predicted")),
    )
    out = per_bar.select(
        "symbol",
        "ts",
        F.explode(models).alias("_p"),
        F.when(F.col("ts") < F.lit(test_from).cast("timestamp_ntz"), F.lit("train")).otherwise(F.lit("test")).alias("split"),
        "close",
        "actual",
        (F.col("actual") > c).cast("int").alias("label"),
        p_up.alias("p_up"),
    )
    out = out.select("symbol", "ts", "_p.model", "split", "close", "actual", "_p.predicted", "label", "p_up")
    return out.where(F.col("close").isNotNull() & F.col("actual").isNotNull() & F.col("predicted").isNotNull())


# --------------------------------------------------------------------------- building blocks


def mse(pred: Column, actual: Column) -> Column:
    return F.avg(F.pow(pred - actual, 2))


def r2(pred: Column, actual: Column) -> Column:
    """``1 - MSE / population variance of actual`` (null when the actual is constant)."""
    return F.lit(1.0) - safe_div(mse(pred, actual), F.var_pop(actual))


def ratio0(num: Column, den: Column) -> Column:
    """Ratio with a zero denominator giving 0."""
    return F.coalesce(safe_div(num, den), F.lit(0.0))


def binary_report(tp: Column, fp: Column, fn: Column, tn: Column) -> dict[str, Column]:
    """Per-class precision, recall, F1 and support for classes up (1) and down (0), with macro and weighted means."""
    out = {}
    n = tp + fp + fn + tn
    for cls, (t, p_false, n_false) in {"down": (tn, fn, fp), "up": (tp, fp, fn)}.items():
        prec = ratio0(t, t + p_false)
        rec = ratio0(t, t + n_false)
        out[f"precision_{cls}"] = prec
        out[f"recall_{cls}"] = rec
        out[f"f1_{cls}"] = ratio0(F.lit(2.0) * prec * rec, prec + rec)
        out[f"support_{cls}"] = (t + n_false).cast("double")
    for m in ("precision", "recall", "f1"):
        out[f"{m}_macro"] = (out[f"{m}_down"] + out[f"{m}_up"]) / F.lit(2.0)
        out[f"{m}_weighted"] = ratio0(out[f"{m}_down"] * out["support_down"] + out[f"{m}_up"] * out["support_up"], n)
    out["accuracy"] = ratio0(tp + tn, n)
    out["balanced_accuracy"] = (out["recall_down"] + out["recall_up"]) / F.lit(2.0)
    out["lift"] = out["balanced_accuracy"] - F.lit(0.5)
    return out


def confusion(label: Column, predicted: Column, where: Column | None = None) -> list[Column]:
    """Counts ``tp, fp, fn, tn`` (as doubles) of 0/1 columns, optionally restricted by ``where``."""
    cond = F.lit(True) if where is None else where
    cells = [(1, 1, "tp"), (0, 1, "fp"), (1, 0, "fn"), (0, 0, "tn")]
    return [F.count(F.when(cond & (label == y) & (predicted == p), True)).cast("double").alias(name) for y, p, name in cells]


CLASSIFICATION_METRICS = [
    "accuracy", "balanced_accuracy", "lift",
    "precision_down", "recall_down", "f1_down", "support_down",
    "precision_up", "recall_up", "f1_up", "support_up",
    "precision_macro", "recall_macro", "f1_macro",
    "precision_weighted", "recall_weighted", "f1_weighted",
]


def classification_metrics(df: DataFrame, label: str = "label", prob: str = "p_up", threshold: float = 0.5) -> DataFrame:
    """One row per metric of up/down predictions (up when ``prob > threshold``)."""
    pred = (F.col(prob) > threshold).cast("int")
    counts = df.agg(*confusion(F.col(label), pred))
    rep = binary_report(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    wide = counts.select(*[rep[m].alias(m) for m in CLASSIFICATION_METRICS])
    return wide.unpivot([], CLASSIFICATION_METRICS, "metric", "value")


def roc_auc(df: DataFrame, keys: list[str], label: str = "label", score: str = "p_up") -> DataFrame:
    """Exact ROC AUC per ``keys``: P(positive scores above negative), ties counting one half.

    Counts per distinct score, then a running sum of negatives below each
    score within the key, over ranges of scores.
    """
    is_label = lambda x: F.when(F.col(label) == x, 1).otherwise(0).cast("long")
    per = running_counts(df, keys, score, {"_pos": is_label(1), "_neg": is_label(0)})
    per = per.withColumn("_below", F.col("upto__neg") - F.col("_neg"))
    agg = per.groupBy(*keys).agg(
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_below") + F.lit(0.5) * F.col("_neg"))).alias("_u"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("_u") / (F.col("positives") * F.col("negatives")))
    return agg.select(*keys, "positives", "negatives", auc.alias("auc"))


def fit_rating(ratio: Column) -> Column:
    return (
        F.when(ratio < 0.1, "severe overfit").when(ratio < 0.3, "moderate overfit").when(ratio < 0.7, "good").otherwise("excellent")
    )


def r2_rating(score: Column) -> Column:
    return F.when(score > 0.9, "excellent").when(score > 0.8, "very good").when(score > 0.7, "good").otherwise("needs improvement")


def regression_metrics(preds: DataFrame) -> DataFrame:
    """Per model: train and test RMSE and R², their RMSE ratio and two ratings."""
    p, a = F.col("predicted"), F.col("actual")

    def on(split: str, c: Column) -> Column:
        return F.when(F.col("split") == split, c)

    out = preds.groupBy("model").agg(
        F.sqrt(F.avg(on("train", F.pow(p - a, 2)))).alias("train_rmse"),
        F.sqrt(F.avg(on("test", F.pow(p - a, 2)))).alias("test_rmse"),
        (F.lit(1.0) - safe_div(F.avg(on("train", F.pow(p - a, 2))), F.var_pop(on("train", a)))).alias("train_r2"),
        (F.lit(1.0) - safe_div(F.avg(on("test", F.pow(p - a, 2))), F.var_pop(on("test", a)))).alias("test_r2"),
    )
    out = out.withColumn("rmse_ratio", safe_div("train_rmse", "test_rmse"))
    return out.withColumns({"fit_rating": fit_rating(F.col("rmse_ratio")), "r2_rating": r2_rating(F.col("test_r2"))})


def with_directions(preds: DataFrame) -> DataFrame:
    """Adds ``actual_up`` and ``predicted_up`` against the previous actual of the same model and symbol (0 on the first row)."""
    w = Window.partitionBy("model", "symbol").orderBy("ts")
    prev = F.lag("actual", 1).over(w)
    out = preds.withColumn("_prev", prev)
    return out.withColumns(
        {
            "actual_up": F.coalesce((F.col("actual") > F.col("_prev")).cast("int"), F.lit(0)),
            "predicted_up": F.coalesce((F.col("predicted") > F.col("_prev")).cast("int"), F.lit(0)),
        }
    ).drop("_prev")


def direction_metrics(preds: DataFrame) -> DataFrame:
    """Per model: rows, direction accuracy and support-weighted precision, recall and F1."""
    d = with_directions(preds)
    counts = d.groupBy("model").agg(F.count(F.lit(1)).alias("rows"), *confusion(F.col("actual_up"), F.col("predicted_up")))
    rep = binary_report(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    return counts.select(
        "model", "rows", rep["accuracy"].alias("accuracy"), rep["precision_weighted"].alias("precision_weighted"),
        rep["recall_weighted"].alias("recall_weighted"), rep["f1_weighted"].alias("f1_weighted"),
    )


def error_threshold_sweep(preds: DataFrame, thresholds=(1, 2, 5, 10)) -> DataFrame:
    """Direction accuracy and weighted F1 over rows whose relative error is under each threshold (percent).

    All thresholds are counted in one pass with conditional counts; no row is replicated.
    """
    d = with_directions(preds)
    rel = F.abs(F.col("predicted") - F.col("actual")) / (F.col("actual") + F.lit(1e-8))
    aggs = []
    for t in thresholds:
        cond = rel < F.lit(t / 100.0)
        aggs.append(F.struct(*confusion(F.col("actual_up"), F.col("predicted_up"), cond)).alias(f"t{t}"))
    wide = d.groupBy("model").agg(*aggs)
    long = wide.select(
        "model",
        F.explode(F.array(*[F.struct(F.lit(t).alias("threshold_pct"), F.col(f"t{t}").alias("c")) for t in thresholds])).alias("_x"),
    ).select("model", "_x.threshold_pct", "_x.c.*")
    rows = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    rep = binary_report(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    return long.select(
        "model",
        F.col("threshold_pct").cast("int"),
        rows.cast("bigint").alias("rows"),
        F.when(rows > 0, rep["accuracy"]).alias("accuracy"),
        F.when(rows > 0, rep["f1_weighted"]).alias("f1_weighted"),
    )


def model_leaderboard(preds: DataFrame, baseline: str = "last_close") -> DataFrame:
    """Per model: RMSE, R², direction accuracy and F1, RMSE gain over ``baseline``, stability and best flags."""
    p, a = F.col("predicted"), F.col("actual")
    base = preds.groupBy("model").agg(
        F.sqrt(mse(p, a)).alias("rmse"),
        r2(p, a).alias("r2"),
        safe_div(F.stddev_pop(p), F.avg(p)).alias("stability"),
    )
    dirs = direction_metrics(preds).select("model", "accuracy", "f1_weighted")
    out = base.join(dirs, "model", "left")
    allw = Window.partitionBy(F.lit(1))
    base_rmse = F.max(F.when(F.col("model") == baseline, F.col("rmse"))).over(allw)
    out = out.withColumns(
        {
            "rmse_gain_pct": F.lit(100.0) * safe_div(base_rmse - F.col("rmse"), base_rmse),
            "stable": F.coalesce(F.col("stability") < 0.5, F.lit(False)),
            "best_rmse": F.row_number().over(Window.orderBy(F.col("rmse").asc_nulls_last(), "model")) == 1,
            "best_r2": F.row_number().over(Window.orderBy(F.col("r2").desc_nulls_last(), "model")) == 1,
            "best_f1": F.row_number().over(Window.orderBy(F.col("f1_weighted").desc_nulls_last(), "model")) == 1,
        }
    )
    return out.select("model", "rmse", "r2", "accuracy", "f1_weighted", "rmse_gain_pct", "stability", "stable",
                      "best_rmse", "best_r2", "best_f1")


def mape_grade(m: Column) -> Column:
    return F.when(m < 5, "Excellent").when(m < 10, "Good").when(m < 20, "Fair").otherwise("Poor")


def per_symbol_metrics(preds: DataFrame, min_rows: int = 5) -> DataFrame:
    """Per model and symbol: rows, RMSE, MAPE, direction hit rate (predicted vs its own previous) and a grade."""
    w = Window.partitionBy("model", "symbol").orderBy("ts")
    p, a = F.col("predicted"), F.col("actual")
    hit = (p > F.lag(p, 1).over(w)) == (a > F.lag(a, 1).over(w))
    d = preds.withColumn("_hit", F.coalesce(hit, F.lit(True)).cast("int"))
    out = d.groupBy("model", "symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(mse(p, a)).alias("rmse"),
        (F.lit(100.0) * F.avg(safe_div(F.abs(p - a), a))).alias("mape"),
        F.avg("_hit").alias("direction_accuracy"),
    ).where(F.col("rows") >= min_rows)
    return out.withColumn("grade", mape_grade(F.col("mape")))


def recent_metrics(preds: DataFrame, days: int = 10, min_rows: int = 3) -> DataFrame:
    """Per model and symbol over the ``days`` latest distinct dates: RMSE, actual and predicted % moves, direction skill."""
    dates = preds.select(F.to_date("ts").alias("_d")).distinct()
    recent = dates.withColumn("_r", F.row_number().over(Window.orderBy(F.col("_d").desc()))).where(F.col("_r") <= days)
    d = preds.withColumn("_d", F.to_date("ts")).join(F.broadcast(recent.select("_d")), "_d", "left_semi")
    w = Window.partitionBy("model", "symbol").orderBy("ts")
    p, a = F.col("predicted"), F.col("actual")
    hit = (p > F.lag(p, 1).over(w)) == (a > F.lag(a, 1).over(w))
    d = d.withColumn("_hit", hit.cast("int"))
    out = d.groupBy("model", "symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(mse(p, a)).alias("rmse"),
        F.min_by(a, F.col("ts")).alias("_a0"),
        F.max_by(a, F.col("ts")).alias("_a1"),
        F.min_by(p, F.col("ts")).alias("_p0"),
        F.max_by(p, F.col("ts")).alias("_p1"),
        F.avg("_hit").alias("direction_accuracy"),
    ).where(F.col("rows") >= min_rows)
    out = out.withColumns(
        {
            "actual_change_pct": F.lit(100.0) * safe_div(F.col("_a1") - F.col("_a0"), F.col("_a0")),
            "predicted_change_pct": F.lit(100.0) * safe_div(F.col("_p1") - F.col("_p0"), F.col("_p0")),
        }
    )
    out = out.withColumn("change_gap", F.abs(F.col("actual_change_pct") - F.col("predicted_change_pct")))
    return out.select("model", "symbol", "rows", "rmse", "actual_change_pct", "predicted_change_pct", "change_gap",
                      "direction_accuracy")


def volatility_strata(preds_with_vol: DataFrame, min_rows: int = 21) -> DataFrame:
    """Per model: RMSE and R² where ``vol`` is above its 75th or below its 25th percentile."""
    q = percentiles(preds_with_vol, ["model"], "vol", [0.25, 0.75]).select("model", F.col("percentiles").alias("_q"))
    d = preds_with_vol.join(F.broadcast(q), "model")
    stratum = F.when(F.col("vol") > F.col("_q")[1], F.lit("high")).when(F.col("vol") < F.col("_q")[0], F.lit("low"))
    d = d.withColumn("stratum", stratum).where(F.col("stratum").isNotNull())
    p, a = F.col("predicted"), F.col("actual")
    out = d.groupBy("model", "stratum").agg(F.count(F.lit(1)).alias("rows"), F.sqrt(mse(p, a)).alias("_rmse"), r2(p, a).alias("_r2"))
    ok = F.col("rows") >= min_rows
    return out.select("model", "stratum", "rows", F.when(ok, F.col("_rmse")).alias("rmse"), F.when(ok, F.col("_r2")).alias("r2"))


PERCENTILES = [0.25, 0.5, 0.75, 0.9, 0.95]


def error_distribution(preds: DataFrame, approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Per model: percentiles of the absolute error and the fit on rows with error strictly below the median.

    ``approximate`` uses ``percentile_approx`` (rank error at most ``n / accuracy``).
    """
    e = F.abs(F.col("predicted") - F.col("actual"))
    d = preds.withColumn("_e", e)
    qs = d.groupBy("model").agg(
        *([F.percentile_approx("_e", PERCENTILES, accuracy).alias("_q")] if approximate else []), F.count(F.lit(1)).alias("rows")
    )
    if not approximate:
        qs = qs.join(percentiles(d, ["model"], "_e", PERCENTILES).select("model", F.col("percentiles").alias("_q")), "model", "left")
    j = d.join(F.broadcast(qs), "model")
    below = j.where(F.col("_e") < F.col("_q")[1])
    p, a = F.col("predicted"), F.col("actual")
    fit = below.groupBy("model").agg(
        F.count(F.lit(1)).alias("below_median_rows"), F.sqrt(mse(p, a)).alias("rmse_below_median"), r2(p, a).alias("r2_below_median")
    )
    out = qs.join(fit, "model", "left")
    names = ["p25", "p50", "p75", "p90", "p95"]
    return out.select(
        "model", "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)],
        F.coalesce("below_median_rows", F.lit(0)).cast("bigint").alias("below_median_rows"),
        "rmse_below_median", "r2_below_median",
    )


# --------------------------------------------------------------------------- blends


def wide_predictions(preds: DataFrame, models=MODELS) -> DataFrame:
    """One row per (symbol, ts) predicted by every model, one column per model."""
    w = preds.groupBy("symbol", "ts").pivot("model", list(models)).agg(F.first("predicted"))
    act = preds.groupBy("symbol", "ts").agg(F.first("actual").alias("actual"), F.first("split").alias("split"))
    out = act.join(w, ["symbol", "ts"])
    for m in models:
        out = out.where(F.col(m).isNotNull())
    return out


def train_r2(preds: DataFrame) -> dict[str, float | None]:
    """Train-split R² per model (three numbers, collected)."""
    rows = preds.where(F.col("split") == "train").groupBy("model").agg(r2(F.col("predicted"), F.col("actual")).alias("r2")).collect()
    return {r["model"]: r["r2"] for r in rows}


def blend_predictions(preds: DataFrame, models=MODELS, vote=(0.4, 0.4, 0.2)) -> DataFrame:
    """Equal, fixed-vote, train-R²-weighted and best-model blends of the test predictions."""
    scores = train_r2(preds)
    clipped = {m: max(0.0, scores.get(m) or 0.0) for m in models}
    total = sum(clipped.values())
    weights = {m: (clipped[m] / total if total > 0 else 1.0 / len(models)) for m in models}
    best = sorted(models, key=lambda m: (-(scores.get(m) if scores.get(m) is not None else float("-inf")), m))[0]
    w = wide_predictions(preds.where(F.col("split") == "test"), models)
    return w.select(
        "symbol",
        "ts",
        "actual",
        (sum(F.col(m) for m in models) / F.lit(float(len(models)))).alias("blend_equal"),
        sum(F.lit(v) * F.col(m) for m, v in zip(models, vote)).alias("blend_vote"),
        sum(F.lit(weights[m]) * F.col(m) for m in models).alias("blend_r2"),
        F.col(best).alias("blend_best"),
    )


def blend_moments(wide: DataFrame, models=MODELS) -> dict:
    """Second moments of (predictions, actual) over the rows: the sufficient statistics of every blend's MSE."""
    y = F.col("actual")
    aggs = [F.avg(y * y).alias("yy"), F.count(F.lit(1)).alias("n")]
    for i, a in enumerate(models):
        aggs.append(F.avg(F.col(a) * y).alias(f"py_{i}"))
        for j, b in enumerate(models):
            if j >= i:
                aggs.append(F.avg(F.col(a) * F.col(b)).alias(f"pp_{i}_{j}"))
    return wide.agg(*aggs).first().asDict()


def search_blend_weights(spark: SparkSession, preds: DataFrame, trials: int = 20, seed: int = 42,
                         ranges=((0.3, 0.7), (0.2, 0.5), (0.1, 0.4)), models=MODELS) -> DataFrame:
    """Random-search blend weights on train rows predicted by every model; lowest MSE wins (ties: lowest trial).

    One aggregate pass computes the moments ``E[p_i p_j]``, ``E[p_i y]`` and
    ``E[y^2]``; each candidate's MSE is ``w'Pw - 2 w'q + E[y^2]``, so any
    number of candidates costs no further pass over the rows.
    """
    wide = wide_predictions(preds.where(F.col("split") == "train"), models)
    mom = blend_moments(wide, models)
    k = len(models)
    pmat = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            pmat[i, j] = pmat[j, i] = mom[f"pp_{i}_{j}"] or 0.0
    q = np.array([mom[f"py_{i}"] or 0.0 for i in range(k)])
    rng = np.random.default_rng(seed)
    rows = []
    for t in range(trials):
        raw = np.array([rng.uniform(lo, hi) for lo, hi in ranges])
        w = raw / raw.sum()
        err = float(w @ pmat @ w - 2 * w @ q + (mom["yy"] or 0.0)) if mom["n"] else None
        rows.append((t, *[float(x) for x in w], err))
    best = min((r for r in rows if r[-1] is not None), key=lambda r: (r[-1], r[0]), default=None)
    out = [(*r, best is not None and r[0] == best[0]) for r in rows]
    cols = "trial int, " + ", ".join(f"w_{m} double" for m in models) + ", mse double, best boolean"
    return spark.createDataFrame(out, cols)
