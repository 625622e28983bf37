"""Model fitting: boosted trees, forests, linear models, validation, tuning and stacking.

Every fit is distributed over a persisted feature table.  Folds
and trials are independent fits, so they are submitted concurrently from a
small thread pool: Spark schedules their jobs side by side, which hides the
per-job latency that dominates tree training on narrow tables.
"""

from __future__ import annotations

import json
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsense.operators import evaluation as ev
from barsense.operators.boosting import BoostedTrees, BoostParams


@dataclass(frozen=True)
class ForestParams:
    trees: int = 200
    depth: int = 8
    min_rows_per_leaf: int = 5
    feature_subset: str = "sqrt"
    seed: int = 42


DIRECTION_PRESET = BoostParams()
NEXT_CLOSE_PRESET = BoostParams(trees=600, learning_rate=0.05, depth=5, min_rows_per_leaf=1, row_sample=1.0,
                                feature_sample=1.0)
FOREST_PRESET = ForestParams()


def assembler(features: list[str], out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep")


def direction_pipeline(features: list[str], params: BoostParams = DIRECTION_PRESET) -> Pipeline:
    return Pipeline(stages=[BoostedTrees(features, "_label", params, binary=True, prediction="p_up")])


def regressor_pipeline(features: list[str], params: BoostParams | ForestParams, prediction: str = "prediction") -> Pipeline:
    if isinstance(params, BoostParams):
        return Pipeline(stages=[BoostedTrees(features, "_label", params, prediction=prediction)])
    est = RandomForestRegressor(
        featuresCol="features", labelCol="_label", predictionCol=prediction, numTrees=params.trees,
        maxDepth=params.depth, minInstancesPerNode=params.min_rows_per_leaf,
        featureSubsetStrategy=params.feature_subset, seed=params.seed, bootstrap=True,
    )
    return Pipeline(stages=[assembler(features), est])


def with_label(df: DataFrame, label: str) -> DataFrame:
    return df.withColumn("_label", F.col(label).cast("double"))


def fit(pipeline: Pipeline, train: DataFrame, label: str) -> PipelineModel:
    return pipeline.fit(with_label(train, label))


def up_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``p_up`` (probability of class 1) and ``predicted`` (``p_up > 0.5``)."""
    return model.transform(df).withColumn("predicted", (F.col("p_up") > 0.5).cast("int"))


def regression(model: PipelineModel, df: DataFrame, out: str) -> DataFrame:
    scored = model.transform(df)
    col = [s for s in model.stages if hasattr(s, "getPredictionCol")][-1].getPredictionCol()
    return scored.withColumnRenamed(col, out).drop("features")


# --------------------------------------------------------------------------- validation


def fold_metrics(scored: DataFrame, label: str = "direction") -> dict:
    """Accuracy, balanced accuracy (p > 0.5) and exact AUC of scored rows, which are scored once for all of them."""
    scored = scored.select(F.lit(1).alias("_all"), F.col(label).alias("label"), "p_up").persist()
    vals = {r["metric"]: r["value"] for r in ev.classification_metrics(scored).collect()}
    auc = ev.roc_auc(scored, ["_all"]).first()
    scored.unpersist()
    return {"accuracy": vals["accuracy"], "balanced_accuracy": vals["balanced_accuracy"], "auc": auc["auc"] if auc else None}


def run_concurrently(fn, items, parallelism: int = 4):
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(fn, items))


def cross_validate_direction(spark: SparkSession, indexed: DataFrame, folds: list[dict], features: list[str],
                             params: BoostParams = DIRECTION_PRESET, parallelism: int = 5) -> DataFrame:
    """Per walk-forward fold: fit on its train range, score its validation range; then a summary row.

    ``folds`` holds small ``{fold, train_lo, train_hi, val_lo, val_hi}``
    dictionaries.  The summary row (fold null) has the means, population
    standard deviations, and the accuracy range.
    """
    pipe = direction_pipeline(features, params)

    def one(f):
        idx = F.col("row_idx")
        train = indexed.where((idx >= f["train_lo"]) & (idx < f["train_hi"]))
        val = indexed.where((idx >= f["val_lo"]) & (idx < f["val_hi"]))
        model = fit(pipe, train, "direction")
        m = fold_metrics(up_probability(model, val))
        return (f["fold"], f["train_hi"] - f["train_lo"], f["val_hi"] - f["val_lo"], m["accuracy"], m["balanced_accuracy"], m["auc"])

    rows = run_concurrently(one, folds, parallelism)
    acc = np.array([r[3] for r in rows], dtype=float)
    bal = np.array([r[4] for r in rows], dtype=float)
    auc = np.array([r[5] if r[5] is not None else np.nan for r in rows], dtype=float)
    out = [(int(r[0]), int(r[1]), int(r[2]), r[3], r[4], r[5], None, None, None, None, None) for r in rows]
    if rows:
        out.append((None, None, None, float(acc.mean()), float(bal.mean()), float(np.nanmean(auc)), float(acc.std()),
                    float(bal.std()), float(np.nanstd(auc)), float(acc.min()), float(acc.max())))
    schema = ("fold int, train_rows bigint, validate_rows bigint, accuracy double, balanced_accuracy double, auc double, "
              "std_accuracy double, std_balanced_accuracy double, std_auc double, min_accuracy double, max_accuracy double")
    return spark.createDataFrame(out, schema)


# --------------------------------------------------------------------------- tuning

@dataclass(frozen=True)
class SearchSpace:
    trees: tuple[int, int] = (100, 1000)
    depth: tuple[int, int] = (3, 10)
    learning_rate: tuple[float, float] = (0.01, 0.3)
    row_sample: tuple[float, float] = (0.6, 1.0)
    feature_sample: tuple[float, float] = (0.6, 1.0)


def draw_trials(space: SearchSpace, trials: int, seed: int) -> list[BoostParams]:
    """Seeded random settings: integer ranges inclusive, learning rate log-uniform, samples uniform."""
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(trials):
        out.append(
            BoostParams(
                trees=int(rng.integers(space.trees[0], space.trees[1] + 1)),
                depth=int(rng.integers(space.depth[0], space.depth[1] + 1)),
                learning_rate=float(np.exp(rng.uniform(np.log(space.learning_rate[0]), np.log(space.learning_rate[1])))),
                min_rows_per_leaf=1,
                row_sample=float(rng.uniform(*space.row_sample)),
                feature_sample=float(rng.uniform(*space.feature_sample)),
                seed=seed,
            )
        )
    return out


def tune_regressor(spark: SparkSession, indexed: DataFrame, folds: list[dict], features: list[str], label: str,
                   space: SearchSpace = SearchSpace(), trials: int = 20, seed: int = 42, parallelism: int = 8,
                   model_path: str | None = None) -> DataFrame:
    """Random search of boosted-tree settings by mean walk-forward validation MSE; the best is refitted and saved."""
    settings = draw_trials(space, trials, seed)
    idx = F.col("row_idx")

    def fold_mse(item):
        t, f = item
        pipe = regressor_pipeline(features, settings[t], "_pred")
        train = indexed.where((idx >= f["train_lo"]) & (idx < f["train_hi"]))
        val = indexed.where((idx >= f["val_lo"]) & (idx < f["val_hi"]))
        model = fit(pipe, train, label)
        return t, regression(model, val, "_pred").agg(F.avg(F.pow(F.col("_pred") - F.col(label), 2))).first()[0]

    # every (trial, fold) fit is independent: one pool keeps the cluster busy across trials
    per_fold = run_concurrently(fold_mse, [(t, f) for t in range(len(settings)) for f in folds], parallelism)
    results = []
    for t, p in enumerate(settings):
        errs = [e for tt, e in per_fold if tt == t and e is not None]
        results.append((t, p, float(np.mean(errs)) if errs else float("nan")))
    best_t = min(results, key=lambda r: (r[2], r[0]))[0]
    if model_path:
        all_train = indexed.where(idx < max(f["val_hi"] for f in folds)) if folds else indexed
        fit(regressor_pipeline(features, settings[best_t], "_pred"), all_train, label).save(model_path)
    rows = [(t, p.trees, p.depth, p.learning_rate, p.row_sample, p.feature_sample, m, t == best_t) for t, p, m in results]
    schema = ("trial int, trees int, depth int, learning_rate double, row_sample double, feature_sample double, "
              "mse double, best boolean")
    return spark.createDataFrame(sorted(rows), schema)


# --------------------------------------------------------------------------- stacking


def stack_regressors(train: DataFrame, test: DataFrame, features: list[str], label: str,
                     bases: dict[str, BoostParams | ForestParams], folds: int = 3, reg: float = 0.01,
                     l1_ratio: float = 0.5, parallelism: int = 8) -> DataFrame:
    """Elastic-net meta model over out-of-fold base predictions from ``folds`` time-ordered blocks of the train rows.

    Each block's base predictions come from models fitted on the other
    blocks; the meta model sees only those.  Bases fitted on all train rows
    score ``test``.  No fit needs another one's result, so all of them are
    submitted side by side.  ``train`` needs ``row_idx``.
    """
    n = train.agg(F.max("row_idx") + 1).first()[0] or 0
    size = -(-n // folds)
    names = list(bases)
    idx = F.col("row_idx")
    everything = folds

    def base(job):
        k, name = job
        rows = train if k == everything else train.where((idx < k * size) | (idx >= (k + 1) * size))
        return fit(regressor_pipeline(features, bases[name], f"pred_{name}"), rows, label)

    jobs = [(k, name) for k in range(folds + 1) for name in names]
    fitted = dict(zip(jobs, run_concurrently(base, jobs, parallelism), strict=True))

    def predicted(rows, k):
        for name in names:
            rows = fitted[k, name].transform(rows).drop("features")
        return rows

    parts = []
    for k in range(folds):
        block = train.where((idx >= k * size) & (idx < (k + 1) * size)).select("symbol", "ts", label, *features)
        parts.append(predicted(block, k).select("symbol", "ts", label, *[f"pred_{b}" for b in names]))
    meta_in = parts[0]
    for p in parts[1:]:
        meta_in = meta_in.unionByName(p)
    meta_pipe = Pipeline(stages=[
        assembler([f"pred_{b}" for b in names], "meta_features"),
        LinearRegression(featuresCol="meta_features", labelCol="_label", predictionCol="stacked", regParam=reg,
                         elasticNetParam=l1_ratio),
    ])
    meta = meta_pipe.fit(with_label(meta_in, label))
    return meta.transform(predicted(test, everything)).drop("meta_features")


# --------------------------------------------------------------------------- bundle


@dataclass
class BundleMetadata:
    horizon: int
    features: list[str]
    train_rows: int
    test_rows: int
    symbols: list[str]
    metrics: dict


def save_bundle(path: str, direction: PipelineModel, magnitude: PipelineModel, vocabulary: DataFrame,
                meta: BundleMetadata) -> None:
    """Writes both models, the symbol vocabulary (Parquet) and the metadata (JSON) under ``path``."""
    direction.save(os.path.join(path, "direction"))
    magnitude.save(os.path.join(path, "magnitude"))
    vocabulary.write.parquet(os.path.join(path, "vocabulary"))
    spark = vocabulary.sparkSession
    payload = json.dumps(asdict(meta), sort_keys=True)
    spark.createDataFrame([(payload,)], "metadata string").coalesce(1).write.text(os.path.join(path, "metadata"))


def load_bundle(spark: SparkSession, path: str):
    """Reads a bundle written by :func:`save_bundle`: (direction, magnitude, vocabulary, metadata)."""
    direction = PipelineModel.load(os.path.join(path, "direction"))
    magnitude = PipelineModel.load(os.path.join(path, "magnitude"))
    vocabulary = spark.read.parquet(os.path.join(path, "vocabulary"))
    text = spark.read.text(os.path.join(path, "metadata")).first()[0]
    return direction, magnitude, vocabulary, BundleMetadata(**json.loads(text))


def importances(model: PipelineModel, features: list[str]) -> list[tuple[str, float]]:
    """Feature importances of the last tree stage, by feature name (a short list, collected from the model)."""
    tree = model.stages[-1]
    vec = tree.featureImportances.toArray()
    return [(f, float(v)) for f, v in zip(features, vec)]
