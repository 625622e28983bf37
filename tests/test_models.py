"""Model helpers: search ranges, elimination schedule, seeded fits and the bundle round trip."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F
from barsense.operators import models as mdl


def test_trials_stay_in_ranges():
    space = mdl.SearchSpace()
    for p in mdl.draw_trials(space, 50, seed=7):
        assert 100 <= p.trees <= 1000 and 3 <= p.depth <= 10
        assert 0.01 <= p.learning_rate <= 0.3 and 0.6 <= p.row_sample <= 1.0 and 0.6 <= p.feature_sample <= 1.0
    assert mdl.draw_trials(space, 5, seed=7) == mdl.draw_trials(space, 5, seed=7)


def planted(spark, n=400):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(n, 3))
    y = (x[:, 0] > 0).astype(int)
    rows = [(int(i), float(a), float(b), float(c), int(t)) for i, ((a, b, c), t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "row_idx long, f1 double, f2 double, f3 double, direction int")


def test_seeded_fit_recovers_signal_and_repeats(spark):
    df = planted(spark)
    params = mdl.BoostParams(trees=5, min_rows_per_leaf=5)
    train, test = df.where(F.col("row_idx") < 300), df.where(F.col("row_idx") >= 300)
    a = mdl.up_probability(mdl.fit(mdl.direction_pipeline(["f1", "f2", "f3"], params), train, "direction"), test)
    b = mdl.up_probability(mdl.fit(mdl.direction_pipeline(["f1", "f2", "f3"], params), train, "direction"), test)
    pa = [r.p_up for r in a.orderBy("row_idx").collect()]
    assert pa == [r.p_up for r in b.orderBy("row_idx").collect()]
    acc = a.select(F.avg((F.col("predicted") == F.col("direction")).cast("double"))).first()[0]
    assert acc > 0.9


def test_bundle_round_trip(spark, out_dir):
    df = planted(spark)
    params = mdl.BoostParams(trees=3, min_rows_per_leaf=5)
    d = mdl.fit(mdl.direction_pipeline(["f1", "f2", "f3"], params), df, "direction")
    m = mdl.fit(mdl.regressor_pipeline(["f1", "f2", "f3"], params), df, "f1")
    vocab = spark.createDataFrame([("A", 0), ("B", 1)], "symbol string, symbol_code int")
    meta = mdl.BundleMetadata(3, ["f1", "f2", "f3"], 400, 0, ["A", "B"], {"accuracy": 0.5})
    path = os.path.join(out_dir, "bundle")
    mdl.save_bundle(path, d, m, vocab, meta)
    d2, m2, v2, meta2 = mdl.load_bundle(spark.newSession(), path)
    assert meta2 == meta and sorted(v2.collect()) == sorted(vocab.collect())
    before = [r.p_up for r in mdl.up_probability(d, df).orderBy("row_idx").collect()]
    after = [r.p_up for r in mdl.up_probability(d2, df).orderBy("row_idx").collect()]
    assert before == after
