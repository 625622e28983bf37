"""Requests answered by saved models, and by the rules where no model can."""

from __future__ import annotations

import os
import random
from dataclasses import replace

import pytest

from barsense.operators import models as mdl
from barsense.operators.features import PRODUCTION_FEATURES, symbol_vocabulary
from barsense.plans import inputs, serving


@pytest.fixture(scope="module")
def bundle(spark, data_root, out_dir):
    """Models fitted on random features: only how they are used is tested."""
    draw = random.Random(9)
    rows = [(*(draw.random() for _ in PRODUCTION_FEATURES), draw.randrange(2), draw.uniform(-0.5, 0.5)) for _ in range(60)]
    train = spark.createDataFrame(rows, [*PRODUCTION_FEATURES, "direction", "forward_return"])
    params = replace(mdl.DIRECTION_PRESET, trees=2, depth=2, min_rows_per_leaf=1)
    direction = mdl.fit(mdl.direction_pipeline(PRODUCTION_FEATURES, params), train, "direction")
    magnitude = mdl.fit(mdl.regressor_pipeline(PRODUCTION_FEATURES, params), train, "forward_return")
    vocabulary = symbol_vocabulary(inputs.bars(spark, os.path.join(data_root, "sf0.001")))
    path = os.path.join(out_dir, "serving_bundle")
    mdl.save_bundle(path, direction, magnitude, vocabulary, mdl.BundleMetadata(3, PRODUCTION_FEATURES, 60, 0, [], {}))
    return path


def test_models_answer_where_bars_do_and_rules_otherwise(spark, data_root, bundle):
    folder = os.path.join(data_root, "sf0.001")
    rules = {r.request_id: r for r in serving.serve_forecasts(spark, folder).collect()}
    modelled = {r.request_id: r for r in serving.serve_forecasts(spark, folder, bundle).collect()}
    with pytest.warns(UserWarning, match="no forecasts from the models"):
        unusable = {r.request_id: r for r in serving.serve_forecasts(spark, folder, bundle + "-missing").collect()}
    assert unusable == rules and modelled.keys() == rules.keys()
    for key, row in modelled.items():
        assert (row.current_price, row.prediction_date, row.data_source) == (rules[key].current_price, rules[key].prediction_date, rules[key].data_source)
        assert row.method == ("model" if rules[key].method == "moving_average" else rules[key].method)
        if row.method == "model":
            assert abs(row.price_change_pct) <= 15 and (row.signal == "BUY") == (row.price_change_pct >= 0)
