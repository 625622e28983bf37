"""Model jobs on small made-up tables: posts are scored once a job, and validation rows once a fit."""

from __future__ import annotations

import datetime as dt
import os
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from barsense.operators import models as mdl
from barsense.plans import modeling, social
from barsense.sources.schemas import LEXICON, RAW_BARS, RAW_POSTS


@pytest.fixture(scope="module")
def folder(spark, out_dir):
    """Bars of two made-up symbols with a post each."""
    path, draw = os.path.join(out_dir, "model_jobs"), random.Random(3)
    days = [dt.datetime(2024, 1, 1) + dt.timedelta(i) for i in range(70)]
    bars = [{"symbol": s, "datetime": f"{day}+00:00", "volume": draw.randrange(1, 99), **{c: draw.uniform(9, 11) for c in ("open", "high", "low", "close")}}
            for s in ("AA", "BB") for day in days]
    posts = [{"post_id": i, "symbol": s, "datetime": f"{days[0]}+00:00", "text": "a good day"} for i, s in enumerate(("AA", "BB"))]
    for name, rows, schema in (("bars", bars, RAW_BARS), ("posts", posts, RAW_POSTS)):
        whole = [tuple(row.get(field.name) for field in schema) for row in rows]
        spark.createDataFrame(whole, schema).write.parquet(f"{path}/{name}.parquet")
    spark.createDataFrame([("good", 1.0, 0.5, 0.5)], LEXICON).write.parquet(f"{path}/lexicon.parquet")
    return path


@pytest.fixture
def rollups(monkeypatch):
    """The folders whose posts were scored."""
    scored, roll_up = [], social.stored_daily_social
    monkeypatch.setattr(social, "stored_daily_social", lambda spark, folder: scored.append(folder) or roll_up(spark, folder))
    return scored


def test_forecasts_share_the_panel_of_the_training_rows(spark, folder, rollups):
    params = replace(mdl.DIRECTION_PRESET, trees=2, depth=2, min_rows_per_leaf=5)
    assert sorted(r.symbol for r in modeling.model_forecast(spark, folder, params).collect()) == ["AA", "BB"]
    assert rollups == [folder]


def test_selections_share_the_training_rows(spark, folder, rollups):
    positions = [r.position for r in modeling.combine_selections(spark, folder).orderBy("position").collect()]
    assert positions == list(range(1, len(positions) + 1)) and len(positions) >= 30
    assert rollups == [folder]


def test_validation_rows_are_scored_once(spark):
    scorings = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(x):
        scorings.add(1)
        return x / 10

    rows = spark.range(10).select((F.col("id") > 4).cast("int").alias("direction"), score("id").alias("p_up"))
    assert mdl.fold_metrics(rows)["auc"] == 1.0
    assert scorings.value == 10
