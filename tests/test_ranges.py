"""Running values, exact ranks and as-of lookups over groups that are cut into several ranges."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsense.operators.joins import asof_latest
from barsense.operators.ranges import running


@pytest.fixture
def many_ranges(spark):
    """Keeps small shuffles apart, so that groups really cross range borders."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_running_values_cross_range_borders(spark, many_ranges):
    draw = random.Random(3)
    rows = [(g, t, draw.choice([None, draw.randrange(100)])) for g, n in [("a", 400), ("b", 3), (None, 90), ("c", 1)] for t in range(n)]
    draw.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, t int, x long")
    got = running(df, ["g"], ["t"], {"total": ("sum", F.col("x")), "mixed": ("xor", F.col("x")), "latest": ("last", F.col("x"))})
    assert got.columns == ["g", "t", "x", "total", "mixed", "latest"]
    state: dict = {}
    want = []
    for g, t, x in sorted(rows, key=lambda r: (r[0] or "", r[1])):
        total, mixed, latest = state.get(g, (None, None, None))
        if x is not None:
            total, mixed, latest = (total or 0) + x, (mixed or 0) ^ x, x
        state[g] = total, mixed, latest
        want.append((g, t, x, total, mixed, latest))
    assert sorted(map(tuple, got.collect()), key=lambda r: (r[0] or "", r[1])) == want


def test_an_empty_table_stays_empty(spark):
    df = spark.createDataFrame([], "g string, t int")
    assert running(df, ["g"], ["t"], {"row": ("sum", F.lit(1))}).collect() == []


def test_latest_value_as_of_a_time(spark, many_ranges):
    # one key holds nearly all rows, and its last value before row 150 comes from far back
    left = [("hot", t, f"row {t}") for t in range(0, 300, 3)] + [("cold", 5, "row"), (None, 5, "nobody")]
    right = [("hot", t, i) for t in (10, 20, 20, 200) for i in (t, t + 1)] + [("cold", 5, 7), ("other", 0, 0)]
    left = spark.createDataFrame(left, "k string, t int, name string")
    right = spark.createDataFrame(right, "k string, t int, id int").withColumn("v", F.struct("id"))
    for strict in (False, True):
        got = {(r.k, r.t): r["_asof"] and r["_asof"].id for r in asof_latest(left, right, "k", "t", "t", "v", strict=strict, tie="id").collect()}
        assert len(got) == 102 and got[None, 5] is None and got["cold", 5] == (None if strict else 7)
        for t in range(0, 300, 3):
            known = [(at, at + 1) for at in (10, 20, 200) if (at < t if strict else at <= t)]
            assert got["hot", t] == (max(known)[1] if known else None)
