"""Roll-ups, profiles, scaling, selection and blends on tables small enough to work out by hand. All posts are made up."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from barsense.operators import evaluation as ev
from barsense.operators import features as feat
from barsense.operators import profile
from barsense.operators import sentiment as sent
from barsense.plans.modeling import importance_table

DAY = dt.datetime(2024, 5, 1, 9)


def by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


@pytest.fixture
def scored(spark):
    names = ["symbol", "ts", "text", *sent.SOCIAL_SUMS, *sent.SUMMARY_SCORES]
    rows = [
        ("A", DAY, "x", 1, None, 2, 0, 0.2, 0.5, 0.4, 0.6, 0.1, 0.3, 0.3),
        ("A", DAY.replace(hour=23), None, 4, None, 3, 0, 0.0, 0.0, 0.0, 0.2, 0.3, 0.5, 0.0),
        ("B", DAY, "y", None, 7, 0, 1, -0.4, 1.0, -0.8, 0.0, 1.0, 0.0, -0.6),
        ("A", DAY + dt.timedelta(1), "z", 1, 1, 1, 1, 0.5, 0.5, 0.5, 0.5, 0.5, 0.0, 0.5),
    ]
    return spark.createDataFrame(rows, ", ".join(f"{n} {t}" for n, t in zip(names, ["string", "timestamp_ntz", "string", *["long"] * 4, *["double"] * 7], strict=True)))


def test_daily_roll_up(scored):
    got = by(sent.daily_social(scored), "symbol", "day")
    first = got["A", DAY.date()]
    assert (first.news_count, first.likes, first.retweets, first.replies) == (1, 5, 0, 5)
    assert first.positive_mean == pytest.approx(0.4) and first.positive_std == pytest.approx(math.sqrt(0.08))
    assert got["B", DAY.date()].negative_std is None and len(got) == 3


def test_daily_summary_and_insights(scored):
    daily = sent.daily_summary(scored)
    first = by(daily, "day")[DAY.date()]
    assert (first.post_count, first.likes_sum, first.retweets_sum) == (3, 5, 7)
    assert first.polarity_mean == -0.0667 and first.combined_polarity_mean == -0.1
    (r,) = sent.sentiment_insights(daily).collect()
    assert (r.total_days, r.most_positive_day, r.most_negative_day) == (2, DAY.date() + dt.timedelta(1), DAY.date())
    assert r.avg_sentiment == pytest.approx(0.2) and r.positive_days_ratio == r.negative_days_ratio == 0.5 and r.avg_engagement == 10


def test_sentiment_features(spark):
    rows = [(DAY.date() + dt.timedelta(i), x, likes, 0, 0) for i, (x, likes) in enumerate([(0.1, 10), (0.7, 5), (-0.6, 20)])]
    daily = spark.createDataFrame(rows, "day date, combined_polarity_mean double, likes_sum long, retweets_sum long, replies_sum long")
    a, b, c = sent.sentiment_features(daily).orderBy("day").collect()
    assert (a.sentiment_momentum, b.sentiment_momentum, c.sentiment_momentum) == pytest.approx((0.0, 0.6, -1.3))
    assert (b.sentiment_acceleration, c.sentiment_acceleration) == pytest.approx((0.0, -1.9))
    assert (a.weighted_sentiment, b.weighted_sentiment, c.weighted_sentiment) == pytest.approx((0.1, 0.35, -0.6))
    assert [(r.extreme_positive, r.extreme_negative) for r in (a, b, c)] == [(0, 0), (1, 0), (0, 1)]


def test_profiles(spark):
    df = spark.createDataFrame([("A", 1.0, 0.0, 5), ("A", float("nan"), 0.0, 5), ("B", None, 0.0, 7), ("B", 2.0, 0.0, None)], "symbol string, close double, positive_mean double, likes long")
    shares = by(profile.null_profile(df), "column_name")
    assert {k: (r.column_group, r.null_pct) for k, r in shares.items()} == {
        "symbol": ("other", 0.0), "close": ("price", 50.0), "positive_mean": ("sentiment", 0.0), "likes": ("social", 25.0)
    }
    flags = by(profile.degenerate_columns(df), "column_name")
    assert (flags["positive_mean"].all_zero, flags["positive_mean"].low_variance) == (True, True)
    assert not flags["likes"].all_zero and flags["close"].std == pytest.approx(math.sqrt(0.5))


def test_one_hot_leaves_out_the_first_level(spark):
    df = spark.createDataFrame([("High",), ("Low",), (None,)], "regime string")
    out = feat.one_hot(df, ["regime"], feat.present_levels(df, ["regime"]))
    assert [tuple(r) for r in out.collect()] == [("High", 0), ("Low", 1), (None, None)]


def test_features_without_an_input_column_count_it_as_zero(spark):
    bars = spark.createDataFrame([("A", DAY + dt.timedelta(i), 2.0, 3.0, 1.0, 2.0, 5) for i in range(3)], "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume long")
    row = feat.production_features(bars, feat.symbol_vocabulary(bars)).orderBy("ts").collect()[-1]
    assert (row.positive_mean, row.news_count, row.sentiment_momentum_7, row.close_lag_2, row.spread) == (0.0, 0.0, 0.0, 2.0, 1.0)


def test_blends(spark):
    models = list(ev.MODELS)
    rows = [("A", DAY + dt.timedelta(i), m, split, float(i), float(i) + off) for split, days in (("train", range(4)), ("test", range(4, 5))) for i in days for m, off in zip(models, (0.0, 1.0, 5.0), strict=True)]
    preds = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, model string, split string, actual double, predicted double")
    (r,) = ev.blend_predictions(preds).collect()
    # train R2 is 1, 0.2 and below 0
    assert r.blend_equal == pytest.approx(6.0) and r.blend_vote == pytest.approx(0.4 * 4 + 0.4 * 5 + 0.2 * 9)
    assert r.blend_r2 == pytest.approx((4 + 0.2 * 5) / 1.2) and r.blend_best == 4.0


def test_importance_report(spark):
    got = importance_table(spark, [("a", 1.0), ("b", 6.0), ("c", 2.0), ("d", 1.0)]).orderBy("rank").collect()
    assert [(r.feature, r.share, r.features_for_80) for r in got] == [("b", 0.6, 2), ("c", 0.2, 2), ("a", 0.1, 2), ("d", 0.1, 2)]
    assert got[1].cumulative_share == pytest.approx(0.8) and all(r.top10 for r in got)
