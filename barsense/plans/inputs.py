"""Cleaned inputs shared by the jobs, each built lazily from the landed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsense.sources.landed import clean_bars, clean_posts
from barsense.sources.tables import read_table


def bars(spark: SparkSession, data_dir: str, first_day: dt.date | None = None,
         last_day: dt.date | None = None) -> DataFrame:
    """Clean daily bars: one row per (symbol, ts), optionally only those dated ``first_day`` to ``last_day``.

    A date range is also applied to the raw ``datetime`` text, which starts
    with ``YYYY-MM-DD`` and so sorts like the date: the range reaches the
    Parquet scan as pushed filters (row groups outside it are skipped), and
    the exact filter on the parsed time follows.  Every repeat of a kept
    (symbol, ts) carries the same date text, so de-duplication is unchanged.
    """
    raw = read_table(spark, data_dir, "bars")
    if first_day is not None:
        raw = raw.where(F.col("datetime") >= F.lit(first_day.isoformat()))
    if last_day is not None:
        raw = raw.where(F.col("datetime") < F.lit((last_day + dt.timedelta(days=1)).isoformat()))
    out = clean_bars(raw)
    if first_day is not None:
        out = out.where(F.col("ts") >= F.lit(dt.datetime.combine(first_day, dt.time())))
    if last_day is not None:
        out = out.where(F.col("ts") < F.lit(dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time())))
    return out


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean posts: every landed row whose time parses."""
    return clean_posts(read_table(spark, data_dir, "posts"))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)
