"""Cleaning of landed bar and post files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsense.functions.timeparse import parse_wall_clock

BAR_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "volume", "dividends", "stock_splits"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
POST_COLUMNS = ["post_id", "symbol", "ts", "text", "likes", "retweets", "replies", "quotes"]


def normalise_symbol(c) -> F.Column:
    return F.upper(F.trim(c))


def clean_bars(raw: DataFrame) -> DataFrame:
    """Typed, de-duplicated bars: one row per ``(symbol, ts)``.

    The symbol is trimmed and upper-cased, the bar time parsed from its text
    (rows that do not parse are dropped) and NaN prices become null.  Exact
    repeats collapse; among revised repeats of a ``(symbol, ts)`` the row with
    the greatest volume, then close, wins (nulls lowest; the remaining columns
    break any further tie so the choice is deterministic).  Nothing else is
    filtered.

    The pick is a ``max`` over a struct inside one ``groupBy``: partial
    aggregation collapses repeats before the shuffle, so a hot symbol costs no
    more than its distinct bars.  ``dividends`` and ``stock_splits`` are null where the files have no such column.
    """
    absent = [c for c in ("dividends", "stock_splits") if c not in raw.columns]
    typed = raw.withColumns({c: F.lit(None) for c in absent}).select(
        normalise_symbol(F.col("symbol")).alias("symbol"),
        parse_wall_clock(F.col("datetime")).alias("ts"),
        *[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in PRICE_COLUMNS],
        *[F.col(c).cast("double").alias(c) for c in ("dividends", "stock_splits")],
        F.col("volume").cast("bigint").alias("volume"),
    ).where(F.col("ts").isNotNull())
    return best_repeats(typed)


def best_repeats(typed: DataFrame) -> DataFrame:
    """One row per ``(symbol, ts)`` of typed bars, picked as :func:`clean_bars` says; picks may be merged again."""
    order = ["volume", "close", "open", "high", "low", "dividends", "stock_splits"]
    best = typed.groupBy("symbol", "ts").agg(F.max(F.struct(*order)).alias("_b"))
    return best.select("symbol", "ts", *[F.col(f"_b.{c}").alias(c) for c in BAR_COLUMNS[2:]])


def clean_posts(raw: DataFrame) -> DataFrame:
    """Typed posts: one row per landed row whose time parses; every scraped repeat is kept."""
    return raw.select(
        F.col("post_id").cast("bigint").alias("post_id"),
        normalise_symbol(F.col("symbol")).alias("symbol"),
        parse_wall_clock(F.col("datetime")).alias("ts"),
        F.col("text"),
        *[F.col(c).cast("bigint").alias(c) for c in ("likes", "retweets", "replies", "quotes")],
    ).where(F.col("ts").isNotNull())
