"""Streaming trailing seven-day news sentiment per symbol and day."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from barsense.functions.numeric import round_half_up
from barsense.functions.timeparse import utc_day
from barsense.operators import sentiment as sent
from barsense.sources.growing import read_writes
from barsense.sources.schemas import HEADLINES
from barsense.sources.store import new_output_dir, write_table
from barsense.streaming.log import current, read_months, run_available, write_batch

SCORES = ["positive", "negative", "neutral"]
COUNTED = "fetched long, published long, symbol string, title string"
CHANGES = f"{COUNTED}, sign int"
TOTALS = "symbol string, news_count long, positive double, negative double, neutral double, day date"


def _on_time(headlines: DataFrame, lateness_days: int) -> DataFrame:
    return headlines.where(F.col("fetched_at") <= F.col("published_at") + F.expr(f"INTERVAL {lateness_days} DAYS"))


def _days(headlines: DataFrame, window_days: int) -> DataFrame:
    """Each headline once for every ``day`` whose window holds it."""
    day = utc_day("published_at")
    return headlines.withColumn("day", F.explode(F.sequence(day, F.date_add(day, window_days - 1))))


def _scored(headlines: DataFrame, lexicon: DataFrame, carry: list[str]) -> DataFrame:
    return sent.score_texts(headlines.where(sent.has_title(F.col("title"))), "title", lexicon, carry=carry)


def _means(totals: DataFrame) -> DataFrame:
    """Mean scores per symbol and day, of days with news."""
    n = F.col("news_count")
    return totals.where(n > 0).select("symbol", "day", *[round_half_up(F.col(c) / n, 4).alias(f"{c}_mean") for c in SCORES], "news_count")


def _keep_first_fetch(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What changes when rows of one headline arrive: the row that counts from now on, and the one that did before."""

    def order(row: tuple) -> tuple:
        return tuple((value is not None, value if value is not None else 0) for value in row)

    before = tuple(state.get) if state.exists else None
    arrived = [tuple(None if pd.isna(x) else x for x in row) for part in rows for row in part[["fetched", "published", "symbol", "title"]].itertuples(index=False)]
    first = min([*arrived, *([before] if before else [])], key=order)
    if first != before:
        state.update(first)
        changes = [(*first, 1)] + ([(*before, -1)] if before else [])
        yield pd.DataFrame(changes, columns=["fetched", "published", "symbol", "title", "sign"])


def headline_sentiment_stream(spark: SparkSession, source_dir: str, state_dir: str, lexicon: DataFrame,
                              lateness_days: int = 3, window_days: int = 7, files_per_batch: int = 1) -> DataFrame:
    """Keeps each symbol's trailing ``window_days`` news sentiment per UTC day current; returns the current table.

    Rows fetched more than ``lateness_days`` after publication are dropped.
    A headline id counts once, by its earliest-fetched row, in whichever
    batch that arrives; Spark's state store remembers that row per id.  A
    batch scores only titles that begin or cease to count, and adds them to
    or takes them from the sums of the days whose window holds them.  Only the
    months of those days are read.
    """
    totals = os.path.join(state_dir, "totals")
    stream = spark.readStream.schema(HEADLINES).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    rows = _on_time(stream, lateness_days).select(
        "headline_id", F.unix_micros("fetched_at").alias("fetched"), F.unix_micros("published_at").alias("published"), "symbol", "title"
    )
    changes = rows.groupBy("headline_id").applyInPandasWithState(_keep_first_fetch, CHANGES, COUNTED, "update", GroupStateTimeout.NoTimeout)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ss = batch.sparkSession
        changed = write_table(batch.withColumn("published_at", F.timestamp_micros("published")), new_output_dir(ss, "changed_headlines"))
        scored = _scored(changed, lexicon, ["symbol", "published_at", "sign"])
        sums = {"news_count": F.sum("sign"), **{c: F.sum(F.col("sign") * F.col(c)) for c in SCORES}}
        delta = _days(scored, window_days).groupBy("symbol", "day").agg(*[c.alias(name) for name, c in sums.items()])
        delta = write_table(delta, new_output_dir(ss, "headline_changes"))
        known = read_months(ss, totals, TOTALS, delta, before=batch_id)
        both = current(known, ["symbol", "day"]).withColumn("touched", F.lit(False)).unionByName(delta.withColumn("touched", F.lit(True)))
        # rounding removes what is left over when a score is taken from a sum again
        sums = [F.sum("news_count").alias("news_count"), *[F.round(F.sum(c), 12).alias(c) for c in SCORES]]
        merged = both.groupBy("symbol", "day").agg(*sums, F.bool_or("touched").alias("touched"))
        write_batch(merged.where("touched").drop("touched"), totals, batch_id, by_month=True)

    run_available(changes, handle, os.path.join(state_dir, "checkpoint"), "headline_sentiment", "update")
    return _means(current(read_writes(spark, totals, schema=f"{TOTALS}, month int"), ["symbol", "day"]))


def headline_sentiment_batch(headlines: DataFrame, lexicon: DataFrame, lateness_days: int = 3, window_days: int = 7) -> DataFrame:
    """The batch twin of :func:`headline_sentiment_stream` over a whole headlines table."""
    first = sent.first_fetch(_on_time(headlines, lateness_days))
    scored = _scored(first, lexicon, ["symbol", "published_at"])
    totals = _days(scored, window_days).groupBy("symbol", "day").agg(F.count(F.lit(1)).alias("news_count"), *[F.sum(c).alias(c) for c in SCORES])
    return _means(totals)
