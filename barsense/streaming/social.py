"""Streaming per-symbol daily post roll-up."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsense.operators import sentiment as sent
from barsense.sources.landed import clean_posts
from barsense.sources.schemas import RAW_POSTS
from barsense.sources.growing import read_writes
from barsense.streaming.log import current, read_months, run_available, write_batch

POSTS = "symbol string, has_text boolean, likes long, retweets long, replies long, quotes long, positive double, neutral double, negative double, day date"


def daily_social_stream(spark: SparkSession, source_dir: str, state_dir: str, lexicon: DataFrame,
                        files_per_batch: int = 1) -> DataFrame:
    """Keeps the per-(symbol, day) post roll-up current over landed post files; returns the current table.

    Each batch's posts are cleaned and scored once and stored by month,
    without their texts.  The (symbol, day) keys of the batch are then
    recomputed exactly from the stored posts of those months alone.
    """
    scored_posts = os.path.join(state_dir, "scored_posts")
    rollup = os.path.join(state_dir, "rollup")
    stream = spark.readStream.schema(RAW_POSTS).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        posts = clean_posts(batch).withColumn("has_text", F.col("text").isNotNull())
        carry = ["symbol", "ts", "has_text", "likes", "retweets", "replies", "quotes"]
        scored = sent.score_texts(posts, "text", lexicon, carry=carry).withColumn("day", F.to_date("ts"))
        names = [x.split()[0] for x in POSTS.split(", ")]
        write_batch(scored.select(*names), scored_posts, batch_id, by_month=True)
        ss = batch.sparkSession
        touched = read_writes(ss, scored_posts, [batch_id], POSTS).select("symbol", "day").distinct()
        stored = read_months(ss, scored_posts, POSTS, touched, before=batch_id + 1)
        rolled = sent.daily_social(stored.join(touched, ["symbol", "day"], "left_semi").withColumn("ts", F.col("day").cast("timestamp_ntz")))
        write_batch(rolled, rollup, batch_id)

    run_available(stream, handle, os.path.join(state_dir, "checkpoint"), "daily_social")
    return current(read_writes(spark, rollup), ["symbol", "day"])
