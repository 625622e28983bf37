"""Jobs over posts and headlines: scoring, daily roll-ups, the clean panel and sentiment snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsense.functions.text import clean_text
from barsense.operators import profile as prof
from barsense.operators import sentiment as sent
from barsense.operators.panel import forward_fill, rolling_mean
from barsense.plans import inputs
from barsense.sources.landed import BAR_COLUMNS
from barsense.sources.store import new_output_dir, write_table

POST_KEYS = ["post_id", "symbol", "ts"]
ACTIVITY = ["news_count", "likes", "retweets", "replies", "quotes"]
PANEL_COLUMNS = BAR_COLUMNS + sent.SOCIAL_COLUMNS + [f"{c}_{w}_avg" for c in ACTIVITY for w in ("7d", "30d")]


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return sent.prepare_lexicon(spark, inputs.table(spark, data_dir, "lexicon"))


def clean_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post with its text normalised for scoring."""
    p = inputs.posts(spark, data_dir)
    return p.select(*POST_KEYS, "text", clean_text(F.col("text")).alias("clean_text"))


def _scored_posts(spark, data_dir, carry=None) -> DataFrame:
    p = inputs.posts(spark, data_dir)
    return sent.score_texts(p, "text", lexicon(spark, data_dir), carry=carry)


def score_valence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound score and positive, negative and neutral shares of each post."""
    s = _scored_posts(spark, data_dir, carry=POST_KEYS)
    return s.select(*POST_KEYS, "compound", "positive", "negative", "neutral")


def score_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity and subjectivity of each post: means over its lexicon-matched words."""
    s = _scored_posts(spark, data_dir, carry=POST_KEYS)
    return s.select(*POST_KEYS, "polarity", "subjectivity")


def scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post with its columns and the seven sentiment scores (lazy, not written)."""
    s = _scored_posts(spark, data_dir)
    return s.select("post_id", "symbol", "ts", "text", "likes", "retweets", "replies", "quotes",
                    *sent.SCORE_COLUMNS, "combined_polarity")


def score_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Adds all seven sentiment scores to every post and writes the scored posts table."""
    return write_table(scored_posts(spark, data_dir), new_output_dir(spark, "scored_posts", out_dir))


def score_by_day(posts: DataFrame, lex: DataFrame) -> DataFrame:
    """Clean posts scored and rolled up per symbol and day."""
    carry = ["symbol", "ts", "has_text", "likes", "retweets", "replies", "quotes"]
    return sent.daily_social(sent.score_texts(posts.withColumn("has_text", F.col("text").isNotNull()), "text", lex, carry=carry))


def _daily_social(spark, data_dir) -> DataFrame:
    return score_by_day(inputs.posts(spark, data_dir), lexicon(spark, data_dir))


def stored_daily_social(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily roll-up of all posts, written to the shared folder: what reads it twice doesn't score the posts twice."""
    return write_table(_daily_social(spark, data_dir), new_output_dir(spark, "daily_social"))


def daily_social_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and calendar day: post counts, engagement sums, sentiment means and deviations."""
    return _daily_social(spark, data_dir).select("symbol", "day", *sent.SOCIAL_COLUMNS)


def clean_panel(bars: DataFrame, daily: DataFrame) -> DataFrame:
    """Aligns daily social activity to bars and derives activity averages.

    Keeps the bars of symbols that have posts; joins social columns on
    (symbol, date of the bar); fills each null social value from the latest
    earlier one of the same symbol; adds full 7- and 30-row means of the
    activity counts.  Both sides are hash-partitioned by symbol once, so the
    join on (symbol, day) and the per-symbol windows run without another
    exchange.  ``daily`` is read twice, so it should be a stored table.
    """
    daily_p = daily.repartition("symbol")
    with_posts = bars.join(daily_p.select("symbol").distinct(), "symbol", "left_semi")
    b = with_posts.repartition("symbol").withColumn("day", F.to_date("ts"))
    return fill_activity(b.join(daily_p, ["symbol", "day"], "left").drop("day"))


def fill_activity(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Panel rows with each social value carried forward within its symbol, and the activity averages of those values.

    ``keep`` names further columns to return.
    """
    filled = forward_fill(rows, sent.SOCIAL_COLUMNS)
    avgs = {f"{c}_{w}_avg": rolling_mean(c, n) for c in ACTIVITY for w, n in (("7d", 7), ("30d", 30))}
    return filled.withColumns(avgs).select(*PANEL_COLUMNS, *(keep or []))


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned daily panel, written to the shared folder.

    Feature jobs stack dozens of window layers on it; starting them from a
    written panel keeps their plans (and planning time) small, makes the
    scoring and join work run once and lets each job read only its columns.
    """
    return write_table(clean_panel(inputs.bars(spark, data_dir), stored_daily_social(spark, data_dir)), new_output_dir(spark, "panel"))


def panel_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct symbols of the cleaned panel: bar symbols that have at least one post.

    Every post whose time parses lands in the daily roll-up, so this needs
    no scoring: two distinct-symbol scans and a semi join.
    """
    b = inputs.bars(spark, data_dir).select("symbol").distinct()
    p = inputs.posts(spark, data_dir).select("symbol").distinct()
    return b.join(p, "symbol", "left_semi")


def build_clean_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw bars and posts to the cleaned daily panel, with its intermediate tables and quality reports.

    Writes, each to a new folder: the scored posts (positive, neutral and
    negative kept), the merged panel, its null-share and degenerate-column
    reports, and the final cleaned panel, which is returned.
    """
    root = new_output_dir(spark, "clean_panel", out_dir)
    lex = lexicon(spark, data_dir)
    p = inputs.posts(spark, data_dir).withColumn("has_text", F.col("text").isNotNull())
    carry = ["post_id", "symbol", "ts", "has_text", "likes", "retweets", "replies", "quotes"]
    scored = sent.score_texts(p, "text", lex, carry=carry).select(*carry, "positive", "neutral", "negative")
    scored = write_table(scored, f"{root}/scored_posts")
    merged = write_table(clean_panel(inputs.bars(spark, data_dir), sent.daily_social(scored)), f"{root}/merged_panel")
    write_table(prof.null_profile(merged), f"{root}/null_profile")
    write_table(prof.degenerate_columns(merged), f"{root}/degenerate_columns")
    return write_table(merged, f"{root}/final_panel")


def daily_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar day across all symbols: means and deviations of seven scores, count and engagement sums."""
    p = inputs.posts(spark, data_dir)
    carry = ["ts", "likes", "retweets", "replies", "quotes"]
    scored = sent.score_texts(p, "text", lexicon(spark, data_dir), carry=carry)
    return sent.daily_summary(scored)


def sentiment_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the daily sentiment series."""
    return sent.sentiment_insights(daily_sentiment_summary(spark, data_dir))


def sentiment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features of the daily sentiment series.

    The series has one row per calendar day, so its window runs over a
    table bounded by the calendar, not by the number of posts.
    """
    return sent.sentiment_features(daily_sentiment_summary(spark, data_dir))


def headline_sentiment(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2024, 12, 31),
                       days: int = 7, limit: int = 20) -> DataFrame:
    """Each bar symbol's news sentiment as of a day from its newest titles, with neutral defaults."""
    h = inputs.table(spark, data_dir, "headlines")
    symbols = inputs.bars(spark, data_dir).select("symbol").distinct()
    out = sent.headline_sentiment_as_of(h, lexicon(spark, data_dir), symbols, as_of, as_of, days, limit)
    return out.select("symbol", *sent.SNAPSHOT_COLUMNS)


def attach_snapshot_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar with its symbol's latest stored news-sentiment snapshot, or fixed defaults."""
    b = inputs.bars(spark, data_dir)
    cache = inputs.table(spark, data_dir, "sentiment_cache")
    return sent.attach_snapshot(b, cache).select(*BAR_COLUMNS, *sent.SNAPSHOT_COLUMNS)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, symbols, distinct times, time range, missing cells and duplicate rows of raw bars and posts."""
    b = inputs.table(spark, data_dir, "bars")
    p = inputs.table(spark, data_dir, "posts")
    return prof.table_profile(b, "bars").unionByName(prof.table_profile(p, "posts"))


def approx_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`dataset_profile` with sketch-based distinct counts (no distinct shuffle)."""
    b = inputs.table(spark, data_dir, "bars")
    p = inputs.table(spark, data_dir, "posts")
    return prof.table_profile(b, "bars", approximate=True).unionByName(
        prof.table_profile(p, "posts", approximate=True)
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent missing per column of the cleaned panel, by column group."""
    return prof.null_profile(panel(spark, data_dir))


def degenerate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-zero and near-constant columns of the cleaned panel."""
    return prof.degenerate_columns(panel(spark, data_dir))
