"""Lexicon sentiment scoring and daily sentiment roll-ups.

Scoring is a join, not a per-row library call: each text is cleaned and
tokenised with native expressions, its tokens are exploded and joined to the
lexicon (broadcast when its size is checked to be small), and the token
scores are summed back per text.  The per-text aggregation collapses each
text's tokens inside the task that exploded them (partial aggregation), so
the shuffle carries one short row per text, never the tokens or the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsense.functions.numeric import round_half_up, safe_div
from barsense.functions.text import NEGATION_FACTOR, clean_text, negated_tokens, negator_flags, tokens
from barsense.functions.timeparse import utc_day
from barsense.operators.joins import join_small
from barsense.sources.store import new_output_dir, write_table

# Finance words whose valence replaces the base lexicon's (word, valence), by valence.
FINANCE_VALENCE = [
    ("surge", 2.5),
    ("amazing", 2.0), ("bull", 2.0), ("excellent", 2.0), ("profit", 2.0), ("rally", 2.0), ("soar", 2.0),
    ("gain", 1.5), ("growth", 1.5), ("positive", 1.5),
    ("good", 1.0), ("high", 1.0), ("strong", 1.0), ("up", 1.0),
    ("bad", -1.0), ("down", -1.0), ("low", -1.0), ("weak", -1.0),
    ("decline", -1.5), ("loss", -1.5), ("negative", -1.5),
    ("awful", -2.0), ("bear", -2.0), ("terrible", -2.0), ("tumble", -2.0),
    ("plunge", -2.5),
    ("crash", -3.0),
]

# Constant in the compound normalisation S / sqrt(S^2 + alpha).
COMPOUND_ALPHA = 15.0

SCORE_COLUMNS = ["polarity", "subjectivity", "compound", "positive", "negative", "neutral"]
LEXICON_MAX_BROADCAST_ROWS = 1_000_000


def prepare_lexicon(spark: SparkSession, lexicon: DataFrame, overrides=FINANCE_VALENCE) -> DataFrame:
    """One row per lower-cased, trimmed word: override or mean lexicon valence, mean polarity and subjectivity.

    Repeated entries of a word are averaged ignoring nulls; override words
    take their fixed valence whether or not the lexicon lists them.
    """
    base = lexicon.select(
        F.lower(F.trim("word")).alias("tok"), "valence", "polarity", "subjectivity"
    ).groupBy("tok").agg(
        F.avg("valence").alias("lex_valence"),
        F.avg("polarity").alias("tok_polarity"),
        F.avg("subjectivity").alias("tok_subjectivity"),
    )
    ovr = spark.createDataFrame(list(overrides), "tok string, override double")
    merged = base.join(ovr, "tok", "full_outer")
    return merged.select(
        "tok",
        F.coalesce("override", "lex_valence", F.lit(0.0)).alias("tok_valence"),
        "tok_polarity",
        "tok_subjectivity",
    )


def token_scores(texts: DataFrame, text_col: str, lexicon: DataFrame, id_col: str, carry: list[str]) -> DataFrame:
    """One row per ``id_col`` with the six scores of its text, plus ``carry`` columns taken from the row.

    ``id_col`` must identify rows of ``texts``.  Texts without tokens keep a
    row (``explode_outer``) and score zero.  Texts are scored where they are
    read; only a short row per text is shuffled.
    """
    # The token array is materialised as a column first: the negation lambda
    # looks back into it, and must not re-run the cleaning per token.
    arr = texts.select(id_col, *carry, tokens(clean_text(F.col(text_col))).alias("_toks"))
    arr = arr.withColumn("_negs", negator_flags(F.col("_toks")))
    toks = arr.select(id_col, *carry, F.explode_outer(negated_tokens(F.col("_toks"), F.col("_negs"))).alias("_t")).select(
        id_col, *carry, F.col("_t.tok").alias("tok"), F.col("_t.negated").alias("negated")
    )
    scored = join_small(toks, lexicon, on="tok", how="left", max_rows=LEXICON_MAX_BROADCAST_ROWS)
    base = F.when(F.col("tok").isNull(), F.lit(None).cast("double")).otherwise(F.coalesce("tok_valence", F.lit(0.0)))
    v = F.when(F.col("negated") & (base != 0), base * F.lit(NEGATION_FACTOR)).otherwise(base)
    scored = scored.withColumn("_v", v)
    # the carried columns follow from the id; as keys they allow a hash aggregate where values of text type would need a sort
    agg = scored.groupBy(id_col, *carry).agg(
        F.count("_v").alias("_n"),
        F.sum("_v").alias("_s"),
        F.sum(F.when(F.col("_v") > 0, F.col("_v") + 1.0).otherwise(0.0)).alias("_p"),
        F.sum(F.when(F.col("_v") < 0, F.lit(1.0) - F.col("_v")).otherwise(0.0)).alias("_q"),
        F.count(F.when(F.col("_v") == 0, True)).alias("_z"),
        F.avg("tok_polarity").alias("_pol"),
        F.avg("tok_subjectivity").alias("_sub"),
    )
    total = F.col("_p") + F.col("_q") + F.col("_z")
    has = F.col("_n") > 0
    zero = F.lit(0.0)
    return agg.select(
        id_col,
        *carry,
        F.coalesce(F.col("_pol"), zero).alias("polarity"),
        F.coalesce(F.col("_sub"), zero).alias("subjectivity"),
        F.when(has, F.col("_s") / F.sqrt(F.col("_s") * F.col("_s") + F.lit(COMPOUND_ALPHA))).otherwise(zero).alias("compound"),
        F.when(has, F.col("_p") / total).otherwise(zero).alias("positive"),
        F.when(has, F.col("_q") / total).otherwise(zero).alias("negative"),
        F.when(has, F.col("_z") / total).otherwise(zero).alias("neutral"),
    )


def score_texts(df: DataFrame, text_col: str, lexicon: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Adds the six scores and ``combined_polarity = (polarity + compound) / 2`` to every row.

    With ``carry`` the output keeps only those columns (they ride along the
    per-text aggregation and no join back is needed); without it every input
    column is kept by joining the scores back on a row id, which is written
    out first: a second run of ``df`` could number its rows otherwise.
    """
    rid = "_rid"
    with_id = df.withColumn(rid, F.monotonically_increasing_id())
    if carry is not None:
        out = token_scores(with_id, text_col, lexicon, rid, carry)
        return out.withColumn("combined_polarity", (F.col("polarity") + F.col("compound")) / 2).drop(rid)
    with_id = write_table(with_id, new_output_dir(df.sparkSession, "numbered_texts"))
    scores = token_scores(with_id, text_col, lexicon, rid, [])
    out = with_id.join(scores, rid, "inner").drop(rid)
    return out.withColumn("combined_polarity", (F.col("polarity") + F.col("compound")) / 2)


# --------------------------------------------------------------------------- daily roll-ups

SOCIAL_SUMS = ["likes", "retweets", "replies", "quotes"]
SOCIAL_COLUMNS = [
    "news_count", "likes", "retweets", "replies", "quotes",
    "positive_mean", "positive_std", "neutral_mean", "neutral_std", "negative_mean", "negative_std",
]


def daily_social(scored: DataFrame) -> DataFrame:
    """Per symbol and calendar day: non-null text count, engagement sums (0 if all null), score means and sample stds."""
    g = scored.withColumn("day", F.to_date("ts")).groupBy("symbol", "day")
    present = F.col("has_text") if "has_text" in scored.columns else F.col("text").isNotNull()
    aggs = [F.count(F.when(present, True)).alias("news_count")]
    aggs += [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in SOCIAL_SUMS]
    for s in ("positive", "neutral", "negative"):
        aggs += [F.avg(s).alias(f"{s}_mean"), F.stddev_samp(s).alias(f"{s}_std")]
    return g.agg(*aggs)


SUMMARY_SCORES = ["polarity", "subjectivity", "compound", "positive", "negative", "neutral", "combined_polarity"]


def daily_summary(scored: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per calendar day (and ``keys``): mean and sample std of seven scores, post count, engagement sums; 4 dp."""
    aggs = [F.count(F.lit(1)).alias("post_count")]
    for s in SUMMARY_SCORES:
        aggs += [round_half_up(F.avg(s), 4).alias(f"{s}_mean"), round_half_up(F.stddev_samp(s), 4).alias(f"{s}_std")]
    aggs += [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(f"{c}_sum") for c in SOCIAL_SUMS]
    return scored.withColumn("day", F.to_date("ts")).groupBy(*keys, "day").agg(*aggs)


def sentiment_insights(daily: DataFrame) -> DataFrame:
    """One row summarising a daily series: days, mean and std, best and worst day, day shares, mean engagement."""
    c = F.col("combined_polarity_mean")
    n = F.count(F.lit(1))
    return daily.agg(
        n.alias("total_days"),
        F.avg(c).alias("avg_sentiment"),
        F.stddev_samp(c).alias("sentiment_std"),
        F.max_by("day", F.struct(c, -F.unix_date("day"))).alias("most_positive_day"),
        F.min_by("day", F.struct(c, F.unix_date("day"))).alias("most_negative_day"),
        (F.count(F.when(c > 0, True)) / n).alias("positive_days_ratio"),
        (F.count(F.when(c < 0, True)) / n).alias("negative_days_ratio"),
        (F.count(F.when(c == 0, True)) / n).alias("neutral_days_ratio"),
        F.avg(F.col("likes_sum") + F.col("retweets_sum") + F.col("replies_sum")).alias("avg_engagement"),
    )


def sentiment_features(daily: DataFrame, look_ahead: bool = False) -> DataFrame:
    """Model features of a daily sentiment series ordered by day.

    Momentum and acceleration, full-frame 7-day std and 7/30-day means,
    engagement (likes + retweets + replies), engagement weighting against the
    running maximum engagement, and extreme-day flags; nulls then take the
    latest earlier value, then 0.  ``look_ahead`` weights by the maximum over
    the whole series instead of the running one.
    """
    w = Window.orderBy("day")
    c = F.col("combined_polarity_mean")
    out = daily.select("day", c, (F.col("likes_sum") + F.col("retweets_sum") + F.col("replies_sum")).alias("engagement"))
    out = out.withColumn("sentiment_momentum", c - F.lag(c, 1).over(w))

    def frame(n: int):
        return w.rowsBetween(-(n - 1), 0)

    max_w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing if look_ahead else 0)
    out = out.withColumns(
        {
            "sentiment_acceleration": F.col("sentiment_momentum") - F.lag("sentiment_momentum", 1).over(w),
            "sentiment_volatility": F.when(F.count(c).over(frame(7)) == 7, F.stddev_samp(c).over(frame(7))),
            "sentiment_trend_7d": F.when(F.count(c).over(frame(7)) == 7, F.avg(c).over(frame(7))),
            "sentiment_trend_30d": F.when(F.count(c).over(frame(30)) == 30, F.avg(c).over(frame(30))),
            "weighted_sentiment": safe_div(c * F.col("engagement"), F.max("engagement").over(max_w)),
            "extreme_positive": (F.coalesce(c > 0.5, F.lit(False))).cast("int"),
            "extreme_negative": (F.coalesce(c < -0.5, F.lit(False))).cast("int"),
        }
    )
    fill_w = w.rowsBetween(Window.unboundedPreceding, 0)
    fill = ["combined_polarity_mean", "sentiment_momentum", "sentiment_acceleration", "sentiment_volatility",
            "sentiment_trend_7d", "sentiment_trend_30d", "weighted_sentiment"]
    out = out.withColumns({k: F.coalesce(F.last(k, ignorenulls=True).over(fill_w), F.lit(0.0)) for k in fill})
    out = out.withColumn("engagement", F.coalesce(F.last("engagement", ignorenulls=True).over(fill_w), F.lit(0)).cast("bigint"))
    return out.select("day", *fill[:6], "engagement", "weighted_sentiment", "extreme_positive", "extreme_negative")


# --------------------------------------------------------------------------- headlines and snapshots

SNAPSHOT_COLUMNS = ["positive_mean", "negative_mean", "neutral_mean", "news_count", "news_count_7d_avg", "news_count_30d_avg"]


def first_fetch(headlines: DataFrame) -> DataFrame:
    """One row per ``headline_id``: its earliest-fetched row."""
    best = headlines.groupBy("headline_id").agg(
        F.min(F.struct("fetched_at", "published_at", "symbol", "title")).alias("_h")
    )
    return best.select(
        "headline_id",
        F.col("_h.symbol").alias("symbol"),
        F.col("_h.published_at").alias("published_at"),
        F.col("_h.fetched_at").alias("fetched_at"),
        F.col("_h.title").alias("title"),
    )


def has_title(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def headline_sentiment_as_of(headlines: DataFrame, lexicon: DataFrame, symbols: DataFrame, first_day, last_day,
                             window_days: int = 7, limit: int = 20, stored: DataFrame | None = None) -> DataFrame:
    """Snapshot values per (symbol, day) for every symbol in ``symbols`` and day from ``first_day`` to ``last_day``.

    The (symbol, day) keys in ``stored`` are left out before any title is ranked or scored.

    A day's titles are those published on the ``window_days`` UTC days ending
    on it; the ``limit`` newest (ties: greater id) are taken, then null or
    empty titles are skipped and the rest scored.  Means are rounded to 4 dp;
    the three counts all equal the number of scored titles.  No titles give
    0, 0, 1 and counts 0.

    Each headline is assigned to the (at most ``window_days``) wanted days
    whose window holds it and ranked there; its days are then gathered, and
    it is scored once for all of them.
    """
    lo, hi = F.to_date(F.lit(str(first_day))), F.to_date(F.lit(str(last_day)))
    keys = symbols.select("symbol").distinct().withColumn("day", F.explode(F.sequence(lo, hi)))
    if stored is not None:
        keys = keys.join(stored, ["symbol", "day"], "left_anti")
    h = first_fetch(headlines).withColumn("pub_day", utc_day("published_at"))
    h = h.where((F.col("pub_day") >= F.date_sub(lo, window_days - 1)) & (F.col("pub_day") <= hi))
    h = h.withColumn("day", F.explode(F.sequence(F.greatest("pub_day", lo), F.least(F.date_add("pub_day", window_days - 1), hi))))
    h = h.join(keys, ["symbol", "day"], "left_semi")
    w = Window.partitionBy("symbol", "day").orderBy(F.col("published_at").desc(), F.col("headline_id").desc())
    top = h.withColumn("_rank", F.row_number().over(w)).where((F.col("_rank") <= limit) & has_title(F.col("title")))
    titles = top.groupBy("headline_id", "symbol", "title").agg(F.collect_list("day").alias("days"))
    scored = score_texts(titles, "title", lexicon, carry=["symbol", "days"]).withColumn("day", F.explode("days"))
    agg = scored.groupBy("symbol", "day").agg(
        round_half_up(F.avg("positive"), 4).alias("positive_mean"),
        round_half_up(F.avg("negative"), 4).alias("negative_mean"),
        round_half_up(F.avg("neutral"), 4).alias("neutral_mean"),
        F.count(F.lit(1)).alias("news_count"),
    )
    out = keys.join(agg, ["symbol", "day"], "left")
    n = F.coalesce(F.col("news_count"), F.lit(0)).cast("bigint")
    return out.select(
        "symbol",
        "day",
        F.coalesce("positive_mean", F.lit(0.0)).alias("positive_mean"),
        F.coalesce("negative_mean", F.lit(0.0)).alias("negative_mean"),
        F.coalesce("neutral_mean", F.lit(1.0)).alias("neutral_mean"),
        n.alias("news_count"),
        n.cast("double").alias("news_count_7d_avg"),
        n.cast("double").alias("news_count_30d_avg"),
    )


def valid_snapshots(cache: DataFrame) -> DataFrame:
    """One row per stored (symbol, day): the earliest-written entry."""
    best = cache.groupBy("symbol", "day").agg(F.min_by(F.struct(*SNAPSHOT_COLUMNS, "written_at"), F.col("written_at")).alias("_s"))
    return best.select("symbol", "day", *[F.col(f"_s.{c}").alias(c) for c in SNAPSHOT_COLUMNS], F.col("_s.written_at").alias("written_at"))


# Values a bar gets when its symbol has no stored snapshot (or a stored value is null).
SNAPSHOT_DEFAULTS = {
    "positive_mean": 0.0,
    "negative_mean": 0.0,
    "neutral_mean": 1.0,
    "news_count": 1,
    "news_count_7d_avg": 1.0,
    "news_count_30d_avg": 1.0,
}


def attach_snapshot(bars: DataFrame, cache: DataFrame, max_symbols: int = 1_000_000) -> DataFrame:
    """Puts each symbol's latest valid snapshot on all its bars, with fixed defaults."""
    valid = valid_snapshots(cache)
    latest = valid.groupBy("symbol").agg(F.max_by(F.struct(*SNAPSHOT_COLUMNS), F.col("day")).alias("_s"))
    latest = latest.select("symbol", *[F.col(f"_s.{c}").alias(c) for c in SNAPSHOT_COLUMNS])
    out = join_small(bars, latest, on="symbol", how="left", max_rows=max_symbols)
    return out.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v)).cast("bigint" if c == "news_count" else "double") for c, v in SNAPSHOT_DEFAULTS.items()}
    )
