"""Jobs that start from a stored clean panel, so that no post is scored again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsense.functions.numeric import safe_div
from barsense.operators import features as feat
from barsense.operators import indicators as ind
from barsense.operators import splits as spl
from barsense.operators.forecast import newest_rows
from barsense.operators.panel import forward_fill, union_panels
from barsense.operators.selection import correlation_ranking, mutual_information
from barsense.operators.sentiment import SOCIAL_COLUMNS
from barsense.plans import inputs, social
from barsense.plans.features import CORRELATION_CANDIDATES
from barsense.plans.history import adjust_for_splits
from barsense.sources.growing import add_write, read_writes, writes
from barsense.sources.store import new_output_dir, write_table
from barsense.sources.tables import read_table, require_columns

KEY = ["symbol", "ts"]
#: Rows in the longest activity average.
LONGEST_AVERAGE = 30


def distinct_panel(panel: DataFrame) -> DataFrame:
    """A panel with NaN as null and one row per (symbol, ts): of repeats, the one with the greatest volume, then close.

    Further ties go by the other columns in table order; nulls are lowest.
    """
    require_columns(panel.columns, (*KEY, "open", "high", "low", "close"), "the stored panel")
    doubles = {f.name for f in panel.schema.fields if f.dataType.typeName() == "double"}
    clean = panel.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) if c in doubles else F.col(c) for c in panel.columns])
    rest = [c for c in panel.columns if c not in KEY]
    order = sorted(rest, key=lambda c: {"volume": 0, "close": 1}.get(c, 2))
    best = clean.groupBy(*KEY).agg(F.max(F.struct(*order)).alias("_row"))
    return best.select(*KEY, *[F.col(f"_row.{c}").alias(c) for c in rest])


def panel_training_rows(panel: DataFrame, root: str) -> DataFrame:
    """A panel's labelled feature rows with their place in time order and split, written below ``root``."""
    labelled = write_table(feat.training_rows(panel, feat.symbol_vocabulary(panel)), f"{root}/labelled")
    return write_table(spl.chronological_split(labelled), f"{root}/training")


def production_features_from_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Features, labels and split of the stored panel's training rows.

    Writes, below one new folder: the features of all panel rows, the
    training table (returned), the walk-forward folds of its train rows, and
    its features ranked by correlation and by mutual information.
    """
    root = new_output_dir(spark, "panel_features", out_dir)
    panel = write_table(distinct_panel(read_table(spark, data_dir, "clean_panel")), f"{root}/panel")
    write_table(feat.production_features(panel, feat.symbol_vocabulary(panel)), f"{root}/features")
    training = panel_training_rows(panel, root)
    train_rows = training.where(F.col("split") == "train").agg(F.count(F.lit(1)).alias("n"))
    write_table(spl.walk_forward_folds(train_rows), f"{root}/folds")
    write_table(correlation_ranking(training, CORRELATION_CANDIDATES, "forward_return"), f"{root}/correlation")
    write_table(mutual_information(training, feat.PRODUCTION_FEATURES, "forward_return", bins=10), f"{root}/mutual_information")
    return training.select(*KEY, *feat.PRODUCTION_FEATURES, "direction", "forward_return", "row_idx", "split")


def new_panel_rows(stored: DataFrame, bars: DataFrame, posts: DataFrame, lex: DataFrame) -> DataFrame:
    """The rows that ``bars`` and ``posts`` add to a stored panel, made as in :func:`social.clean_panel`.

    A stored symbol gets its bars after its newest stored row, any other
    symbol with posts gets all of its bars.  Only posts of those days are
    scored.  What is carried forward or averaged over earlier rows takes
    these from the panel: the newest rows of each symbol go through the same
    windows and are left out again.
    """
    newest = stored.groupBy("symbol").agg(F.max("ts").alias("newest"))
    known = posts.select("symbol").distinct().withColumn("has_posts", F.lit(True))
    fresh = bars.join(newest, "symbol", "left").join(known, "symbol", "left")
    fresh = fresh.filter("ts > newest OR (newest IS NULL AND has_posts)").drop("newest", "has_posts").withColumn("day", F.to_date("ts"))
    wanted = posts.withColumn("day", F.to_date("ts")).join(fresh.select("symbol", "day").distinct(), ["symbol", "day"], "left_semi").drop("day")
    fresh = fresh.join(social.score_by_day(wanted, lex), ["symbol", "day"], "left").drop("day")
    updated = newest.join(fresh.select("symbol").distinct(), "symbol", "left_semi").select("symbol")
    recent = newest_rows(forward_fill(stored.join(updated, "symbol", "left_semi"), SOCIAL_COLUMNS), LONGEST_AVERAGE - 1).drop("rn")
    rows = union_panels({"the stored panel": recent.withColumn("is_new", F.lit(False)), "the new rows": fresh.withColumn("is_new", F.lit(True))})
    return social.fill_activity(rows, keep=["is_new"]).filter("is_new").drop("is_new")


def extend_panel(spark: SparkSession, table: str, bars: DataFrame, posts: DataFrame, lex: DataFrame) -> DataFrame:
    """Append what is new to the panel in the growing table ``table``; returns all its rows, with ``is_new`` for those.

    Stored rows are never written again.  A run that stops before its rows
    are complete leaves the panel as it was; the next run adds them.
    """
    before = writes(spark, table)
    add_write(new_panel_rows(read_writes(spark, table).drop("write"), bars, posts, lex), table, before[-1] + 1)
    return read_writes(spark, table).withColumn("is_new", F.col("write") > before[-1]).drop("write")


def update_clean_panel(spark: SparkSession, data_dir: str, panel_dir: str | None = None) -> DataFrame:
    """The stored clean panel brought up to date with the bars and posts that arrived since.

    ``panel_dir`` is the growing table that holds the panel from run to run;
    if it is empty, it starts with the rows of ``clean_panel``.
    """
    table = panel_dir or new_output_dir(spark, "panel")
    if not writes(spark, table):
        add_write(distinct_panel(read_table(spark, data_dir, "clean_panel")), table, 0)
    updated = extend_panel(spark, table, inputs.bars(spark, data_dir), inputs.posts(spark, data_dir), social.lexicon(spark, data_dir))
    return updated.select(*social.PANEL_COLUMNS, "is_new")


def lead_lag(panel: DataFrame, most: int = 5) -> DataFrame:
    """Correlation of each symbol's daily mood with its price move up to ``most`` rows before and after.

    Mood is the positive minus the negative mean score.  A positive ``lag``
    pairs a row's mood with a later row's move.  The correlation is null
    below three pairs or where one side never changes.  Moods count from the
    symbol's lowest, which keeps differences exact that are tiny beside them.
    """
    w = Window.partitionBy("symbol").orderBy("ts")
    move = safe_div(F.col("close"), F.lag("close").over(w)) - 1
    rows = panel.select("symbol", "ts", (F.col("positive_mean") - F.col("negative_mean")).alias("mood"), move.alias("move"))
    rows = rows.withColumn("mood", F.col("mood") - F.min("mood").over(Window.partitionBy("symbol")))
    lags = range(-most, most + 1)
    rows = rows.select("symbol", "mood", *[F.lead("move", k).over(w).alias(f"move_{k + most}") for k in lags])

    def pair(k: int):
        later = F.col(f"move_{k + most}")
        both = F.col("mood").isNotNull() & later.isNotNull()
        x, y = F.when(both, F.col("mood")), F.when(both, later)
        varied = (F.count(x) >= 3) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        return F.struct(F.lit(k).alias("lag"), F.count(x).alias("pairs"), F.when(varied, correlation).alias("correlation"))

    return rows.groupBy("symbol").agg(F.array(*map(pair, lags)).alias("lags")).select("symbol", F.inline("lags"))


def sentiment_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each symbol's sentiment runs ahead of its price: their correlation five rows either way."""
    return lead_lag(distinct_panel(read_table(spark, data_dir, "clean_panel")))


def mood_portfolios(panel: DataFrame, horizon: int = 3) -> DataFrame:
    """Per time: the mean forward return of the fifth of stocks with the best mood, of that with the worst and of all.

    Mood is the positive minus the negative mean score; differences under
    1e-9 don't count, and of equal moods the first symbol ranks higher.
    Closes are adjusted for splits.  A time needs two stocks with a mood and
    a return.
    """
    moods = panel.select("symbol", "ts", F.round(F.col("positive_mean") - F.col("negative_mean"), 9).alias("mood"))
    returns = ind.forward_targets(adjust_for_splits(panel), horizon=horizon).select("symbol", "ts", "forward_return")
    rows = moods.join(returns, ["symbol", "ts"]).where("mood IS NOT NULL AND forward_return IS NOT NULL")
    at = Window.partitionBy("ts")
    rows = rows.withColumns({"stocks": F.count(F.lit(1)).over(at), "place": F.row_number().over(at.orderBy(F.desc("mood"), "symbol"))})
    rows = rows.where("stocks >= 2").withColumn("picks", F.greatest(F.floor(F.col("stocks") / 5), F.lit(1)))
    gain = F.col("forward_return")
    return rows.groupBy("ts", "stocks", "picks").agg(
        F.avg(F.when(F.col("place") <= F.col("picks"), gain)).alias("top_return"),
        F.avg(F.when(F.col("place") > F.col("stocks") - F.col("picks"), gain)).alias("bottom_return"),
        F.avg(gain).alias("market_return"),
    )


def sentiment_portfolio_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whether mood picks winners, day by day; also writes a summary per year."""
    root = new_output_dir(spark, "mood_portfolios", out_dir)
    days = write_table(mood_portfolios(distinct_panel(read_table(spark, data_dir, "clean_panel"))), f"{root}/days")
    summary = days.groupBy(F.year("ts").alias("year")).agg(
        F.count(F.lit(1)).alias("days"),
        *[F.avg(c).alias(c) for c in ("top_return", "bottom_return", "market_return")],
        F.avg((F.col("top_return") > F.col("market_return")).cast("double")).alias("top_beats_market"),
    )
    write_table(summary, f"{root}/years")
    return days
