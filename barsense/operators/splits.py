"""Time-ordered splits and validation folds.

Rows are numbered globally in time order without a single-partition window:
counts per timestamp (one row per distinct time, bounded by the calendar)
are turned into running offsets, and each row adds its position among the
rows of its own timestamp (a partition bounded by the number of symbols).
Fold definitions are small ``(fold, role, lo, hi)`` range tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsense.operators.joins import join_small


def chronological_index(df: DataFrame, time: str = "ts", tie: str = "symbol", max_times: int = 10_000_000) -> DataFrame:
    """Adds ``row_idx`` = 0..N-1 in order of ``time``, then ``tie``, and ``_n`` = N."""
    per_time = df.groupBy(time).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.orderBy(time)
    offsets = per_time.select(
        time,
        (F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_c")).alias("_off"),
        F.sum("_c").over(Window.partitionBy(F.lit(1))).alias("_n"),
    )
    out = join_small(df, offsets, on=time, how="inner", max_rows=max_times)
    within = F.row_number().over(Window.partitionBy(time).orderBy(tie)) - 1
    return out.withColumn("row_idx", (F.col("_off") + within).cast("bigint")).drop("_off")


def chronological_split(df: DataFrame, fraction: float = 0.8, gap: int = 0) -> DataFrame:
    """``row_idx`` in time order; the first ``floor(fraction * N)`` rows are 'train', the rest 'test'.

    With ``gap`` the ``gap`` rows after the train block are dropped, so
    labels that look ``gap`` rows ahead do not leak into the test rows.
    """
    idx = chronological_index(df)
    cut = F.floor(F.lit(fraction) * F.col("_n"))
    out = idx.withColumn("split", F.when(F.col("row_idx") < cut, F.lit("train")).otherwise(F.lit("test")))
    if gap:
        out = out.where((F.col("row_idx") < cut) | (F.col("row_idx") >= cut + gap))
    return out.drop("_n")


def _fold_rows(n: DataFrame, k: int, ranges) -> DataFrame:
    """Explodes fold indices 0..k-1 of a one-row table holding ``n`` into ``(fold, role, lo, hi, rows)``."""
    f = n.select(F.col("n"), F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"))
    roles = F.array(*[F.struct(F.lit(role).alias("role"), lo.alias("lo"), hi.alias("hi")) for role, lo, hi in ranges])
    out = f.select(F.col("fold").cast("int"), F.explode(roles).alias("_r"))
    out = out.select("fold", "_r.role", F.col("_r.lo").cast("bigint").alias("lo"), F.col("_r.hi").cast("bigint").alias("hi"))
    return out.withColumn("rows", F.col("hi") - F.col("lo"))


def walk_forward_folds(n: DataFrame, k: int = 5) -> DataFrame:
    """Expanding folds: ``t = N div (k+1)``; fold ``i`` validates ``[s, s+t)``, ``s = N - (k-i) t``, trains ``[0, s)``."""
    t = F.floor(F.col("n") / (k + 1))
    s = F.col("n") - (F.lit(k) - F.col("fold")) * t
    return _fold_rows(n, k, [("train", F.lit(0), s), ("validate", s, s + t)])


def embargoed_folds(n: DataFrame, k: int = 5, embargo: int = 5) -> DataFrame:
    """``f = N div k``: fold ``i`` tests ``[i f, (i+1) f)`` and trains ``[0, i f - embargo)``; untrained folds dropped."""
    f = F.floor(F.col("n") / k)
    lo = F.col("fold") * f
    rows = _fold_rows(n, k, [("train", F.lit(0), lo - embargo), ("test", lo, lo + f)])
    ok = rows.where((F.col("role") == "train") & (F.col("rows") > 0)).select("fold")
    return rows.join(ok, "fold", "left_semi")


def purged_folds(n: DataFrame, k: int = 5, purge: int = 5, embargo: int = 5) -> DataFrame:
    """Walk-forward folds training on ``idx < s - 1 - purge`` and validating on ``s + embargo < idx < s + t``."""
    t = F.floor(F.col("n") / (k + 1))
    s = F.col("n") - (F.lit(k) - F.col("fold")) * t
    rows = _fold_rows(n, k, [("train", F.lit(0), s - 1 - purge), ("validate", s + embargo + 1, s + t)])
    bad = rows.where(F.col("rows") <= 0).select("fold")
    return rows.join(bad, "fold", "left_anti")


def rows_in_fold(indexed: DataFrame, folds: DataFrame, fold: int, role: str) -> DataFrame:
    """Rows of ``indexed`` whose ``row_idx`` lies in the range of ``(fold, role)`` (a range join to one small row)."""
    r = folds.where((F.col("fold") == fold) & (F.col("role") == role)).select("lo", "hi")
    return indexed.join(F.broadcast(r), (F.col("row_idx") >= F.col("lo")) & (F.col("row_idx") < F.col("hi"))).drop("lo", "hi")
