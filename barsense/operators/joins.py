"""Join strategy helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsense.operators.ranges import running


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left", max_rows: int = 1_000_000) -> DataFrame:
    """Join ``big`` with a side expected to be small, broadcasting it only when its size is checked.

    The small side is counted first; within ``max_rows`` it is broadcast (no
    shuffle of ``big``), beyond it the join is left to the planner, which
    shuffles both sides (sort-merge) and lets adaptive execution handle skew.
    """
    n = small.count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on, how)


def asof_latest(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, value: str,
                strict: bool = False, tie: str | None = None, out: str = "_asof") -> DataFrame:
    """For each ``left`` row, the struct column ``value`` of the newest ``right`` row of the same key at or before
    (``strict``: strictly before) its time.

    Both sides are sorted together by key and time, and the newest right-hand
    value is carried forward, with no pairwise comparison.  The rows are cut
    into ranges that hand this value on, so a key may hold any share of them.
    At equal times right rows come before left rows (or after, when
    ``strict``); of tied right rows the one with the greatest ``tie`` counts.
    """
    before = left.select(
        F.col(key).alias("_k"), F.col(left_time).alias("_t"), F.lit(1).alias("_side"), F.lit(None).cast("long").alias("_tie"),
        F.struct(*left.columns).alias("_l"),
    )
    after = right.select(
        F.col(key).alias("_k"), F.col(right_time).alias("_t"), F.lit(2 if strict else 0).alias("_side"),
        (F.col(tie).cast("long") if tie else F.lit(None).cast("long")).alias("_tie"), F.col(value).alias("_r"),
    )
    both = before.unionByName(after, allowMissingColumns=True)
    carried = running(both, ["_k"], ["_t", "_side", "_tie"], {out: ("last", F.col("_r"))})
    return carried.where(F.col("_side") == 1).select("_l.*", out)
