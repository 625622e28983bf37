"""Panel windows: per-symbol, time-ordered row frames.

A panel is keyed by ``(symbol, ts)``.  Windows and horizons count *rows* of a
symbol, not calendar days.  Every frame here is partitioned by the symbol,
so a single hash exchange and sort serve all the indicator columns that are
added in one ``select``: Catalyst groups window expressions sharing a
specification into one ``Window`` operator over one sorted partition.

Frame notation ``n/m``: the last ``n`` rows, current included, yielding null
unless at least ``m`` of the inputs are non-null; "full" means ``m = n``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barsense.functions.numeric import col_of

KEY = "symbol"
TIME = "ts"


def by_symbol(key: str = KEY, time: str = TIME) -> WindowSpec:
    return Window.partitionBy(key).orderBy(time)


def trailing(n: int, key: str = KEY, time: str = TIME) -> WindowSpec:
    """The last ``n`` rows of the symbol, current row included."""
    return by_symbol(key, time).rowsBetween(-(n - 1), Window.currentRow)


def rolling(
    agg: Callable[[Column], Column],
    x: Column | str,
    n: int,
    min_periods: int | None = None,
    key: str = KEY,
    time: str = TIME,
) -> Column:
    """``agg(x)`` over an ``n/min_periods`` frame (``min_periods`` defaults to full)."""
    m = n if min_periods is None else min_periods
    w = trailing(n, key, time)
    c = col_of(x)
    return F.when(F.count(c).over(w) >= F.lit(m), agg(c).over(w))


def rolling_mean(x, n, min_periods=None, key=KEY, time=TIME) -> Column:
    return rolling(F.avg, x, n, min_periods, key, time)


def rolling_std(x, n, min_periods=None, key=KEY, time=TIME) -> Column:
    """Sample standard deviation; null with fewer than two values."""
    m = max(2, n if min_periods is None else min_periods)
    return rolling(F.stddev_samp, x, n, m, key, time)


def rolling_sum(x, n, min_periods=None, key=KEY, time=TIME) -> Column:
    return rolling(F.sum, x, n, min_periods, key, time)


def rolling_min(x, n, min_periods=None, key=KEY, time=TIME) -> Column:
    return rolling(F.min, x, n, min_periods, key, time)


def rolling_max(x, n, min_periods=None, key=KEY, time=TIME) -> Column:
    return rolling(F.max, x, n, min_periods, key, time)


def lag(x: Column | str, k: int = 1, key: str = KEY, time: str = TIME) -> Column:
    return F.lag(col_of(x), k).over(by_symbol(key, time))


def lead(x: Column | str, k: int = 1, key: str = KEY, time: str = TIME) -> Column:
    return F.lead(col_of(x), k).over(by_symbol(key, time))


def row_index(key: str = KEY, time: str = TIME) -> Column:
    """1-based position of the row within its symbol."""
    return F.row_number().over(by_symbol(key, time))


def forward_fill(df: DataFrame, cols: list[str], default=None, key: str = KEY, time: str = TIME) -> DataFrame:
    """Each null takes the latest earlier non-null value of its column within the symbol, then ``default``."""
    w = by_symbol(key, time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = {}
    for c in cols:
        filled = F.last(F.col(c), ignorenulls=True).over(w)
        if default is not None:
            filled = F.coalesce(filled, F.lit(default))
        out[c] = filled.cast(df.schema[c].dataType)
    return df.withColumns(out)


def backward_fill(df: DataFrame, cols: list[str], default=None, key: str = KEY, time: str = TIME) -> DataFrame:
    """Each null takes the earliest later non-null value of its column within the symbol, then ``default``.

    This looks ahead in time; it reproduces a warm-up fill some callers rely on.
    The rows are read from the last to the first, so that each value is carried
    on once; a frame that ends at the last row would be read again for every row.
    """
    w = Window.partitionBy(key).orderBy(F.desc(time)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = {}
    for c in cols:
        filled = F.last(F.col(c), ignorenulls=True).over(w)
        if default is not None:
            filled = F.coalesce(filled, F.lit(default))
        out[c] = filled.cast(df.schema[c].dataType)
    return df.withColumns(out)


class ColumnTypesDifferError(ValueError):
    """Tables to be combined give one column different types."""


def union_panels(tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of all ``tables`` (by name), columns matched by name; a column that a table lacks is null in its rows.

    Columns come in the order in which they first appear.  A column whose
    type differs between tables raises :class:`ColumnTypesDifferError`, which
    lists every such column with each table's type.
    """
    types: dict[str, dict[str, list[str]]] = {}
    for name, table in tables.items():
        for column, kind in table.dtypes:
            types.setdefault(column, {}).setdefault(kind, []).append(name)
    clashes = [
        f"{column}: " + ", ".join(f"{kind} in {' and '.join(names)}" for kind, names in kinds.items()) for column, kinds in types.items() if len(kinds) > 1
    ]
    if clashes:
        raise ColumnTypesDifferError("; ".join(clashes))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables.values())
