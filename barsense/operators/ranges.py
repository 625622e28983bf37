"""Running values over ordered groups that are too long for one task.

A plain window sends a whole group to one task.  Here the rows are cut into
ranges of their sort order, so one group spreads over as many tasks as its
size asks for; what a range needs from the ones before it is a single value
per group, carried on from range to range.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsense.functions.numeric import col_of
from barsense.sources.store import new_output_dir, write_table

#: Each kind of running value: how rows make it, and how an earlier range's value joins a later one's.
KINDS: dict[str, tuple[Callable[[Column], Column], Callable[[Column, Column], Column]]] = {
    "sum": (F.sum, lambda before, here: F.coalesce(before + here, before, here)),
    "xor": (F.bit_xor, lambda before, here: F.coalesce(before.bitwiseXOR(here), before, here)),
    "last": (lambda x: F.last(x, ignorenulls=True), lambda before, here: F.coalesce(here, before)),
}


def same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """The join condition of equal ``columns``, null being equal to null."""
    return reduce(Column.__and__, [left[c].eqNullSafe(right[c]) for c in columns], F.lit(True))


def running(df: DataFrame, group: list[str], order: list[Column | str], values: dict[str, tuple[str, Column]]) -> DataFrame:
    """``df`` with a running value per entry of ``values`` (``name -> (kind, column)``), the current row included.

    Rows run in ``order`` within their ``group``; null is a group like any
    other.  ``kind`` is ``sum``, ``xor`` or ``last`` (the latest value that
    is not null).  Rows that agree in ``group`` and ``order`` stay in one
    range and are taken in any sequence.

    The rows are range-partitioned, given their values within the range and
    written to the shared folder.  Only groups that cross a border carry
    values on: at most two per range, so these are broadcast.
    """
    keys = [f"_order_{i}" for i in range(len(order))]
    ascending = [F.col(k).asc_nulls_first() for k in keys]
    inputs = {f"_in_{name}": column for name, (_, column) in values.items()}
    rows = df.withColumns({**dict(zip(keys, map(col_of, order), strict=True)), **inputs})
    rows = rows.repartitionByRange(*[F.col(g).asc_nulls_first() for g in group], *ascending).withColumn("_range", F.spark_partition_id())

    inside = Window.partitionBy("_range", *group).orderBy(*ascending)
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    here = {name: KINDS[kind][0](F.col(f"_in_{name}")).over(so_far) for name, (kind, _) in values.items()}
    rows = rows.withColumns({**here, "_end": F.lead(F.lit(False), 1, True).over(inside)}).drop(*keys, *inputs)
    rows = write_table(rows, new_output_dir(df.sparkSession, "running"))

    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.filter("_end").select("_range", *group, *values)
    carried = ends.withColumns({name: KINDS[kind][0](F.col(name)).over(earlier) for name, (kind, _) in values.items()})
    crossing = F.row_number().over(Window.partitionBy(*group).orderBy("_range")) > 1
    carried = carried.withColumn("_crossing", crossing).filter("_crossing").drop("_crossing")

    joined = rows.alias("r").join(F.broadcast(carried.alias("c")), same(rows, carried, ["_range", *group]), "left")
    total = {name: KINDS[kind][1](F.col(f"c.{name}"), F.col(f"r.{name}")).alias(name) for name, (kind, _) in values.items()}
    return joined.select(*[total.get(c, F.col(f"r.`{c}`")) for c in rows.columns if c not in ("_range", "_end")])
