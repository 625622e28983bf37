"""State and results of ``foreachBatch`` sinks, as growing tables with one write per batch."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsense.sources.growing import WriteTakenError, add_write, read_writes


def write_batch(df: DataFrame, table: str, batch_id: int, by_month: bool = False) -> None:
    """Writes a micro-batch's rows, unless an earlier attempt at the same batch has already done so.

    With ``by_month`` the rows are split by the month of their ``day``, which
    later batches can read singly with :func:`read_months`.
    """
    if by_month:
        df = df.withColumn("month", _month()).hint("rebalance", "month")
    with suppress(WriteTakenError):
        add_write(df, table, batch_id, ("month",) if by_month else ())


def _month() -> Column:
    return F.year("day") * 100 + F.month("day")


def read_months(spark: SparkSession, table: str, schema: str, touched: DataFrame, before: int) -> DataFrame:
    """Rows of the writes ``before`` a number, of only those months that have a ``day`` in ``touched``.

    The calendar bounds the number of months; as literals they keep the other months' files unread.
    """
    months = [r[0] for r in touched.select(_month()).distinct().collect()]
    rows = read_writes(spark, table, schema=f"{schema}, month int")
    return rows.where(F.col("write") < before).where(F.col("month").isin(months)).drop("month")


def current(upserts: DataFrame, keys: list[str]) -> DataFrame:
    """The newest upsert of every key."""
    w = Window.partitionBy(*keys).orderBy(F.col("write").desc())
    return upserts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "write")


def run_available(stream: DataFrame, handler, checkpoint: str, name: str, mode: str = "append") -> None:
    """Processes every available input with ``handler(batch_df, batch_id)`` and stops (resumable via ``checkpoint``)."""
    q = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
