"""Tables that grow by whole writes.

A growing table is a Parquet folder with one sub-folder per write,
``write=0``, ``write=1`` and so on.  A write is prepared in ``_attempts``,
which readers ignore, and becomes part of the table by one rename that fails
if the number is taken.  So readers see all rows of a write or none, a run
that stops half-way leaves the table as it was, and of two runs that extend
the same state only one succeeds.  The file system must rename folders
atomically, as HDFS does.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


class WriteTakenError(RuntimeError):
    """Another run has made this write; read the table again before adding to it."""


def writes(spark: SparkSession, table: str) -> list[int]:
    """The numbers of a table's writes, ascending; none if the table doesn't exist yet.

    A folder that holds anything else is not taken for an empty table.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [x.getPath().getName() for x in fs.listStatus(path)] if fs.exists(path) else []
    foreign = [name for name in names if not name.startswith(("write=", "_", "."))]
    if foreign:
        raise ValueError(f"{table} isn't a growing Parquet table: it holds {foreign[0]}")
    return sorted(int(name.removeprefix("write=")) for name in names if name.startswith("write="))


def add_write(df: DataFrame, table: str, number: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as write ``number`` of the table, or raise :class:`WriteTakenError` and leave the table as it is."""
    spark = df.sparkSession
    attempt = f"{table}/_attempts/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(attempt)
    _publish(spark, attempt, f"{table}/write={number}")


def _publish(spark: SparkSession, attempt: str, target: str) -> None:
    fs = spark._jvm.org.apache.hadoop.fs
    never_replace = spark.sparkContext._gateway.new_array(fs.Options.Rename, 0)
    source, hadoop = fs.Path(attempt), spark._jsc.hadoopConfiguration()
    source = source.getFileSystem(hadoop).makeQualified(source)
    try:
        fs.FileContext.getFileContext(source.toUri(), hadoop).rename(source, fs.Path(target), never_replace)
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
            raise
        raise WriteTakenError(f"{target} exists") from error


def read_writes(spark: SparkSession, table: str, only: list[int] | None = None, schema: str | None = None) -> DataFrame:
    """The table's rows with the number of their ``write``, of all writes or ``only`` some.

    Name the ``schema`` of a table that may have no rows yet.
    """
    numbers = writes(spark, table) if only is None else only
    reader = spark.read.option("basePath", table)
    if schema is not None:
        reader = reader.schema(f"{schema}, write int")
        if not numbers:
            return spark.createDataFrame([], f"{schema}, write int")
    return reader.parquet(*[f"{table}/write={n}" for n in numbers])
