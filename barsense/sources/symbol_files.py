"""Folders of CSV files, one file per symbol, as data vendors and scrapers deliver them."""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsense.sources.store import new_output_dir, write_table
from barsense.sources.schemas import RAW_BARS, RAW_POSTS, REQUIRED_BARS, REQUIRED_POSTS
from barsense.sources.tables import MissingColumnsError, require_columns

#: Bytes at the start of a file in which its header line must end.
HEADER_LIMIT = 65_536
REPORT = "file string, reason string"


def _header(spark: SparkSession, file, required: tuple[str, ...]) -> tuple[tuple[str, ...], str]:
    """A file's column names in lower case and its line separator; a ``ValueError`` says why it can't be read."""
    try:
        stream = file.getFileSystem(spark._jsc.hadoopConfiguration()).open(file)
        try:
            start = bytes(stream.readNBytes(HEADER_LIMIT))
        finally:
            stream.close()
    except Py4JJavaError as error:
        raise ValueError(f"can't be opened: {error.java_exception.getMessage()}") from error
    try:
        line = start.partition(b"\n")[0].decode("utf-8-sig")
    except UnicodeDecodeError as error:
        raise ValueError("isn't UTF-8 text") from error
    names = tuple(x.strip().lower() for x in next(csv.reader([line.rstrip("\r")]), []))
    if not any(names):
        raise ValueError("has no header line")
    if len(set(names)) < len(names):
        raise ValueError("names a column twice")
    require_columns(list(names), required, "the file")
    return names, "\r\n" if line.endswith("\r") else "\n"


def _typed(column: str, kind: T.DataType) -> Column:
    """A CSV field as ``kind``; empty text, NaN and values of another type are null, and whole numbers may end in ``.0``."""
    value = F.nullif(F.col(column), F.lit(""))
    if isinstance(kind, T.DoubleType):
        return F.nanvl(value.try_cast(kind), F.lit(None).cast(kind))
    if isinstance(kind, T.LongType):
        return F.regexp_replace(value, r"^(-?\d+)\.0*$", "$1").try_cast(kind)
    return value.cast(kind)


def read_symbol_files(spark: SparkSession, folder: str, schema: T.StructType, required: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """The rows of all ``*.csv`` files in ``folder`` under ``schema``, and a report of the files that were skipped.

    ``symbol`` is the file's name; the other columns are matched by header
    name, whatever their order, and are null where a file lacks them.  Texts
    keep quotes, commas, line breaks and outer white space.  A file is
    skipped if it can't be opened, isn't UTF-8, has no header line or a
    repeated name in it, or lacks a ``required`` column.

    Only header lines are read ahead, side by side; files with the same
    header are then one distributed read.  A file can't be split, because a
    line break may belong to a text.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    files = [x.getPath() for x in found if x.isFile() and x.getPath().getName().lower().endswith(".csv")]

    def inspect(file):
        try:
            return file.toString(), _header(spark, file, required), None
        except (ValueError, MissingColumnsError) as error:
            return file.toString(), None, str(error)

    alike, skipped = defaultdict(list), []
    with ThreadPoolExecutor(16) as pool:
        for file, header, reason in pool.map(inspect, files):
            if header is None:
                skipped.append((file, reason))
            else:
                alike[header].append(file)

    parts = [spark.createDataFrame([], schema)]
    for (names, separator), group in alike.items():
        options = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "lineSep": separator}
        rows = spark.read.options(**options).schema(T.StructType([T.StructField(x or f"_{i}", T.StringType()) for i, x in enumerate(names)])).csv(group)
        symbol = F.regexp_replace(F.url_decode(F.regexp_replace("_metadata.file_name", r"\+", "%2B")), r"(?i)\.csv$", "")
        columns = {x.name: _typed(x.name, x.dataType) if x.name in names else F.lit(None).cast(x.dataType) for x in schema}
        parts.append(rows.select(*[c.alias(x) for x, c in (columns | {"symbol": symbol}).items()]))
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    return combined, spark.createDataFrame(skipped, REPORT)


def import_symbol_files(spark: SparkSession, bars_dir: str, posts_dir: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the combined ``bars`` and ``posts`` tables of two folders and return them.

    The new folder that holds them also gets ``skipped_files``, the files of
    either folder that could not be read, each with the reason.
    """
    root = new_output_dir(spark, "symbol_files", out_dir)
    bars, no_bars = read_symbol_files(spark, bars_dir, RAW_BARS, tuple(x for x in REQUIRED_BARS if x != "symbol"))
    posts, no_posts = read_symbol_files(spark, posts_dir, RAW_POSTS, tuple(x for x in REQUIRED_POSTS if x != "symbol"))
    write_table(no_bars.union(no_posts), f"{root}/skipped_files.parquet")
    return write_table(bars, f"{root}/bars.parquet"), write_table(posts, f"{root}/posts.parquet")
