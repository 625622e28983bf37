"""Data-quality profiles: table summaries, null shares and degenerate columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from barsense.functions.timeparse import parse_wall_clock


def _missing(df: DataFrame, c: str):
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def table_profile(df: DataFrame, name: str, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Rows, distinct symbols and time texts, parsed time range, missing cells and duplicate rows of a landed table.

    Duplicate rows are copies after the first, comparing all columns with
    nulls equal.  With ``approximate`` the distinct counts use HyperLogLog
    sketches (relative error ``rsd``), avoiding the full distinct shuffle.
    """
    cols = df.columns
    missing = sum((F.count(F.when(_missing(df, c), True)) for c in cols), F.lit(0))
    parsed = parse_wall_clock(F.col("datetime"))
    if approximate:
        row_key = F.to_json(F.struct(*cols))
        stats = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("symbol", rsd).alias("symbols"),
            F.approx_count_distinct("datetime", rsd).alias("distinct_times"),
            F.min(parsed).alias("first_ts"),
            F.max(parsed).alias("last_ts"),
            missing.alias("missing_cells"),
            F.approx_count_distinct(row_key, rsd).alias("_distinct_rows"),
        )
        return stats.select(
            F.lit(name).alias("table_name"), "rows", "symbols", "distinct_times", "first_ts", "last_ts",
            "missing_cells", F.greatest(F.col("rows") - F.col("_distinct_rows"), F.lit(0)).alias("duplicate_rows"),
        )
    # Exact: a 128-bit hash stands for each row, so long texts aren't shuffled.
    # Hashes skip nulls, so the places of these are hashed too.
    row = [F.concat_ws("", *[F.isnull(c).cast("int").cast("string") for c in cols]), *cols]
    row_missing = sum((F.when(_missing(df, c), 1).otherwise(0) for c in cols), F.lit(0))
    hashes = [F.xxhash64(F.lit(seed), *row).alias(f"_row_{seed}") for seed in (1, 2)]
    grouped = df.groupBy("symbol", "datetime", *hashes).agg(F.count(F.lit(1)).alias("_m"), F.sum(row_missing).alias("_missing"))
    return grouped.agg(
        F.lit(name).alias("table_name"),
        F.sum("_m").alias("rows"),
        F.count_distinct("symbol").alias("symbols"),
        F.count_distinct("datetime").alias("distinct_times"),
        F.min(parsed).alias("first_ts"),
        F.max(parsed).alias("last_ts"),
        F.sum("_missing").cast("bigint").alias("missing_cells"),
        F.sum(F.col("_m") - 1).cast("bigint").alias("duplicate_rows"),
    )


def column_group(name: str) -> str:
    if name in ("open", "high", "low", "close", "volume"):
        return "price"
    if name in ("news_count", "likes", "retweets", "replies", "quotes"):
        return "social"
    if name.endswith("_mean") or name.endswith("_std"):
        return "sentiment"
    if name.endswith("_avg"):
        return "rolling"
    return "other"


def null_profile(df: DataFrame) -> DataFrame:
    """Percent missing (null or NaN) per column, with its column group; one aggregate pass, then unpivot."""
    cols = df.columns
    n = F.count(F.lit(1))
    wide = df.agg(*[(F.lit(100.0) * F.count(F.when(_missing(df, c), True)) / n).alias(c) for c in cols])
    long = wide.unpivot([], cols, "column_name", "null_pct")
    groups = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(column_group(c)))])
    return long.select("column_name", groups[F.col("column_name")].alias("column_group"), "null_pct")


def degenerate_columns(df: DataFrame, keys=("symbol", "ts"), min_std: float = 0.001) -> DataFrame:
    """Per numeric non-key column: all-zero flag (a null disqualifies), sample std and a low-variance flag."""
    cols = [f.name for f in df.schema.fields if f.name not in keys and isinstance(f.dataType, NumericType)]
    aggs = []
    for c in cols:
        x = F.when(~_missing(df, c), F.col(c).cast("double"))
        aggs.append(F.struct(F.bool_and(F.coalesce(F.col(c) == 0, F.lit(False))).alias("all_zero"),
                             F.stddev_samp(x).alias("std")).alias(c))
    wide = df.agg(*aggs)
    long = wide.unpivot([], cols, "column_name", "_s")
    return long.select(
        "column_name",
        F.col("_s.all_zero").alias("all_zero"),
        F.col("_s.std").alias("std"),
        F.coalesce(F.col("_s.std") < min_std, F.lit(False)).alias("low_variance"),
    )
