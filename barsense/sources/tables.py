"""Reading landed tables under their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from barsense.sources.schemas import REQUIRED_COLUMNS, TABLE_SCHEMAS


class MissingColumnsError(ValueError):
    """A landed table lacks columns the job cannot do without."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (a ``.parquet`` file or folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def require_columns(columns: list[str], required: tuple[str, ...], what: str) -> None:
    present = {c.lower() for c in columns}
    missing = [c for c in required if c.lower() not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema.

    Parquet resolves columns by name, so files whose headers differ in order
    are aligned and absent optional columns read as null.  Tables with
    required columns are checked against the footer schema first, and
    rejected when one is missing.
    """
    path = table_path(data_dir, name)
    schema = TABLE_SCHEMAS.get(name)
    if name in REQUIRED_COLUMNS:
        require_columns(spark.read.parquet(path).columns, REQUIRED_COLUMNS[name], name)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path)
