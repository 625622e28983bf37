"""Output locations and table writes.

Jobs write every output to a fresh folder under a shared root, never over
their input.  The root is the folder the cluster names in
``spark.checkpoint.dir`` (or an explicit ``out_dir``), so that outputs and
lineage cuts live on storage every executor can reach.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "or pass out_dir explicitly"
        )
    return root


def new_output_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh folder for one run of ``job``; nothing is ever written over an earlier run."""
    base = out_dir if out_dir else os.path.join(shared_root(spark), "barsense-out")
    return os.path.join(base, f"{job}-{uuid.uuid4().hex[:12]}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path`` (which must not exist yet) and return the written table."""
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    reader = df.sparkSession.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).schema(df.schema)
    return reader.load(path)

