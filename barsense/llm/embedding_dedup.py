"""Group embedding vectors that point in nearly the same direction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsense.llm.common import id_of, key_of, saved
from barsense.llm.components import connected_components
from barsense.sources.tables import read_table

#: Hash tables, and random hyperplanes in each. Two vectors with a cosine of 0.9 lie on the same side of a hyperplane
#: with a probability of 0.856; they share none of 32 buckets of 8 bits with a probability of 2e-5.
TABLES, PLANES = 32, 8
#: Vectors of a bucket that are compared with each other, or with as many others, in one task.
BLOCK = 2048


def _sides(vectors: np.ndarray, seed: int) -> np.ndarray:
    """For each vector a byte for each table: the sides of its hyperplanes on which the vector lies."""
    planes = np.random.default_rng([seed, vectors.shape[1]]).standard_normal((vectors.shape[1], TABLES * PLANES))
    return np.packbits(vectors @ planes > 0, axis=1)


def group_near_vectors(vectors: DataFrame, least_cosine: float = 0.9, seed: int = 17) -> DataFrame:
    """Link the vectors (``vec_id``, ``embedding``) with a cosine of at least ``least_cosine`` and group them.

    Returns a row for each row of ``vectors``: ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (the smallest id reachable by links) and ``kept`` (whether that is the row's own).

    Vectors that share the signs of all hyperplanes of a table meet in a bucket, and cosines in double precision decide.
    A bucket is cut into blocks of about ``BLOCK`` vectors, and each pair of blocks is a group of its own, so no task
    holds more than two blocks.  A pair counts in the first table where it meets.  Tasks return link counts and, for
    the groups, only as many links as connect the same vectors.

    Vectors that are null, empty or zero or hold null or non-finite components link with nothing, and vectors of
    different lengths don't link.  Rows that repeat a ``vec_id`` count as one vector.
    """
    rows = vectors.select(key_of("vec_id").alias("key"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    sound = rows.filter(usable & F.exists("embedding", lambda x: x != 0)).dropDuplicates(["key"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, all_values = batch.column(0).to_numpy(), batch.column(1)
            sizes = np.array([len(x) for x in all_values], int)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                values = np.array(all_values.take(pa.array(at)).flatten()).reshape(-1, size)
                values = values / np.abs(values).max(1, keepdims=True)
                values /= np.linalg.norm(values, axis=1, keepdims=True)
                sides = _sides(values, seed)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[at]), pa.array([size] * len(at), pa.int32()), pa.array([x.tobytes() for x in sides], pa.binary()), pa.array([x.tobytes() for x in values], pa.binary())],
                    ["key", "size", "sides", "unit"],
                )

    units = saved(sound.mapInArrow(hashed, "key long, size int, sides binary, unit binary"), "embedding-dedup")
    met = units.select("key", "size", F.posexplode(F.transform(F.sequence(F.lit(1), F.lit(TABLES)), lambda i: F.substring("sides", i, F.lit(1)))).alias("table", "bucket"))
    sizes = met.groupBy("size", "table", "bucket").count().filter("count > 1")
    sizes = sizes.withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int"))
    block = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    partners = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.struct(F.least(x, "block").alias("low"), F.greatest(x, "block").alias("high")))
    members = met.join(sizes, ["size", "table", "bucket"]).withColumn("block", block)
    members = members.select("key", "table", "bucket", "block", F.explode(partners).alias("pair")).join(units, "key")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("key")
        key, table, pair = group["key"].to_numpy(), group["table"].iat[0], group["pair"].iat[0]
        unit = np.frombuffer(b"".join(group["unit"]), float).reshape(len(group), -1)
        sides = np.frombuffer(b"".join(group["sides"]), np.uint8).reshape(len(group), -1)[:, :table]
        block = group["block"].to_numpy()
        counts, over = np.zeros(len(group), np.int64), np.arange(len(group))
        for at in range(0, len(group), 512):
            x, y = np.nonzero(unit[at : at + 512] @ unit.T >= least_cosine)
            x += at
            new = (x < y) & ((block[x] != block[y]) | (pair["low"] == pair["high"]))
            x, y = x[new], y[new]
            new = ~(sides[x] == sides[y]).any(axis=1)
            x, y = x[new], y[new]
            counts += np.bincount(x, minlength=len(group)) + np.bincount(y, minlength=len(group))
            for a, b in zip(x, y, strict=True):
                while over[a] != a:
                    a = over[a]
                while over[b] != b:
                    b = over[b]
                over[max(a, b)] = min(a, b)
        linked = counts > 0
        return pd.DataFrame({"a": key[linked], "b": key[over[linked]], "n": counts[linked]})

    found = saved(members.groupBy("size", "table", "bucket", "pair").applyInPandas(compare, "a long, b long, n long"), "embedding-dedup")
    groups = connected_components(found)
    counts = found.groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("n_links"))
    component = F.coalesce("component", "key")
    return (
        rows.select("key")
        .join(counts, "key", "left")
        .join(groups.withColumnRenamed("node", "key"), "key", "left")
        .select(id_of("key").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), id_of(component).alias("component_id"), (component == F.col("key")).alias("kept"))
    )


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group and the number of links of every embedding."""
    return group_near_vectors(read_table(spark, data_dir, "embeddings"))
