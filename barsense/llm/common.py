"""Helpers shared by the corpus operators: work tables, document keys and tokens."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsense.sources.store import new_output_dir, write_table

#: Stands for a null id: such rows count as one document that comes after all others.
NO_ID = 2**63 - 1


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again: computed once, safe if executors are lost."""
    return write_table(df, new_output_dir(df.sparkSession, name))


def key_of(column: str | Column) -> Column:
    """A never-null 64-bit key for an id column."""
    return F.coalesce((F.col(column) if isinstance(column, str) else column).cast("long"), F.lit(NO_ID))


def id_of(key: str | Column) -> Column:
    """The id that ``key_of`` made ``key`` from."""
    key = F.col(key) if isinstance(key, str) else key
    return F.when(key != NO_ID, key)


def text_bytes(column: str) -> Column:
    """A text column as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def words(text: bytes) -> list[bytes]:
    """Runs of anything but space, tab, line feed, vertical tab, form feed and carriage return, A-Z in lower case."""
    return text.lower().split()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that each output bit depends on every input bit."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingles(text: bytes, size: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    A text of fewer than ``size`` words has its whole sequence as one shingle; a text without words has none.
    """
    parts = words(text)
    if not parts:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    width = min(size, len(parts))
    count = len(parts) - width + 1
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + count])
    return np.unique(total)
