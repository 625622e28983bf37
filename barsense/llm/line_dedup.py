"""Drop lines that an earlier document already holds."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsense.llm.common import key_of, saved, text_bytes
from barsense.sources.tables import read_table

#: What is stripped from both ends of a line.
BLANKS = b" \t\n\r\x0b\x0c"
#: Bits of each filter of one segment; a segment holds the hashes that start with its number.
SEGMENT_BITS = 2**20


def line_key(line: bytes, min_length: int) -> bytes | None:
    """The form in which lines are compared, or None for one under ``min_length`` code points."""
    key = line.strip(BLANKS).lower()
    if len(key) < min_length or (not key.isascii() and len(key.decode("utf-8", "replace")) < min_length):
        return None
    return key


def _keys(text: bytes, min_length: int) -> set[bytes]:
    return {key for line in text.split(b"\n") if (key := line_key(line, min_length)) is not None}


def _slots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two places in a segment's filter for each hash."""
    return (hashes % np.uint64(SEGMENT_BITS)).astype(np.int64), ((hashes >> np.uint64(20)) % np.uint64(SEGMENT_BITS)).astype(np.int64)


def _repeat_filter(docs: DataFrame, min_length: int, segments: int) -> dict[int, np.ndarray]:
    """Bloom filter, by segment, of the line hashes that at least two documents may hold."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [xxhash.xxh3_64_intdigest(key) for text in batch.column(0).to_pylist() for key in _keys(text, min_length)]
            each, count = np.unique(np.array(found, np.uint64), return_counts=True)
            segment = ((each >> np.uint64(44)) % np.uint64(segments)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(segment), pa.array(each.view(np.int64)), pa.array(count > 1)], ["segment", "hash", "again"])

    def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            segment, each, again = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            each = each.view(np.uint64)
            for s in np.unique(segment):
                if s not in once:
                    once[s], twice[s] = np.zeros(SEGMENT_BITS, bool), np.zeros(SEGMENT_BITS, bool)
                own, count = np.unique(each[segment == s], return_counts=True)
                repeated = (count > 1) | np.isin(own, each[(segment == s) & again])
                one, two = _slots(own)
                repeated |= once[s][one] & once[s][two]
                once[s][one] = once[s][two] = True
                twice[s][one[repeated]] = twice[s][two[repeated]] = True
        for s, bits in twice.items():
            yield pa.RecordBatch.from_arrays([pa.array([s], pa.int32()), pa.array([np.packbits(bits).tobytes()], pa.binary())], ["segment", "bits"])

    rows = (
        docs.select(text_bytes("text"))
        .mapInArrow(hashes, "segment int, hash long, again boolean")
        .repartition("segment")
        .mapInArrow(filters, "segment int, bits binary")
    )
    return {row.segment: np.frombuffer(bytes(row.bits), np.uint8) for row in rows.toLocalIterator()}


def drop_repeated_lines(docs: DataFrame, min_length: int = 10, segments: int = 128) -> DataFrame:
    """Keep each line only in the document with the smallest id that holds it.

    Lines are compared without blanks at their ends and without the case of A-Z; those under ``min_length`` code
    points always stay.  Returns a row for each row of ``docs`` (``doc_id``, ``text`` and others): ``doc``, the row as
    it was, ``kept_text``, ``n_lines`` and ``n_dropped``.

    A first pass fills two Bloom filters, for line hashes seen once and seen again.  Only lines that the second
    filter holds are shuffled, as SHA-256 digests, to find out exactly which documents share them.  The filters have
    ``segments`` times 2^20 bits whatever the size of the corpus (16 MB at 128 segments); when they fill up, more
    lines take the exact step and the result stays the same.

    A null or empty text is one empty line.  Rows with the same ``doc_id`` count as one document, and so do rows
    without one, which come last.  A document that repeats a line within itself keeps every copy.
    """
    docs = docs.select(key_of("doc_id").alias("key"), F.struct("*").alias("doc"), F.col("text"))
    spark = docs.sparkSession
    repeats = spark.sparkContext.broadcast(_repeat_filter(docs, min_length, segments))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = repeats.value
        for batch in batches:
            ids, lines = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                keys = list(_keys(text, min_length))
                ids += [doc] * len(keys)
                lines += keys
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64, len(lines))
            segment = ((hashes >> np.uint64(44)) % np.uint64(segments)).astype(np.int64)
            one, two = _slots(hashes)
            seen = np.zeros(len(lines), bool)
            for s in np.unique(segment):
                if s in bits:
                    at = np.flatnonzero(segment == s)
                    seen[at] = (bits[s][one[at] >> 3] >> (7 - (one[at] & 7))) & (bits[s][two[at] >> 3] >> (7 - (two[at] & 7))) & 1
            at = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[i] for i in at], pa.int64()), pa.array([hashlib.sha256(lines[i]).digest() for i in at], pa.binary())], ["key", "line"]
            )

    lines = saved(docs.select("key", text_bytes("text").alias("text")).mapInArrow(suspects, "key long, line binary"), "line-dedup")
    first = lines.groupBy("line").agg(F.min("key").alias("first"), F.max("key").alias("last")).filter("first < last")
    drops = lines.join(first.select("line", "first"), "line").filter("key <> first").groupBy("key").agg(F.collect_set("line").alias("drops"))

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, dropped = [], [], []
            for text, gone in zip(batch.column("text").to_pylist(), batch.column("drops").to_pylist(), strict=True):
                lines = text.split(b"\n")
                total.append(len(lines))
                if gone:
                    gone = set(gone)
                    lines = [x for x in lines if (key := line_key(x, min_length)) is None or hashlib.sha256(key).digest() not in gone]
                kept.append(b"\n".join(lines))
                dropped.append(total[-1] - len(lines))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(dropped, pa.int64())],
                ["doc", "kept_text", "n_lines", "n_dropped"],
            )

    out = docs.join(drops, "key", "left").select("doc", text_bytes("text").alias("text"), "drops")
    schema = T.StructType([docs.schema["doc"]]).add("kept_text", "string").add("n_lines", "long").add("n_dropped", "long")
    return out.mapInArrow(rebuild, schema)


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document had and lost, and the digest of the text that it keeps."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = drop_repeated_lines(docs)
    return kept.select("doc.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
