"""Group documents that share most of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsense.llm.common import id_of, key_of, mix, saved, shingles, text_bytes
from barsense.llm.components import connected_components
from barsense.sources.tables import read_table

#: Slots of a signature: the shingle hashes are dealt over them by their first bits, and each keeps its smallest.
SLOTS = 128
#: Slots that two documents must have in common to share a bucket; there are SLOTS / BAND buckets for a document.
#: At a similarity of 0.75 two documents share none of the 32 with a probability of 5e-6.
BAND = 4
#: Documents of a bucket lie in the order of their next slots; each is compared with so many before it ...
NEIGHBOURS = 3
#: ... and with the centre of a star of so many.
STAR = 64
#: Documents, and shingles, of a crowded bucket that one block of it holds on average.
BLOCK, BLOCK_SHINGLES = 2048, 1_000_000


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One-permutation MinHash: a row of SLOTS values for each sorted, non-empty set of 64-bit hashes.

    An empty slot copies a filled one, found by a probing order that only depends on the slot (optimal densification),
    so that two sets agree in any slot with the probability of their Jaccard similarity.
    """
    edges = np.arange(SLOTS, dtype=np.uint64) << np.uint64(57)
    out = np.zeros((len(sets), SLOTS), np.uint32)
    empty = np.ones((len(sets), SLOTS), bool)
    for row, hashes in enumerate(sets):
        first = np.searchsorted(hashes, edges)
        filled = first < np.append(first[1:], len(hashes))
        out[row, filled] = hashes[first[filled]] >> np.uint64(32)
        empty[row] = ~filled
    filled = ~empty
    rows, slots = np.nonzero(empty)
    attempt = 0
    while len(rows):
        attempt += 1
        source = (mix(slots * 1_000_003 + attempt) % np.uint64(SLOTS)).astype(np.int64)
        found = filled[rows, source]
        out[rows[found], slots[found]] = out[rows[found], source[found]]
        rows, slots = rows[~found], slots[~found]
    return out


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for at in range(0, len(texts), 1000):
            sets = [shingles(text) for text in texts[at : at + 1000]]
            used = [i for i, x in enumerate(sets) if len(x)]
            rows = dict(zip(used, signatures([sets[i] for i in used]), strict=True))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(at, 1000),
                    pa.array([len(x) for x in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(x.tobytes()) if len(x) else None for x in sets], pa.binary()),
                    pa.array([rows[i].tobytes() if i in rows else None for i in range(len(sets))], pa.binary()),
                ],
                ["key", "n_shingles", "digest", "signature"],
            )


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        slots = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint32).reshape(-1, SLOTS).astype(np.uint64)
        odd = mix(slots) & np.uint64(1)
        low, high = ((odd[:, i : i + 64] * bits).sum(1, dtype=np.uint64).view(np.int64) for i in (0, 64))
        for at in range(0, SLOTS, BAND):
            bucket = np.full(len(slots), at, np.uint64)
            for i in range(BAND):
                bucket = mix(bucket ^ slots[:, at + i]) + np.uint64(i)
            near = np.zeros(len(slots), np.uint64)
            for i in range(4):
                near = (near << np.uint64(16)) | (slots[:, (at + BAND + i) % SLOTS] & np.uint64(0xFFFF))
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket.view(np.int64)), pa.array(near.view(np.int64)), batch.column(0), batch.column(1), pa.array(low), pa.array(high)],
                ["bucket", "near", "key", "n_shingles", "low", "high"],
            )


def _candidates(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs from rows sorted by bucket: each with the few before it and with the centre of its star.

    Only pairs whose numbers of shingles rule out a similarity of ``percent`` are left out; ``apart``, the bits in which
    the one-bit-a-slot sketches differ, tells which pairs are the most promising.
    Buckets where that may leave pairs out, because they have more rows or go on in another batch, are returned too, as
    rows with ``bucket`` and a member in ``a``.
    """
    before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([batch.column(i).to_numpy() for i in (0, 2, 3, 4, 5)])
        _, run, length = np.unique(rows[0], return_inverse=True, return_counts=True)
        crowded = (length[run] > NEIGHBOURS + 1) | (rows[0] == rows[0, 0]) | (rows[0] == rows[0, -1])
        members = pa.array(rows[0, crowded]), pa.array(rows[1, crowded])
        none = pa.nulls(len(members[0]), pa.int64())
        yield pa.RecordBatch.from_arrays([*members, none, none.cast(pa.int32())], ["bucket", "a", "b", "apart"])
        if before is not None:
            rows = np.concatenate([before, rows], axis=1)
        before = rows[:, -NEIGHBOURS:]
        bucket, key, size, low, high = rows
        count = len(key)
        place = np.arange(count)
        start = np.maximum.accumulate(np.where(np.append(True, bucket[1:] != bucket[:-1]), place, 0))
        pairs = [(place, start + (place - start) // STAR * STAR)] + [(place[i:], place[:-i]) for i in range(1, NEIGHBOURS + 1) if count > i]
        x, y = (np.concatenate(side) for side in zip(*pairs, strict=True))
        alike = (key[x] != key[y]) & (bucket[x] == bucket[y]) & (100 * np.minimum(size[x], size[y]) >= percent * np.maximum(size[x], size[y]))
        x, y = x[alike], y[alike]
        apart = np.bitwise_count((low[x] ^ low[y]).view(np.uint64)).astype(np.int32) + np.bitwise_count((high[x] ^ high[y]).view(np.uint64))
        found = np.unique(np.stack([np.minimum(key[x], key[y]), np.maximum(key[x], key[y]), apart]), axis=1)
        none = pa.nulls(found.shape[1], pa.int64())
        yield pa.RecordBatch.from_arrays([none, pa.array(found[0]), pa.array(found[1]), pa.array(found[2].astype(np.int32))], ["bucket", "a", "b", "apart"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text).tobytes() for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["key", "shingles"])


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets have the asked-for similarity."""

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                merged = np.sort(np.concatenate([x, y]), kind="stable")
                common = int((merged[1:] == merged[:-1]).sum())
                keep.append(100 * common >= percent * (len(merged) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b").select("a", "b", "set_a", "set_b")
    return saved(both.mapInArrow(alike, "a long, b long"), "near-dedup")


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many hashes each two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[place] > 1
    _, place = np.unique(place[shared], return_inverse=True)
    order = np.argsort(place, kind="stable")
    owner, place = owner[shared][order], place[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(place.max(initial=-1)) + 1, 4096):
        low, high = np.searchsorted(place, [start, start + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[low:high], place[low:high] - start] = 1
        common += has @ has.T
    np.fill_diagonal(common, [len(x) for x in sets])
    return common


def _links_between_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between the groups of ``members`` (``bucket``, ``key``, ``n_shingles``, ``component``).

    Compares every two documents of a bucket that are not in one group yet.  A bucket is cut into blocks, and each pair
    of blocks is a task's group of its own; it returns at most one link for each document.
    """
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    mixed = members.groupBy("bucket").agg(blocks, F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    partners = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.struct(F.least(x, "block").alias("low"), F.greatest(x, "block").alias("high")))
    members = members.join(mixed.select("bucket", "blocks"), "bucket").withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    members = members.select("bucket", "key", "component", F.explode(partners).alias("pair"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        own = group["component"].to_numpy()
        reached = own.copy()
        if (own != own[0]).any():
            sets = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
            size = np.array([len(x) for x in sets])
            common = common_shingles(sets)
            parts = [slice(at, at + 512) for at in range(0, len(own), 512)]
            linked = np.concatenate([(100 + percent) * common[x].astype(float) >= percent * (size[x, None] + size) for x in parts])
            while True:
                further = np.concatenate([np.where(linked[x], reached, reached[x, None]).min(axis=1) for x in parts])
                if (further == reached).all():
                    break
                reached = further
        found = own != reached
        return pd.DataFrame({"a": own[found], "b": reached[found]}).drop_duplicates()

    return members.join(sets, "key").groupBy("bucket", "pair").applyInPandas(compare, "a long, b long")


def group_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Link documents whose word shingle sets have a Jaccard similarity of ``percent`` or more, and group them.

    Returns a row for each row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable by links) and ``kept`` (whether that is the row's own).

    Equal sets are grouped first and go on as one.  Signatures by one-permutation hashing are cut into bands; documents
    that agree in a band share a bucket.  The bucket rows are range-sorted over all tasks, so a bucket of any size is
    spread out, and within it each document is paired with its nearest in that order and with the centre of its star:
    the number of pairs grows with the documents, not with their square.  The full shingle sets confirm each link, for
    every document's most promising pair first; then only pairs between different groups are left to look at.  At last
    the documents of each bucket that still holds several groups are all compared, block by block, so no link between
    documents that share a bucket is lost.

    A null, empty or blank text has no shingles and links with nothing.  Rows with the same ``doc_id`` count as one
    document, as do all rows without one.
    """
    docs = docs.select(key_of("doc_id").alias("key"), text_bytes("text").alias("text"))
    sketches = saved(docs.mapInArrow(_sketches, "key long, n_shingles long, digest binary, signature binary"), "near-dedup")
    first = sketches.filter("n_shingles > 0").groupBy("digest").agg(F.min("key").alias("first"))
    copies = saved(sketches.join(first, "digest").select("key", "n_shingles", "signature", "first"), "near-dedup")

    buckets = copies.filter("key = first").select("key", "n_shingles", "signature")
    buckets = buckets.mapInArrow(_buckets, "bucket long, near long, key long, n_shingles long, low long, high long")
    swept = buckets.repartitionByRange("bucket", "near").sortWithinPartitions("bucket", "near")
    swept = swept.mapInArrow(lambda batches: _candidates(batches, percent), "bucket long, a long, b long, apart int")
    swept = saved(swept.groupBy("bucket", "a", "b").agg(F.min("apart").alias("apart")), "near-dedup")
    pairs = swept.filter("bucket is null").drop("bucket")

    ends = swept.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    sets = saved(docs.join(ends, "key", "left_semi").mapInArrow(_shingle_sets, "key long, shingles binary"), "near-dedup")
    nearest = pairs.groupBy("b").agg(F.min_by("a", F.struct("apart", "a")).alias("a")).select("a", "b")
    same = copies.filter("key <> first").select(F.col("first").alias("a"), F.col("key").alias("b"))
    links = _links(nearest, sets, percent)
    groups = connected_components(links)
    left = (
        pairs.join(groups.toDF("a", "group_a"), "a", "left")
        .join(groups.toDF("b", "group_b"), "b", "left")
        .filter("coalesce(group_a, a) <> coalesce(group_b, b)")
        .join(nearest, ["a", "b"], "left_anti")
        .select("a", "b")
    )
    groups = connected_components(links.union(_links(left, sets, percent)).union(same)).withColumnRenamed("node", "key")

    members = swept.filter("bucket is not null").select("bucket", F.col("a").alias("key"))
    members = members.join(copies.select("key", "n_shingles").distinct(), "key").join(groups, "key", "left")
    members = members.withColumn("component", F.coalesce("component", "key"))
    merged = connected_components(_links_between_groups(members, sets, percent))
    component = F.coalesce("merged", "component")
    return (
        sketches.select("key", "n_shingles")
        .join(groups, "key", "left")
        .withColumn("component", F.coalesce("component", "key"))
        .join(merged.toDF("component", "merged"), "component", "left")
        .select(id_of("key").alias("doc_id"), "n_shingles", id_of(component).alias("component_id"), (component == F.col("key")).alias("kept"))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))
