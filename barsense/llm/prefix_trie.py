"""Shared beginnings of conversations: which turns many of them start with, and what storing those once saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsense.llm.common import saved
from barsense.operators.ranges import running

#: Two hashes that name a sequence of turns; the empty one has (0, 0).
NODE = ["h1", "h2"]
WORD = r"[^\x20\x09-\x0D]+"


def _ended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per sequence from conversations sorted by sequence and id: its smallest id, their number and their digest.

    Only the digest so far is held, so any number of conversations may share a sequence.
    """
    columns = [*NODE, "depth", "tokens", "conv_id"]
    row, weight, digest = None, 0, hashlib.sha256()
    for batch in batches:
        done = []
        for new in zip(*(batch.column(x).to_pylist() for x in columns), strict=True):
            if row is None or new[:2] != row[:2]:
                if row is not None:
                    done.append((*row, weight, digest.hexdigest()))
                row, weight, digest = new, 0, hashlib.sha256()
            digest.update(b",%d" % new[-1] if weight else b"%d" % new[-1])
            weight += 1
        yield _sequences(done)
    if row is not None:
        yield _sequences([(*row, weight, digest.hexdigest())])


def _sequences(rows: list[tuple]) -> pa.RecordBatch:
    names = [*NODE, "length", "total", "first", "weight", "ends_sha256"]
    types = [pa.int64()] * 6 + [pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)


def _steps(turns: DataFrame) -> DataFrame:
    """Every turn with its ``depth``, the hashes of the conversation up to it and the tokens so far; no texts."""
    text = lambda x: F.coalesce(F.col(x).cast("string"), F.lit(""))
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.xxhash64(F.lit(1), text("role"), text("text")).alias("t1"),
        F.xxhash64(F.lit(2), text("role"), text("text")).alias("t2"),
        F.regexp_count(text("text"), F.lit(WORD)).cast("long").alias("words"),
    )
    rows = running(rows, ["conv_id"], ["turn", "t1", "t2"], {"depth": ("sum", F.lit(1).cast("long"))})
    rows = rows.select("conv_id", "depth", "words", F.xxhash64("t1", "depth").alias("own1"), F.xxhash64("t2", "depth").alias("own2"))
    so_far = {"h1": ("xor", F.col("own1")), "h2": ("xor", F.col("own2")), "tokens": ("sum", F.col("words"))}
    return saved(running(rows, ["conv_id"], ["depth"], so_far), "trie-steps")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for every distinct beginning of a conversation, the empty one (depth 0) included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may list ids (``conv_id``) of
    conversations that have no turns.  Returns per beginning: ``conv_id``, the smallest id that starts with it;
    ``depth`` in turns; ``parent_conv_id``, the ``conv_id`` of the beginning one turn shorter; ``n_convs``;
    ``n_children``, its different continuations; ``n_leaves``, the different whole conversations below it that no
    other one continues; ``saved_tokens``, the words below and in it that need not be stored again; ``ends_sha256``,
    the digest of the ids that end here, ascending and joined by commas.

    Identical conversations are first collapsed into one weighted sequence, so copies cost no more than one.  Turns
    run by ``turn``, null first; those with one number are put in a fixed order by their content.  A null role or text
    counts as empty, and turns without a ``conv_id`` belong to no conversation.  Conversations may be of any length:
    texts are replaced by hashes where they are read, and a long conversation spreads over many tasks.
    """
    steps = _steps(turns)
    last = steps.groupBy("conv_id").agg(F.max_by(F.struct(*NODE, "depth", "tokens"), "depth").alias("end")).select("conv_id", "end.*")
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id is not null").distinct()
        last = ids.join(last, "conv_id", "full").na.fill(0)
    ends = last.select(*NODE, "depth", "tokens", "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    schema = "h1 long, h2 long, length long, total long, first long, weight long, ends_sha256 string"
    sequences = saved(ends.mapInArrow(_ended, schema), "trie-sequences")

    known = sequences.select(F.col("first").alias("conv_id"), "length", "total", "weight")
    paths = steps.join(known, "conv_id")
    paths = paths.select("conv_id", "length", "total", "weight", "depth", *NODE, "own1", "own2", "words", (F.col("tokens") - F.col("words")).alias("before"))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    top = known.select("*", zero.alias("depth"), zero.alias("h1"), zero.alias("h2"), none.alias("own1"), none.alias("own2"), zero.alias("words"), zero.alias("before"))
    paths = saved(paths.unionByName(top), "trie-paths")

    continued = paths.filter("depth < length").select(*NODE).distinct()
    leaves = sequences.join(continued, NODE, "left_anti").select(F.col("first").alias("conv_id"), F.lit(1).alias("leaf"))
    # a beginning belongs to its smallest id; along one sequence these beginnings are its last ones
    owners = paths.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"))
    owned = paths.join(owners, [*NODE, "conv_id"]).groupBy("conv_id").agg(F.min("before").alias("new_from"))
    weighed = paths.join(leaves, "conv_id", "left").join(owned, "conv_id", "left")
    stored = F.col("total") - F.greatest("before", F.coalesce("new_from", "total"))
    nodes = weighed.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.any_value("depth").alias("depth"),
        F.any_value(F.col("h1").bitwiseXOR(F.col("own1"))).alias("up1"),
        F.any_value(F.col("h2").bitwiseXOR(F.col("own2"))).alias("up2"),
        F.sum("weight").alias("n_convs"),
        F.sum(F.coalesce("leaf", F.lit(0))).alias("n_leaves"),
        F.sum(F.col("weight") * (F.col("total") - F.col("before")) - stored).alias("saved_tokens"),
    )
    nodes = saved(nodes, "trie-nodes")

    children = nodes.filter("depth > 0").groupBy(F.col("up1").alias("h1"), F.col("up2").alias("h2")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("h1").alias("up1"), F.col("h2").alias("up2"), F.col("conv_id").alias("parent_conv_id"))
    out = nodes.join(children, NODE, "left").join(sequences.select(*NODE, "ends_sha256"), NODE, "left").join(parents, ["up1", "up2"], "left")
    return out.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
