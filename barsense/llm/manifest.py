"""A hash tree over a dataset's documents: one root for all, and a short proof for each."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsense.llm.common import saved
from barsense.operators.ranges import running, same

#: Nodes that share a parent.
RUN = 3
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def leaf_digest(text: Column | None = None) -> Column:
    """SHA-256 of a document's ``FIELDS``, each as its UTF-8 length, a colon and its value, or ``-`` if null.

    ``text`` stands in for the column of that name.
    """
    values = {x: F.col(x).cast("string") for x in FIELDS} | ({} if text is None else {"text": text})
    parts = [F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in values.values()]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _ranked(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``branch``, ``id``, ``leaf``) with ``place``, the rank of ``id`` in its branch, and the branch's ``total``.

    A branch's ids form a bitmap, kept as the 64-bit words that aren't empty.  A directory says how many leaves lie
    before each word, so a leaf's rank is one lookup and one bit count.  Where an id occurs more than once, or is
    null, bits can't tell the rows of a word apart; those rows alone are sorted by id and digest.
    """
    shift = lambda ones: F.call_function("shiftleft", F.lit(ones).cast("long"), F.col("id").bitwiseAND(63).cast("int"))
    leaves = leaves.withColumn("word", F.shiftright("id", 6))
    words = leaves.groupBy("branch", "word").agg(F.bit_or(shift(1)).alias("bits"), F.count(F.lit(1)).alias("n"))
    words = saved(running(words, ["branch"], ["word"], {"upto": ("sum", F.col("n"))}), "manifest-words")
    totals = words.groupBy("branch").agg(F.sum("n").alias("total"))

    crowded = F.coalesce(F.bit_count("bits") < F.col("n"), F.lit(True))
    words = words.select("branch", "word", "bits", (F.col("upto") - F.col("n")).alias("before"), crowded.alias("crowded"))
    found = leaves.alias("l").join(words.alias("w"), same(leaves, words, ["branch", "word"]))
    found = found.select("l.*", "w.bits", "w.before", "w.crowded").drop("word")
    lower = F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(shift(-1)))).cast("long")
    single = found.filter("not crowded").withColumn("place", F.col("before") + lower)
    copies = running(found.filter("crowded"), ["branch", "before"], ["id", "leaf"], {"copy": ("sum", F.lit(1).cast("long"))})
    copies = copies.withColumn("place", F.col("before") + F.col("copy") - 1).drop("copy")
    ranked = single.unionByName(copies).drop("bits", "before", "crowded")
    return ranked.join(totals, "branch")


def _reduce(nodes: pa.Table, block: int) -> pa.Table:
    """A block of neighbouring nodes, each with the steps up to the single node that the block becomes."""
    at = [x % block for x in nodes["place"].to_pylist()]
    digests = [""] * len(at)
    for i, digest in zip(at, nodes["digest"].to_pylist(), strict=True):
        digests[i] = digest
    steps: list[list[str]] = [[] for _ in digests]
    left = nodes["total"][0].as_py()
    width = 1
    while left > 1 and width < block:
        parents = []
        for i in range(0, len(digests), RUN):
            run = digests[i : i + RUN]
            for k in range(len(run)):
                step = "".join([*run[:k], ".", *run[k + 1 :]])
                for leaf in range((i + k) * width, min((i + k + 1) * width, len(steps))):
                    steps[leaf].append(step)
            parents.append(hashlib.sha256("".join(run).encode()).hexdigest())
        digests, left, width = parents, -(-left // RUN), width * RUN
    steps_up = pa.array([steps[i] for i in at], pa.list_(pa.string()))
    return nodes.append_column("steps", steps_up).append_column("top", pa.array(digests * len(at), pa.string()))


def _trees(nodes: DataFrame, levels: int) -> DataFrame:
    """``nodes`` (``branch``, ``place``, ``total``, ``digest`` and others) with the ``steps`` up to their branch's ``top``.

    Each branch becomes one tree.  Blocks of nodes are reduced side by side by ``levels``, then the nodes that they
    became, until every branch has one node left.
    """
    size = RUN**levels
    nodes = nodes.withColumn("block", F.floor(F.col("place") / size))
    schema = T.StructType([*nodes.schema, T.StructField("steps", T.ArrayType(T.StringType())), T.StructField("top", T.StringType())])
    lone = nodes.filter("total = 1").withColumns({"steps": F.array().cast("array<string>"), "top": F.col("digest")})
    many = nodes.filter("total > 1").groupBy("branch", "block").applyInArrow(lambda block: _reduce(block, size), schema)
    blocks = saved(many.union(lone), "manifest-blocks")
    if blocks.filter(F.col("block") > 0).isEmpty():
        return blocks.drop("block", "total")
    above = blocks.groupBy("branch", "block").agg(F.first("top").alias("digest"))
    totals = above.groupBy("branch").agg(F.count(F.lit(1)).alias("total"))
    above = _trees(above.join(totals, "branch").withColumnRenamed("block", "place"), levels)
    above = above.select("branch", F.col("place").alias("block"), F.col("steps").alias("further"), F.col("top").alias("root"))
    joined = blocks.drop("total", "top").join(above, ["branch", "block"])
    return joined.withColumns({"steps": F.concat("steps", "further"), "top": F.col("root")}).drop("block", "further", "root")


def build_manifest(docs: DataFrame, keep: dict[str, Column] | None = None, levels: int = 7) -> DataFrame:
    """The place of every document in a hash tree, as ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    The leaves of a source run by ``doc_id``.  Every three neighbouring nodes become the SHA-256 digest of their
    digests, level by level, until the source's ``subroot`` is left; the subroots, ordered by source (null first),
    become ``root`` likewise.  ``proof`` has a step per level: the digests of the node's run, with a dot in the
    node's own place.  Three digests and a dot per level prove a document without any other one.

    ``keep`` names further columns to compute from ``docs`` and return.  One task reduces ``levels`` levels of a
    block of documents (2,187 at 7).  Null values have a digest of their own, and
    long texts are hashed whole.  Documents without a whole number as id come first in their source; those that share
    an id are ordered by their digests.  Other columns of ``docs`` play no part.  An empty table gives an empty manifest.
    """
    keep = keep or {}
    branch = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    doc = F.struct("doc_id", "source", *[c.alias(x) for x, c in keep.items()]).alias("doc")
    leaves = docs.select(branch.alias("branch"), F.col("doc_id").try_cast("long").alias("id"), leaf_digest().alias("leaf"), doc)
    ranked = _ranked(saved(leaves, "manifest-leaves")).select("branch", "place", "total", F.col("leaf").alias("digest"), "doc")
    leaves = _trees(ranked, levels)

    subroots = leaves.filter("place = 0").select("branch", F.col("top").alias("digest"), F.lit(0).alias("all"))
    order = saved(running(subroots, ["all"], ["branch"], {"place": ("sum", F.lit(1).cast("long"))}), "manifest-sources")
    sources = order.select(F.lit("").alias("branch"), F.col("place") - 1, F.lit(order.count()).cast("long").alias("total"), "digest", F.col("branch").alias("source"))
    top = _trees(sources.toDF("branch", "place", "total", "digest", "source"), levels)
    top = top.select(F.col("source").alias("branch"), F.col("steps").alias("further"), F.col("top").alias("root"))

    proof = F.concat("steps", "further").alias("proof")
    found = leaves.join(top, "branch")
    return found.select("doc.doc_id", "doc.source", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root", proof, *[f"doc.{x}" for x in keep])


def folded_root(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """The root that a leaf digest leads to by its proof; it equals the manifest's root if the document is unchanged."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, step: F.sha2(F.replace(step, F.lit("."), node).cast("binary"), 256))


def proof_digest(proof: str = "proof") -> Column:
    """SHA-256 of a proof's sibling digests, from the leaf up."""
    return F.sha2(F.replace(F.array_join(proof, ""), F.lit("."), F.lit("")).cast("binary"), 256)
