"""Find benchmark items inside documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsense.llm.common import id_of, key_of, saved
from barsense.sources.tables import read_table

#: Words of a shingle.
SHINGLE = 5
#: Fingerprints may differ in so many of their 64 bits. They are cut into one block more than that, so two of them
#: within this radius agree in at least one block. Windows that share six sevenths of their words differ in about 11.
RADIUS = 20
BLOCKS = RADIUS + 1


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[\\x20\\x09-\\x0D]+"), "")


def _shingles(words: Column, step: int = 1) -> Column:
    """Hashes of the word shingles that start at every ``step``-th word; fewer words than a shingle make one."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE, F.lit(0)), F.lit(step))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(SHINGLE)]))


def _fingerprint(words: Column) -> Column:
    """SimHash: each bit is what most of the words' hashes have there."""
    ones = lambda bit: F.aggregate(words, F.lit(0), lambda n, x: n + F.getbit(F.xxhash64(x), bit).cast("int"))
    bit = lambda i: F.when(2 * ones(i) > F.size(words), F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda out, i: out.bitwiseOR(bit(i)))


def _blocks(fingerprint: str) -> Column:
    """The blocks of a fingerprint, each with its number."""
    edges = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
    cut = lambda a, b: F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit(2 ** (b - a) - 1))
    return F.array(*[F.struct(F.lit(i).alias("number"), cut(*edges[i : i + 2]).alias("bits")) for i in range(BLOCKS)])


def _similarity(x: str, y: str) -> Column:
    """Jaccard similarity of two shingle lists in which each shingle weighs as often as it occurs."""
    times = lambda values, value: F.size(F.filter(values, lambda v: v == value))
    common = F.aggregate(F.array_distinct(x), F.lit(0), lambda n, v: n + F.least(times(F.col(x), v), times(F.col(y), v)))
    return common / (F.size(x) + F.size(y) - common)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, least_similarity: float = 0.75) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``) that repeat an item of ``benchmark`` (``item_id``, ``text``).

    Returns a row for each document and item found in it: ``doc_id``, ``item_id``, ``start_word``, ``n_words`` and
    ``similarity``, the weighted Jaccard similarity of the word shingles, for the passage that is most like the item.

    Passages have as many words as the item.  Where one could be similar enough, it has a run of shingles in common with
    the item, so looking up every few shingles of a document finds its place; how many may be skipped follows from the
    benchmark's shortest items.  The SimHash fingerprints of these passages, equal ones once, are then matched with
    those of the items by blocks, and the shingles themselves decide.

    Case is ignored.  Null, empty and blank texts match nothing, and an item or document of fewer than five words counts
    as one shingle.  An empty benchmark gives an empty table.  Rows with the same ``doc_id`` count as one document, as
    do all rows without one, and likewise for items.
    """
    items = benchmark.select(key_of("item_id").alias("item"), _words("text").alias("words")).filter(F.size("words") > 0).distinct()
    items = items.withColumn("shingles", _shingles(F.col("words"))).withColumn("n_words", F.size("words"))
    items = saved(items.withColumn("fingerprint", _fingerprint(F.col("words"))), "decontamination")
    # Of n shingles up to n / 7 may differ, which cuts the common ones into one run more than that.
    count = F.size("shingles")
    differing = F.floor(count * (1 - 2 * least_similarity / (1 + least_similarity)) + 1e-9)
    step = items.agg(F.min(F.ceil((count - differing) / (differing + 1)))).first()[0] or 1

    texts = docs.select(key_of("doc_id").alias("key"), "text")
    anchors = texts.select("key", _words("text").alias("words"))
    anchors = anchors.select("key", F.posexplode(_shingles(F.col("words"), max(1, step))).alias("place", "shingle"))
    known = items.select("n_words", F.posexplode("shingles").alias("at", "shingle")).distinct()
    start = F.greatest(F.col("place") * max(1, step) - F.col("at"), F.lit(0))
    places = anchors.join(known, "shingle").select("key", "n_words", start.alias("start_word")).distinct()
    places = places.groupBy("key").agg(F.collect_set(F.struct("start_word", "n_words")).alias("places"))
    passages = texts.join(places, "key").select("key", _words("text").alias("words"), F.explode("places").alias("place"))
    first = F.greatest(F.least(F.col("place.start_word"), F.size("words") - F.col("place.n_words")), F.lit(0))
    passages = passages.select("key", first.alias("start_word"), "place.n_words", F.slice("words", first + 1, F.col("place.n_words")).alias("passage"))
    passages = saved(passages.withColumn("content", F.sha2(F.array_join("passage", " "), 256)), "decontamination")

    distinct = passages.groupBy("content", "n_words").agg(F.first("passage").alias("passage"))
    distinct = distinct.select("content", "n_words", _shingles(F.col("passage")).alias("found"), _fingerprint(F.col("passage")).alias("print"))
    blocks = distinct.withColumn("block", F.explode(_blocks("print")))
    likely = blocks.join(items.withColumn("block", F.explode(_blocks("fingerprint"))), ["n_words", "block"])
    likely = likely.filter(F.bit_count(F.col("print").bitwiseXOR(F.col("fingerprint"))) <= RADIUS).dropDuplicates(["content", "item"])
    alike = likely.withColumn("similarity", _similarity("found", "shingles")).filter(F.col("similarity") >= least_similarity)
    best = F.max_by(F.struct("start_word", "n_words", "similarity"), F.struct("similarity", -F.col("start_word"))).alias("best")
    found = passages.drop("n_words").join(alike.select("content", "item", "n_words", "similarity"), "content").groupBy("key", "item").agg(best)
    return found.select(id_of("key").alias("doc_id"), id_of("item").alias("item_id"), "best.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item and the place."""
    return find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
