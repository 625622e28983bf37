"""From raw documents to packed training sequences, in five stages.

``run`` writes each stage's result to the shared folder and reads it again for the next one, so a stage that fails
repeats no earlier work.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsense.llm.common import saved
from barsense.llm.decontamination import find_benchmark_passages
from barsense.llm.line_dedup import drop_repeated_lines
from barsense.llm.near_dedup import group_near_duplicates
from barsense.llm.packing import pack_documents
from barsense.llm.toxicity import score_toxicity
from barsense.sources.tables import read_table


def _keyed(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` written with a unique ``row`` each, and their texts with that as ``doc_id``.

    Ids may be null or repeated, so stages that drop documents tell them apart by this key.
    """
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "pipeline-rows")
    return rows, rows.select(F.col("row").alias("doc_id"), "doc.text")


def _without(rows: DataFrame, found: DataFrame) -> DataFrame:
    """The documents of ``rows`` but for those whose key is a ``doc_id`` in ``found``."""
    return rows.join(found.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.7; where several have one id, its label is the first one's."""
    rows, texts = _keyed(docs)
    first = rows.groupBy("doc.doc_id").agg(F.min("row").alias("row"))
    labels = read_table(spark, sf_dir, "labels").join(first, "doc_id").select(F.col("row").alias("doc_id"), "toxic")
    return _without(rows, score_toxicity(texts, labels).filter("score >= 0.7"))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that one with a smaller id holds; ``n_chars`` follows the text."""
    changed = F.col("n_dropped") > 0
    new = {"text": F.when(changed, F.col("kept_text")).otherwise(F.col("doc.text"))}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(changed, F.length("kept_text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("doc.n_chars"))
    return drop_repeated_lines(docs).select(*[new.get(x, F.col(f"doc.`{x}`")).alias(x) for x in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; those without an id come last."""
    rows, texts = _keyed(docs)
    groups = group_near_duplicates(texts).select(F.col("doc_id").alias("row"), "component_id")
    members = groups.join(rows.select("row", "doc.doc_id"), "row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id").alias("last"), "doc_id", "row")).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    rows, texts = _keyed(docs)
    return _without(rows, find_benchmark_passages(texts, read_table(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents and their places in sequences of 1,024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the ``documents`` of a folder through all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
