"""Personal data in texts: identifiers by their form, and the words near them that would still give them away."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsense.llm.common import saved
from barsense.sources.tables import read_table

#: Kinds of spans, in the order in which those with one start are listed.
KINDS = ["email", "ip", "card", "phone", "term"]
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# a match never starts inside a run of digits, which keeps long runs linear
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^ \t\n\r\x0b\x0c]+")
PUNCTUATION = ".,;:!?()[]{}<>\"'`*_-+=/\\|"
SPANS = "array<struct<kind: string, start: int, end: int>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, looked for around each ``@`` so that long runs of letters cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        local = text[end:at]
        start = end + len(local.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        end = domain.end() if domain else at + 1
        at = text.find("@", end)


def _luhn(digits: str) -> bool:
    doubled = [int(x) for x in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(2 * x - 9 * (x > 4) for x in doubled)) % 10 == 0


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the e-mail and IP addresses, card and phone numbers in a text, sorted; ``kind`` counts in ``KINDS``."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for m in IP.finditer(text):
        parts = [x.lstrip("0") for x in m.group().split(".")]
        if all(len(x) < 3 or len(x) == 3 and x <= "255" for x in parts):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= sum(x.isdigit() for x in m.group()) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _surroundings(text: str, found: list[tuple[int, int, int]], reach: int) -> Iterator[dict]:
    """The words within ``reach`` words of each identifier, with a hash of those words together."""
    words = [m.span() for m in WORD.finditer(text)]
    covered = {i for start, _, end in found for i in range(*_within(words, start, end))}
    for start, kind, end in found:
        first, last = _within(words, start, end)
        near = [i for i in range(max(0, first - reach), min(len(words), last + reach)) if i not in covered]
        terms = [text[slice(*words[i])] for i in near]
        context = xxhash.xxh3_64_intdigest("\n".join(terms)) >> 1
        entity = xxhash.xxh3_64_intdigest(KINDS[kind] + text[start:end].lower()) >> 1
        for i, word in zip(near, terms, strict=True):
            term = word.strip(PUNCTUATION)
            if term:
                at = words[i][0] + word.index(term)
                yield {"entity": entity, "term": term.lower(), "start": at, "end": at + len(term), "context": context}


def _within(words: list[tuple[int, int]], start: int, end: int) -> tuple[int, int]:
    """The range of words that overlap a span."""
    return bisect_left(words, start + 1, key=lambda w: w[1]), bisect_left(words, end, key=lambda w: w[0])


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each term occurs, batch by batch."""
    for batch in batches:
        counts: Counter[str] = Counter()
        for text in batch.column(0).to_pylist():
            counts.update({w.strip(PUNCTUATION) for w in text.lower().split()})
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["term", "n"])


def _revealing(found: DataFrame, texts: DataFrame, disclosure: float, min_contexts: int) -> DataFrame:
    """Pairs of ``entity`` and ``term`` where knowing the term gives away the identifier."""
    near = found.select("row", F.inline("near"))
    pairs = near.groupBy("entity", "term", "context").agg(F.min("row").alias("row")).groupBy("entity", "term").agg(F.count(F.lit(1)).alias("contexts"))
    pairs = saved(pairs.filter(F.col("contexts") >= min_contexts).join(
        near.select("entity", "term", "row").distinct().groupBy("entity", "term").agg(F.count(F.lit(1)).alias("together")), ["entity", "term"]
    ), "personal-pairs")
    counts = texts.mapInArrow(_document_counts, "term string, n long").join(pairs.select("term").distinct(), "term", "left_semi")
    terms = counts.groupBy("term").agg(F.sum("n").alias("n_term"))
    entities = near.select("entity", "row").distinct().groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"))
    total = found.count()
    information = F.log(F.lit(total) / F.col("n_entity"))
    shared = F.log(F.lit(total) * F.col("together") / (F.col("n_entity") * F.col("n_term")))
    return pairs.join(terms, "term").join(entities, "entity").filter(shared >= disclosure * information).select("entity", "term")


def find_personal_data(docs: DataFrame, disclosure: float = 0.9, min_contexts: int = 3, reach: int = 8) -> DataFrame:
    """``doc_id`` and ``spans`` (``kind``, ``start``, ``end`` in code points, end exclusive) of every row of ``docs``.

    E-mail and IP addresses, card and phone numbers are found by their form.  Blanking them isn't enough where a
    name or a customer number always stands beside the same address.  So the corpus is asked how much each word
    within ``reach`` words of an identifier tells about it: their pointwise mutual information, as a share of what
    the identifier itself would tell.  Words at ``disclosure`` or more become spans of kind ``term`` wherever they
    stand near that identifier.  At least ``min_contexts`` different surroundings must show the pair; copies of a
    passage count once.

    Null and empty texts have no spans; long ones are read whole, in linear time.  Rows that repeat or lack a
    ``doc_id`` are judged one by one.  Other columns are ignored.  An empty table gives an empty result.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        word = pa.list_(pa.struct([("entity", pa.int64()), ("term", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("context", pa.int64())]))
        for batch in batches:
            spans, near = [], []
            for text in batch.column("text").to_pylist():
                found = identifiers(text)
                spans.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in found])
                near.append(list(_surroundings(text, found, reach)) if found else [])
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), pa.array(spans, span), pa.array(near, word)], ["row", "doc_id", "spans", "near"])

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    found = T.StructType.fromDDL(f"spans {SPANS}, near array<struct<entity: long, term: string, start: int, end: int, context: long>>")
    schema = T.StructType([T.StructField("row", T.LongType()), docs.schema["doc_id"], *found])
    keyed = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = saved(keyed.mapInArrow(scan, schema), "personal-data")

    near = found.select("row", F.inline("near")).join(_revealing(found, texts, disclosure, min_contexts), ["entity", "term"])
    terms = near.groupBy("row").agg(F.collect_set(F.struct(F.lit("term").alias("kind"), "start", "end")).alias("terms"))
    order = F.array(*map(F.lit, KINDS))
    rank = lambda s: F.struct(s["start"], F.array_position(order, s["kind"]), s["end"])
    both = F.concat("spans", F.coalesce("terms", F.array().cast(SPANS)))
    ordered = F.transform(F.array_sort(F.transform(both, lambda s: F.struct(rank(s).alias("at"), s.alias("span")))), lambda s: s["span"])
    return found.select("row", "doc_id", "spans").join(terms, "row", "left").select("doc_id", ordered.alias("spans"))


@F.pandas_udf(T.StringType())
def sanitised(text: pd.Series, spans: pd.Series) -> pd.Series:
    """A text without its spans: identifiers give way to their kind, terms with digits to zeros, other terms vanish."""

    def clean(text: str | None, spans) -> str | None:
        if text is None or spans is None or not len(spans):
            return text
        parts, done = [], 0
        for span in spans:
            start, end = max(span["start"], done), span["end"]
            if end > done:
                old = text[start:end]
                shape = re.sub("[0-9]", "0", old) if re.search("[0-9]", old) else ""
                parts += [text[done:start], shape if span["kind"] == "term" else f"[{span['kind']}]"]
                done = end
        return "".join([*parts, text[done:]])

    return pd.Series([clean(*x) for x in zip(text, spans, strict=True)], dtype=object)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many identifiers of each kind every document holds, and where all its personal data stands."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = _listed(F.filter("spans", lambda s: s["kind"] != "term"))
    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(base.cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
