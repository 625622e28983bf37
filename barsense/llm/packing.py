"""Pack tokenised documents into sequences of a fixed length with little room left over."""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tiktoken import Encoding
from tokenizers import Tokenizer

from barsense.llm.common import saved
from barsense.sources.tables import read_table

#: How byte-level BPE tokenizers cut a text before they merge bytes.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words that a worker remembers the ids of before it starts anew.
MAX_WORDS = 700_000


class WordEncoder:
    """Token ids, as little-endian unsigned 32-bit integers, from a byte-level BPE tokenizer file.

    Such a tokenizer never joins what stands on both sides of a space that follows a visible character.  So most texts
    can be put together from their words, each of which is encoded once; the others are encoded whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = tuple(x.content for x in self.tokenizer.get_added_tokens_decoder().values())
        # The file writes bytes as characters: visible ones as themselves, the others from code point 256 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(x): x for x in visible} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in visible)}
        ranks = {bytes(map(byte.__getitem__, x)): i for x, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if x not in self.special}
        self.words = Encoding("words", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes | None] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        """Ids of words, by a faster reader of the same vocabulary; those of special tokens are left to ``_whole``."""
        return [array("I", self.words.encode_ordinary(x)).tobytes() for x in texts]

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _learn(self, new: set[str]) -> None:
        """Encode words as they stand behind a space; closing punctuation is always a token of its own."""
        bare = {x: base for x in new if (base := x.rstrip(".,;:!?")) != x and base[-1:].isalpha()}
        plain = [x for x in {*new, *bare.values()} if x not in bare and x not in self.known and x and not x[-1].isspace()]
        self.known.update(dict.fromkeys(new))
        self.known.update(zip(plain, self._encode([f" {x}" for x in plain]), strict=True))
        tails = [*{x[len(base) :] for x, base in bare.items()}]
        closing = dict(zip(tails, self._encode(tails), strict=True))
        self.known.update({x: self.known[base] + closing[x[len(base) :]] for x, base in bare.items()})

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for at in range(0, len(texts), 500):
            some = texts[at : at + 500]
            parts = [text.split(" ") for text in some]
            heads = self._encode([x[0] for x in parts])
            if len(self.known) > MAX_WORDS:
                self.known.clear()
            self._learn({x for own in parts for x in own[1:] if x not in self.known})
            for text, head, own in zip(some, heads, parts, strict=True):
                ids = [self.known[x] for x in own[1:]]
                plain = None not in ids and not own[0][-1:].isspace() and not any(x in text for x in self.special)
                yield b"".join([head, *ids]) if plain else self._whole(text)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each worker process, which goes on to use it in later tasks."""
    return WordEncoder(path)


def plan_sequences(counts: dict[int, int], room: int) -> list[tuple[int, int, int, int, int]]:
    """Best fit for runs of equally long pieces: (length, first rank, end rank, first sequence, offset) each.

    Pieces of one length are interchangeable, and so are gaps of one size.  From the longest on, each run of pieces
    goes to the run of gaps that is the next one up in size; where it holds more pieces than there are gaps, the lowest
    ranks win and the others look again.  The gaps shrink by what they took, and when none is left that fits, new
    sequences are opened.  The work depends on ``room`` alone, not on the number of pieces.
    """
    plan, opened = [], 0
    gaps: list[tuple[int, int, int]] = []  # free room, first sequence, number of sequences
    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            at = bisect_left(gaps, (length, 0, 0))
            if at == len(gaps):
                fresh = -((rank - total) // (room // length))
                insort(gaps, (room, opened, fresh))
                opened += fresh
                continue
            free, first, number = gaps.pop(at)
            taken = min(number, total - rank)
            plan.append((length, rank, rank + taken, first, room - free))
            if free > length:
                insort(gaps, (free - length, first, taken))
            if taken < number:
                insort(gaps, (free, first + taken, number - taken))
            rank += taken
    return plan


def pack_documents(docs: DataFrame, tokenizer: str, room: int = 1024, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and place every document in sequences of at most ``room`` tokens.

    A document is its token ids and ``end_id``.  Only documents longer than ``room`` are cut, into full pieces behind a
    first one that takes what is over.  Returns a row for each piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (its place there); with
    ``with_ids`` also ``ids``.

    Each task numbers its pieces by length as it tokenises; a count for each task and length makes these numbers
    unique.  ``plan_sequences`` works on the counts by length, at most ``room`` of them, and a join puts its decisions
    into effect.  ``tokenizer`` is a byte-level BPE file that every executor can open.

    A null or empty text is one piece that holds ``end_id`` alone.  Rows may repeat; each is packed on its own.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ranks, task = word_encoder(tokenizer), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for row, ids in enumerate(encoder.encode(batch.column(1).to_pylist())):
                ids += end
                total = len(ids) // 4
                start, stop = 0, (total - 1) % room + 1
                for piece in range(-(-total // room)):
                    part = ids[4 * start : 4 * stop]
                    length = stop - start
                    rows.append((row, piece, start, length, crc32(part), ranks[length], part if with_ids else None))
                    ranks[length] += 1
                    start, stop = stop, stop + room
            row, piece, start, length, crc, rank, ids = zip(*rows, strict=True) if rows else [()] * 7
            columns = {
                "doc_id": batch.column(0).take(pa.array(row, pa.int64())),
                "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()),
                "ids_crc32": pa.array(crc, pa.int64()),
                "task": pa.array([task] * len(row), pa.int64()),
                "rank": pa.array(rank, pa.int64()),
            }
            if with_ids:
                columns["ids"] = pa.array([np.frombuffer(x, "<u4").astype(np.int32) for x in ids], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task long, rank long" + ", ids array<int>" * with_ids
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    pieces = saved(texts.mapInArrow(cut, schema), "packing")

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = pieces.groupBy("task", "length").count()
    by_task = by_task.select("task", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    counts = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = docs.sparkSession.createDataFrame(
        plan_sequences(counts, room), "length long, first_rank long, end_rank long, first_sequence long, offset long"
    )
    place = F.col("rank") + F.col("before")
    return (
        pieces.join(by_task, ["task", "length"])
        .withColumn("place", place)
        .join(F.broadcast(plan), "length")
        .filter("place >= first_rank and place < end_rank")
        .withColumn("sequence_id", F.expr("first_sequence + place - first_rank"))
        .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *["ids"] * with_ids)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1,024 tokens, by the tokenizer in TOKENIZER_DIR."""
    return pack_documents(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
