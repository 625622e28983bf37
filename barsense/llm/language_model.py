"""A hidden Markov language model: trained by Baum-Welch over all tasks, scored by the forward recursion."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsense.llm.common import saved, text_bytes, words
from barsense.sources.tables import read_table

#: Stands behind the last word of a text; no word can be equal to it.
END = b"\n"
#: Words that make up at least this share of the training tokens have a count in every task's memory: 2^22 at most.
KNOWN_SHARE = 2.0**-22
#: Those of at least this share are symbols of the hidden Markov model: 2^13 at most. The others share a symbol with
#: the words that end alike.
SYMBOL_SHARE = 2.0**-13
ENDINGS = 256
#: Tokens that are taken through the recursions together.
CHUNK = 300_000


def _ending(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word[-2:]) % ENDINGS


class HiddenMarkovModel:
    """Start, transition and emission probabilities of a few states."""

    def __init__(self, start: np.ndarray, step: np.ndarray, emit: np.ndarray):
        """``start`` has a value for each state, ``step`` a row for each, ``emit`` a row for each symbol."""
        self.start, self.step, self.emit = start / start.sum(), step / step.sum(1, keepdims=True), emit / emit.sum(0)

    @staticmethod
    def _chunks(texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Places of texts, longest first, their symbols position by position, and the texts at each position."""
        sizes = np.array([len(x) for x in texts], np.int64)
        order = np.argsort(-sizes, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(np.cumsum(sizes[order]) // CHUNK)) + 1):
            own = sizes[part]
            if not len(part) or not own[0]:
                continue
            position = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
            symbols = np.concatenate([texts[i] for i in part])[np.argsort(position, kind="stable")]
            yield part, symbols, np.bincount(position)

    def _forward(self, symbols: np.ndarray, active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """State probabilities given the text so far, and each symbol's probability given those before it."""
        states, scale = self.emit[symbols], np.empty(len(symbols))
        at, before = 0, None
        for n in active:
            now = states[at : at + n]
            now *= self.start if before is None else before[:n] @ self.step
            total = now.sum(1)
            now /= total[:, None]
            scale[at : at + n] = total
            before, at = now, at + n
        return states, scale

    def log10(self, texts: list[np.ndarray]) -> np.ndarray:
        """The exact log10 probability of each symbol sequence."""
        out = np.zeros(len(texts))
        for part, symbols, active in self._chunks(texts):
            _, scale = self._forward(symbols, active)
            text = np.arange(len(symbols)) - np.repeat(np.cumsum(active) - active, active)
            out[part] = np.bincount(text, np.log10(scale), len(part))
        return out

    def expected(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How often each state is expected to start a text, follow another and emit each symbol."""
        start, step, emit = np.zeros_like(self.start), np.zeros_like(self.step), np.zeros_like(self.emit)
        for _, symbols, active in self._chunks(texts):
            states, scale = self._forward(symbols, active)
            at, after = len(symbols), None
            for i in range(len(active) - 1, -1, -1):
                n = active[i]
                at -= n
                behind = np.ones((n, len(start)))
                if after is not None:
                    m = len(after)
                    step += self.step * (states[at : at + m].T @ after)
                    behind[:m] = after @ self.step.T
                after = self.emit[symbols[at : at + n]] * behind / scale[at : at + n, None]
                states[at : at + n] *= behind
            start += states[: active[0]].sum(0)
            for k in range(len(start)):
                emit[:, k] += np.bincount(symbols, states[:, k], len(emit))
        return start, step, emit

    @classmethod
    def from_counts(cls, start: np.ndarray, step: np.ndarray, emit: np.ndarray) -> HiddenMarkovModel:
        """The next model; every event keeps a little probability, symbols in proportion to their overall count."""
        overall = (emit.sum(1) + 0.5) / (emit.sum() + 0.5 * len(emit))
        return cls(start + 0.1, step + 0.1, emit + 20 * overall[:, None])


def _train(coded: DataFrame, symbols: np.ndarray, states: int, rounds: int, first_texts: int, seed: int) -> HiddenMarkovModel:
    """Baum-Welch: a bounded sample finds a starting point, then every round counts over all training texts."""
    spark = coded.sparkSession
    training = coded.filter("not held_out").select("symbols")
    few = coded.filter("not held_out and n_tokens <= 2000").orderBy(F.xxhash64("row"), "row").limit(first_texts).select("symbols")
    sample = [np.array(row.symbols, np.int64) for row in few.toLocalIterator()]
    noise = np.random.default_rng(seed).uniform(0.5, 1.5, (len(symbols), states))
    model = HiddenMarkovModel(np.ones(states), np.ones((states, states)) + 20 * np.eye(states), (symbols[:, None] + 0.5) * noise)
    for _ in range(20 if sample else 0):
        model = HiddenMarkovModel.from_counts(*model.expected(sample))

    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(model)

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                found = np.concatenate([np.atleast_2d(x) for x in shared.value.expected(_sequences(batch.column(0)))])
                total = found if total is None else total + found
            if total is not None:
                used = np.flatnonzero(total.any(1))
                yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(x) for x in total[used].T)], ["line", *(f"s{k}" for k in range(states))])

        columns = [f"s{k}" for k in range(states)]
        counts = training.mapInArrow(count, ", ".join(["line long", *(f"{x} double" for x in columns)]))
        total = np.zeros((1 + states + len(symbols), states))
        for row in counts.groupBy("line").agg(*[F.sum(x).alias(x) for x in columns]).collect():
            total[row.line] = row[1:]
        model = HiddenMarkovModel.from_counts(total[0], total[1 : 1 + states], total[1 + states :])
    return model


def _sequences(column: pa.Array) -> list[np.ndarray]:
    ends = np.array(column.offsets)
    values = np.array(column.values)
    return [values[a:b] for a, b in zip(ends, ends[1:], strict=False)]


def score_texts(docs: DataFrame, states: int = 8, rounds: int = 2, first_texts: int = 300, seed: int = 7) -> DataFrame:
    """log10 probabilities of texts under a hidden Markov model and under plain word counts.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``; the model learns from rows that aren't held out.  Returns a row
    for each of them: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one smoothed word counts) and ``score``.

    Each state emits frequent words themselves and the others by their ending, times the word's share, add-one
    smoothed, among those with that ending; so all texts' probabilities add up to one.  Word counts cover all training
    texts.  Those of frequent words fit into memory by their share of the tokens; the others are joined by word.
    ``first_texts`` training texts give Baum-Welch a starting point, and its ``rounds`` count over all of them.

    A null, empty or blank text is an end alone.  Rows may repeat.  Without training rows all words are unknown.
    """
    docs = docs.select("doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), text_bytes("text").alias("text"))
    spark = docs.sparkSession

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[bytes, int] = defaultdict(int)
            for text in batch.column(0).to_pylist():
                for word in words(text):
                    seen[word] += 1
            seen[END] = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.fromiter(map(xxhash.xxh3_64_intdigest, seen), np.uint64, len(seen)).view(np.int64)),
                    pa.array(np.fromiter(map(_ending, seen), np.int32, len(seen))),
                    pa.array(np.fromiter(seen.values(), np.int64, len(seen))),
                ],
                ["word", "ending", "count"],
            )

    partial = docs.filter("not held_out").select("text").mapInArrow(tally, "word long, ending int, count long")
    counts = saved(partial.groupBy("word", "ending").agg(F.sum("count").alias("count")), "language-model")
    tokens, distinct = (x or 0 for x in counts.agg(F.sum("count"), F.count("count")).first())
    known = counts.filter(F.col("count") >= KNOWN_SHARE * tokens).toPandas().sort_values("word")
    own = known["count"].to_numpy() >= SYMBOL_SHARE * tokens
    others = np.zeros((2, ENDINGS))
    for row in counts.filter(F.col("count") < SYMBOL_SHARE * tokens).groupBy("ending").agg(F.sum("count"), F.count("count")).collect():
        others[:, row[0]] = row[1:]
    symbol = np.where(own, ENDINGS + np.cumsum(own) - 1, known["ending"])
    table = spark.sparkContext.broadcast((known["word"].to_numpy(), known["count"].to_numpy(), symbol, np.log10(others.sum(0) + 1)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, count, symbol, room = table.value
        row = TaskContext.get().partitionId() << 33
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                place: dict[bytes, int] = defaultdict(lambda: len(place))
                texts = [np.fromiter(map(place.__getitem__, [*words(text), END]), np.int64) for text in batch.column("text").to_pylist()]
                each = np.fromiter(map(xxhash.xxh3_64_intdigest, place), np.uint64, len(place)).view(np.int64)
                ending = np.fromiter(map(_ending, place), np.int64, len(place))
                found = np.minimum(np.searchsorted(hashes, each), max(len(hashes) - 1, 0))
                there = hashes[found] == each if len(hashes) else np.zeros(len(each), bool)
                found = np.where(there, found, 0)
                code = np.where(there, symbol[found], ending) if len(hashes) else ending
                log_count = np.where(there, np.log10(count[found] + 1.0), 0) if len(hashes) else np.zeros(len(each))
                inner = np.where(code < ENDINGS, log_count - room[ending], 0)
                yield pa.RecordBatch.from_pydict(
                    {
                        "row": pa.array(row + np.arange(batch.num_rows)),
                        "doc_id": batch.column("doc_id"),
                        "held_out": batch.column("held_out"),
                        "n_tokens": pa.array([len(x) for x in texts], pa.int64()),
                        "n_known": pa.array([int(there[x].sum()) for x in texts], pa.int64()),
                        "log_counts": pa.array([log_count[x].sum() for x in texts]),
                        "inner": pa.array([inner[x].sum() for x in texts]),
                        "symbols": pa.array([code[x].astype(np.int32) for x in texts], pa.list_(pa.int32())),
                        "rare": pa.array([each[x[~there[x]]] for x in texts], pa.list_(pa.int64())),
                    }
                )
                row += batch.num_rows

    schema = f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, log_counts double, inner double, symbols array<int>, rare array<long>"
    coded = saved(docs.mapInArrow(encode, schema), "language-model")
    rare = coded.select("row", F.explode("rare").alias("word")).join(counts.filter(F.col("count") < KNOWN_SHARE * tokens), "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("count") + 1)).alias("rare_log"))

    model = _train(coded, np.concatenate([others[0], known["count"].to_numpy()[own]]), states, rounds, first_texts, seed)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path = shared.value.log10(_sequences(batch.column("symbols")))
            yield batch.drop_columns(["symbols"]).append_column("path", pa.array(path))

    plain = coded.drop("rare", "symbols").schema
    scored = coded.drop("rare").mapInArrow(score, plain.add("path", "double")).join(rare, "row", "left").fillna(0, ["rare_known", "rare_log"])
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.col("rare_known")).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + F.col("rare_log") - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        (F.col("path") + F.col("inner") + F.col("rare_log")).alias("score"),
    )


def held_out_text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's score by a model that a seventh of them, by the checksum of their id, is held out from."""
    docs = read_table(spark, data_dir, "documents")
    return score_texts(docs.select("doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % 7 == 2).alias("held_out")))
