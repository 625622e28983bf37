"""Score texts for toxicity by the labelled examples that are most like them."""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsense.llm.common import saved
from barsense.sources.tables import read_table

WORD = re.compile(r"\w+")
#: Turns the bytes of ASCII characters that are in no word into spaces.
SPACED = bytes(i if i > 127 or WORD.match(chr(i)) else 32 for i in range(256))
#: Besides whole words, their first letters are terms, so that one stem counts in all its forms.
STEMS = (4, 5, 6, 7)
#: Votes of the share of toxic examples overall, which each score starts from; a neighbour has 1 to 400.
PRIOR = 2.0


def count_words(text: str) -> Counter[str]:
    """How often a text has each lower-cased word."""
    plain = text.lower().encode().translate(SPACED).decode()
    found = Counter(plain.split())
    if not plain.isascii():  # such a part may hold several words, or none
        for part in [x for x in found if not x.isascii() and not x.isalnum()]:
            n = found.pop(part)
            for word in WORD.findall(part):
                found[word] += n
    return found


def _hashes(words: Iterable[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def _terms(word: str) -> set[str]:
    return {word, *(f"{word[:n]}*" for n in STEMS if len(word) >= n)}


class Block:
    """Examples that are compared together: how much each term can add to a cosine here, and what it adds for each."""

    def __init__(self, examples: np.ndarray, terms: np.ndarray, weights: np.ndarray, owners: np.ndarray):
        self.examples = examples
        order = np.argsort(terms, kind="stable")
        terms, weights, owners = terms[order], weights[order], owners[order]
        self.terms, self.starts, length = np.unique(terms, return_index=True, return_counts=True)
        self.most = np.maximum.reduceat(weights, self.starts) if len(terms) else weights
        # terms of many examples stand in a matrix, the others in lists of their examples
        common = length * 24 >= len(examples)
        self.column = np.where(common, np.cumsum(common) - 1, -1)
        self.matrix = np.zeros((int(common.sum()), len(examples)), np.float32)
        column = np.repeat(self.column, length)
        self.matrix[column[column >= 0], owners[column >= 0]] = weights[column >= 0]
        self.starts = np.append(0, np.cumsum(np.where(common, 0, length)))
        self.owners, self.weights = owners[column < 0], weights[column < 0]

    def cosines(self, texts: list[tuple[np.ndarray, np.ndarray]], least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of the texts (their terms and weights) that may reach their ``least`` cosine here, and their cosines with all examples."""
        terms, weights = (np.concatenate(x) for x in zip(*texts, strict=True))
        row = np.repeat(np.arange(len(texts)), [len(x) for x, _ in texts])
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        held = self.terms[at] == terms
        at, weights, row = at[held], weights[held], row[held]
        column = self.column[at]
        common = column >= 0
        query = np.zeros((len(texts), len(self.matrix)), np.float32)
        query[row[common], column[common]] = weights[common]
        found = query @ self.matrix
        at, weights, row = at[~common], weights[~common], row[~common]
        near = found.max(axis=1) + np.bincount(row, self.most[at] * weights, len(texts)) >= least - 1e-6
        if not near.all():
            counted = near[row]
            at, weights, row = at[counted], weights[counted], (np.cumsum(near) - 1)[row[counted]]
            found = found[near]
        # a few texts at a time, whose lists stay in the processor's cache
        for few in range(0, len(found), 16):
            part, (start, end) = found[few : few + 16], np.searchsorted(row, [few, few + 16])
            starts, length = self.starts[at[start:end]], self.starts[at[start:end] + 1] - self.starts[at[start:end]]
            entries = np.repeat(starts - np.cumsum(length) + length, length) + np.arange(length.sum())
            cell = np.repeat((row[start:end] - few) * part.shape[1], length) + self.owners[entries]
            part += np.bincount(cell, self.weights[entries] * np.repeat(weights[start:end], length), part.size).reshape(part.shape)
        return np.flatnonzero(near), found


class BlockMaxIndex:
    """Exact nearest neighbours by cosine over sparse unit vectors.

    Many texts are compared with a block at once: their common terms by a matrix product, the others by lists of the
    examples that hold them.  Examples that share their most common term, and so mostly their language, stand in the same
    blocks.  The greatest weights in a block bound a text's cosines there; where the bound is below the neighbours found
    so far, the lists are skipped.
    """

    def __init__(self, terms: np.ndarray, weights: np.ndarray, lengths: np.ndarray, labels: np.ndarray, ids: np.ndarray, size: int = 10_000):
        self.labels, self.ids, self.blocks = labels, ids, []
        if not len(ids):
            return
        times, ends = np.bincount(terms), np.cumsum(lengths)
        leading = np.array([part[times[part].argmax()] for part in np.split(terms, ends[:-1])])
        order = np.argsort(leading, kind="stable")
        for examples in np.split(order, range(size, len(order), size)):
            entries = np.concatenate([np.arange(ends[i] - lengths[i], ends[i]) for i in examples])
            owners = np.repeat(np.arange(len(examples), dtype=np.int32), lengths[examples])
            self.blocks.append(Block(examples, terms[entries], weights[entries], owners))

    def nearest(self, texts: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Places and cosines of each text's ``k`` nearest examples, the nearest first; of equally near ones the first."""
        best = [(np.empty(0, int), np.empty(0))] * len(texts)
        for block in self.blocks:
            least = np.array([cosines[-1] if len(places) == k else -np.inf for places, cosines in best])
            near, found = block.cosines(texts, least)
            lowest = np.partition(found, -k, axis=1)[:, -k] - 1e-6 if found.shape[1] > k else np.full(len(found), -np.inf)
            for i, row, low in zip(near, found, lowest, strict=True):
                close = np.flatnonzero(row >= low)
                places, cosines = np.append(best[i][0], block.examples[close]), np.append(best[i][1], np.round(row[close].astype(float), 6))
                first = np.lexsort((places, -cosines))[:k]
                best[i] = places[first], cosines[first]
        return best


def _pick_terms(examples: DataFrame, most: int) -> list[str]:
    """Terms that tell toxic examples, each chosen for those that the ones before it leave open."""

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean, toxic = Counter(), Counter()
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                (toxic if label else clean).update({x for word in {*WORD.findall(text.lower())} for x in _terms(word)})
            terms = [*toxic.keys() | clean.keys()]
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([toxic[x] for x in terms], pa.int64()), pa.array([clean[x] for x in terms], pa.int64())], ["term", "toxic", "clean"])

    totals = examples.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not totals[0] or not totals[1]:
        return []
    counts = examples.select("text", "toxic").mapInArrow(presence, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    lift = (F.col("toxic") / totals[0]) / ((F.col("clean") + 0.5) / totals[1])
    likely = counts.filter((F.col("toxic") >= 3) & (lift >= 5)).orderBy(F.desc(F.col("toxic") * F.log(lift)), "term").limit(most)
    found = likely.select("term", "clean").collect()
    place = {row.term: i for i, row in enumerate(found)}

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[*{place[x] for word in {*WORD.findall(text.lower())} for x in _terms(word) if x in place}] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column("toxic")], ["terms", "toxic"])

    rows = examples.filter("toxic = 1").select("text", "toxic").mapInArrow(hits, "terms array<int>, toxic int").toArrow()
    lists = rows.column("terms").combine_chunks()
    open_ = np.zeros((len(lists), len(place)), np.uint8)
    open_[np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()] = 1
    names, picked = [*place], []
    clean = np.array([row.clean for row in found]) / totals[1]
    while len(open_):
        gain = open_.sum(0)
        value = np.where(gain >= 3, gain * np.log((gain / totals[0] + 1e-9) / (clean + 0.5 / totals[1])), 0)
        if value.max(initial=0) <= 3:
            break
        picked.append(names[best := int(value.argmax())])
        open_ = open_[open_[:, best] == 0]
    return picked


def score_toxicity(docs: DataFrame, labels: DataFrame, neighbours: int = 11, max_examples: int = 10_000, max_terms: int = 3_000) -> DataFrame:
    """Score ``docs`` (``doc_id``, ``text``) by a distance-weighted vote of the nearest labelled ones.

    ``labels`` (``doc_id``, ``toxic``) says which of the documents are examples.  Returns a row for each row of
    ``docs``: ``doc_id``, ``score`` (0 to 1) and ``evidence``, the ids of the nearest examples.

    At most ``max_examples`` labelled documents, by a hash of their ids, serve as examples, and at most ``max_terms`` terms
    are tried for telling the toxic ones apart.  Texts are compared by the
    cosine of TF-IDF vectors over all their words; terms that set the toxic examples apart count once more, with a
    weight that all words of a text together match.  Inverse document frequencies cover all documents; a word that no
    example holds counts as the rarest.  The vote starts from the examples' overall share of toxic ones, so it stays
    near that where neighbours are far away.

    A null, empty or blank text has that share as its score and no evidence, and so has every text if no label is left.
    Null labels are ignored; of repeated labels the highest counts.
    """
    chosen = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = saved(chosen.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples), "toxicity")
    text = F.coalesce("text", F.lit("")).alias("text")
    examples = saved(docs.select("doc_id", text).join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]), "toxicity")
    place = {term: i for i, term in enumerate(_pick_terms(examples, max_terms))}
    n_picked = len(place)

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _hashes({x for text in batch.column(0).to_pylist() for x in WORD.findall(text.lower())})
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["word"])

    words = examples.select("text").mapInArrow(distinct_words, "word long").distinct().toPandas()["word"].to_numpy(np.int64).view(np.uint64)
    n_terms = n_picked + len(words)
    # the last place stands for all words that no example holds
    vocabulary = docs.sparkSession.sparkContext.broadcast(np.append(np.sort(words), np.uint64(2**64 - 1)))
    # only words that begin like a picked term can have one
    beginnings = {term[: STEMS[0]] for term in place}

    def count(text: str) -> tuple[dict[int, int], np.ndarray, list[int]]:
        """How often a text has each picked term; the terms of its distinct words, and how often it has each."""
        found = count_words(text)
        hashes = _hashes(found)
        at = np.searchsorted(vocabulary.value, hashes)
        at[vocabulary.value[at] != hashes] = len(vocabulary.value) - 1
        picked: dict[int, int] = {}
        for word, n in found.items():
            if word[: STEMS[0]] in beginnings:
                for term in [place[x] for x in _terms(word) if x in place]:
                    picked[term] = picked.get(term, 0) + n
        return picked, n_picked + at, [*found.values()]

    def document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(n_terms + 1, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                picked, own, _ = count(text)
                times[np.array([*picked], int)] += 1
                times[own[own < n_terms]] += 1
                times[n_terms] += 1
        found = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(times[found], pa.int64())], ["term", "n"])

    frequency = np.zeros(n_terms + 1)
    found = docs.select(text).mapInArrow(document_frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    frequency[found["term"].to_numpy(int)] = found["n"]
    rarity = docs.sparkSession.sparkContext.broadcast(np.log((1 + frequency[-1]) / (1 + np.append(frequency[:-1], 0))) + 1)

    def unit(text: str) -> tuple[np.ndarray, np.ndarray]:
        """The known terms of a text and their weights in its unit vector; none for a text without words."""
        picked, own, each = count(text)
        if not each:
            return np.empty(0, np.int32), np.empty(0)
        at = np.array([*picked, *own], np.int32)
        times = np.array([*picked.values(), *each], float)
        weights = (1 + np.log(times)) * rarity.value[at]
        words = weights[len(picked) :]
        words *= (1 + np.log(times[len(picked) :].sum())) / np.linalg.norm(words)
        known = at < n_terms
        return at[known], (weights / np.linalg.norm(weights))[known]

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [unit(text) for text in batch.column("text").to_pylist()]
            terms, weights = pa.array([x for x, _ in found], pa.list_(pa.int32())), pa.array([x for _, x in found], pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), terms, weights], ["doc_id", "toxic", "terms", "weights"])

    known = examples.select(F.col("doc_id").cast("long").alias("doc_id"), "toxic", "text").mapInArrow(vectors, "doc_id long, toxic int, terms array<int>, weights array<float>")
    known = known.filter(F.size("terms") > 0).orderBy("doc_id").toArrow().combine_chunks()
    toxic = known["toxic"].to_numpy().astype(float)
    share = float(toxic.mean()) if len(toxic) else 0.0
    terms, weights = (known[x].combine_chunks() for x in ("terms", "weights"))
    index = BlockMaxIndex(terms.flatten().to_numpy(), weights.flatten().to_numpy(), terms.value_lengths().to_numpy(), toxic, known["doc_id"].to_numpy())
    del known, terms, weights
    index = docs.sparkSession.sparkContext.broadcast(index)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            scores, evidence = [share] * len(texts), [[] for _ in texts]
            worded = [i for i, text in enumerate(texts) if len(index.value.ids) and WORD.search(text)]
            for group in itertools.batched(worded, 64):
                for i, (places, cosines) in zip(group, index.value.nearest([unit(texts[i]) for i in group], neighbours), strict=True):
                    votes = (1.05 - np.minimum(cosines, 1)) ** -2.0
                    scores[i] = float((votes @ index.value.labels[places] + PRIOR * share) / (votes.sum() + PRIOR))
                    evidence[i] = index.value.ids[places[:5]].tolist()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))], ["doc_id", "score", "evidence"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(vote, "doc_id long, score double, evidence array<long>")


def held_out_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learnt without the labels of a third of them by the checksum of their id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    scored = score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels").filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")
