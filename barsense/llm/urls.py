"""Decide which pages to keep by their URLs alone."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from barsense.llm.common import saved
from barsense.sources.tables import read_table

#: What the query blocks and allows: host and the start of the path.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Words of unwanted topics. Hosts that hold one are the classifier's first examples of what to block.
UNWANTED = (
    "ads adult bet bets betting casino cheap escort farm free gambling lottery malware nude pills poker porn sex slots "
    "spam torrent track viagra warez win xxx"
).split()

LETTERS = re.compile(r"[a-z]+")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Longest word that segmentation looks for.
LONGEST = 20
#: Shares that each host's pages are dealt into for joins, so that a host with very many doesn't fill one task.
SHARES = 16


def host_and_path(url: str) -> tuple[Column, Column]:
    """What stands behind the first ``://``: the host up to ``/``, ``?`` or ``#``, A-Z in lower case, and the path."""
    rest = F.when(F.contains(F.col(url), F.lit("://")), F.expr(f"substring(`{url}`, locate('://', `{url}`) + 3)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits ``host``, or a domain above it, and the start of ``path``; else null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda x: (len(x), x)):
        domain, slash, start = rule.partition("/")
        fits = (F.col("host") == domain) | F.endswith("host", F.lit(f".{domain}"))
        out = F.when(fits & F.startswith("path", F.lit(slash + start)), F.lit(rule)).otherwise(out)
    return out


class WordSplitter:
    """Splits concatenated words so that the product of their shares in a text collection is largest."""

    def __init__(self, counts: dict[str, int], total: int):
        self.total = total or 1
        self.cost = {word: -math.log(n / self.total) for word, n in counts.items()}
        self.unknown = math.log(self.total + 1) + 2

    def split(self, name: str, rare: dict[str, int]) -> list[str]:
        """Viterbi over all cuts, with the counts of ``rare`` words besides; an unknown stretch costs more the longer it is."""
        more = {word: -math.log(n / self.total) for word, n in rare.items()}
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            ways = []
            for start in range(max(0, end - LONGEST), end):
                word = name[start:end]
                cost = more[word] if word in more else self.cost.get(word, self.unknown + 3 * len(word))
                ways.append((best[start][0] + cost, start))
            best.append(min(ways))
        out, end = [], len(name)
        while end:
            start = best[end][1]
            out.append(name[start:end])
            end = start
        return out[::-1]


def _most_frequent(counts: DataFrame, key: str, n: int) -> tuple[list[Row], DataFrame]:
    """The ``n`` rows of ``counts`` (``key``, ``n`` and others) with the largest ``n``, and a table of all others."""
    top = [*counts.orderBy(F.desc("n"), key).limit(n).toLocalIterator()]
    if not top:
        return top, counts
    return top, counts.filter((F.col("n") < top[-1].n) | ((F.col("n") == top[-1].n) & (F.col(key) > top[-1][key])))


def judge_urls(pages: DataFrame, rules: dict[str, str], max_words: int = 50_000) -> DataFrame:
    """Allow or block each of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits, else null), ``verdict`` and ``score``, the
    classifier's log odds that the page is unwanted.  Rules come first; where none fits, the page is blocked if those
    odds are positive.

    The words of the pages' texts tell how to split host names.  A naive Bayes classifier learns the words of all hosts
    and paths, each host once for each word: hosts that hold an ``UNWANTED`` word are examples of one class, the others
    of the other.  Each task holds the ``max_words`` most frequent words of either kind; all others are joined to the
    hosts and pages that have them, so the result doesn't depend on ``max_words``.

    A null URL or one without ``://`` has an empty host and path and is allowed.  Rows may repeat.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for html in batch.column(0).to_pylist():
                seen.update(x for x in LETTERS.findall(re.sub(r"<[^>]*>", " ", html or "").lower()) if len(x) <= LONGEST)
            yield pa.RecordBatch.from_arrays([pa.array([*seen], pa.string()), pa.array([*seen.values()], pa.int64())], ["word", "n"])

    counts = pages.select("html").mapInArrow(tally, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = saved(counts.filter(F.length("word") > 1), "url-words")
    top, rest = _most_frequent(counts, "word", max_words)
    often = top[0].n if top else 1
    total = counts.filter(~F.col("word").isin(UNWANTED)).agg(F.sum("n")).first()[0] or 0
    frequent = {row.word: row.n for row in top} | dict.fromkeys(UNWANTED, often)
    splitter = pages.sparkSession.sparkContext.broadcast(WordSplitter(frequent, total + often * len(UNWANTED)))

    host, path = host_and_path("url")
    parts = pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), path.alias("path"))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, found = [], []
            for host in batch.column(0).to_pylist():
                names = LETTERS.findall(host)
                own = {name[i:j] for name in names for i in range(len(name)) for j in range(i + 2, min(i + LONGEST, len(name)) + 1)}
                own -= splitter.value.cost.keys()
                hosts += [host] * len(own)
                found += own
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(found, pa.string())], ["named", "word"])

    rare = parts.select("host").distinct().mapInArrow(stretches, "named string, word string").join(rest, "word")
    rare = rare.groupBy("named").agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("rare"))
    rare = rare.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    share = F.pmod(F.xxhash64("page_id", "path"), F.lit(SHARES)).cast("int")
    parts = parts.withColumn("own", share).join(rare, (F.col("host") == F.col("named")) & (F.col("own") == F.col("share")), "left")
    parts = parts.select(F.monotonically_increasing_id().alias("row"), "page_id", "host", "path", "rare")

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: dict[str, list[str]] = {}
        for batch in batches:
            found, unwanted = [], []
            for host, path, rare in zip(*(batch.column(x).to_pylist() for x in ("host", "path", "rare")), strict=True):
                if host not in own:
                    own[host] = [word for name in LETTERS.findall(host) for word in splitter.value.split(name, dict(rare or ()))]
                    if len(own) > 100_000:
                        own = {host: own[host]}
                found.append([*own[host], *(f"/{x}" for x in LETTERS.findall(path.lower()))])
                unwanted.append(any(x in UNWANTED for x in own[host]))
            yield batch.select(["row", "page_id", "host", "path"]).append_column("tokens", pa.array(found, pa.list_(pa.string()))).append_column("unwanted", pa.array(unwanted, pa.bool_()))

    split = saved(parts.mapInArrow(tokens, "row long, page_id long, host string, path string, tokens array<string>, unwanted boolean"), "urls")
    classes = {row.unwanted: row.n for row in split.filter("host <> ''").select("host", "unwanted").distinct().groupBy("unwanted").agg(F.count("*").alias("n")).collect()}
    by_host = split.select("host", "unwanted", F.explode("tokens").alias("token")).groupBy("host", "unwanted", "token").agg(F.count("*").alias("n"))
    by_token = by_host.groupBy("token").agg(F.count_if("unwanted").alias("bad"), F.count_if(~F.col("unwanted")).alias("good"), F.sum("n").alias("n"))
    by_token = saved(by_token, "url-tokens")
    sums = by_token.agg(F.sum("bad"), F.sum("good"), F.count("*")).first()
    smooth = 0.05
    prior = math.log((classes.get(True, 0) + 1) / (classes.get(False, 0) + 1))
    room = [(n or 0) + smooth * (sums[2] + 1) for n in sums[:2]]
    weight = F.log((F.col("bad") + smooth) / room[0]) - F.log((F.col("good") + smooth) / room[1])
    top, rest = _most_frequent(by_token.select("token", "n", weight.alias("weight")), "token", max_words)
    model = pages.sparkSession.sparkContext.broadcast({row.token: row.weight for row in top})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens").to_pylist()
            odds = [prior + sum(model.value.get(x, 0.0) for x in found) for found in tokens]
            others = [[x for x in found if x not in model.value] for found in tokens]
            batch = batch.select(["row", "page_id", "host", "path"]).append_column("score", pa.array(odds, pa.float64()))
            yield batch.append_column("others", pa.array(others, pa.list_(pa.string())))

    scored = saved(split.mapInArrow(score, "row long, page_id long, host string, path string, score double, others array<string>"), "urls")
    others = scored.select("row", F.explode("others").alias("token")).join(rest, "token").groupBy("row").agg(F.sum("weight").alias("more"))
    scored = scored.join(others, "row", "left").withColumn("score", F.col("score") + F.coalesce("more", F.lit(0.0)))
    scored = scored.withColumn("rule", longest_rule(rules))
    by_rule = F.create_map(*[F.lit(x) for rule in rules.items() for x in rule]) if rules else F.lit(None)
    verdict = F.when(F.col("rule").isNotNull(), F.try_element_at(by_rule, "rule") if rules else F.lit(None))
    verdict = verdict.when((F.col("host") != "") & (F.col("score") > 0), "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL by ``RULES`` and the classifier."""
    return judge_urls(read_table(spark, data_dir, "pages"), RULES)
