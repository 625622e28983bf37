"""Lexicon scoring and sentiment roll-ups checked against a plain-Python rendering of the rules."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from barsense.operators import sentiment as sent
from barsense.plans import social
from barsense.sources.store import write_table
from barsense.sources.tables import read_table

NEG = {"not", "no", "never", "dont", "isnt", "cant", "wont", "didnt", "doesnt", "nothing"}


def py_clean(t):
    t = "" if t is None else t
    t = re.sub(r"http\S+|www\S+", "", t)
    t = re.sub(r"@\w+", "", t)
    t = re.sub(r"#(\w+)", r"\1", t)
    t = re.sub(r"\s+", " ", t)
    t = re.sub(r"[^\w\s.!?]", "", t)
    return t.strip()


def py_scores(text, lex):
    toks = [w.strip(".!?") for w in py_clean(text).lower().split()]
    toks = [w for w in toks if w]
    over = dict(sent.FINANCE_VALENCE)
    vals, pols, subs = [], [], []
    for i, w in enumerate(toks):
        v = over.get(w, lex.get(w, {}).get("valence") or 0.0)
        if v and any(p in NEG for p in toks[max(0, i - 3): i]):
            v *= -0.74
        vals.append(v)
        if lex.get(w, {}).get("polarity") is not None:
            pols.append(lex[w]["polarity"])
        if lex.get(w, {}).get("subjectivity") is not None:
            subs.append(lex[w]["subjectivity"])
    if not toks:
        return dict(compound=0.0, positive=0.0, negative=0.0, neutral=0.0, polarity=0.0, subjectivity=0.0)
    s = sum(vals)
    p = sum(v + 1 for v in vals if v > 0)
    n = sum(1 - v for v in vals if v < 0)
    z = sum(1 for v in vals if v == 0)
    tot = p + n + z
    return dict(compound=s / math.sqrt(s * s + 15), positive=p / tot, negative=n / tot, neutral=z / tot,
                polarity=sum(pols) / len(pols) if pols else 0.0, subjectivity=sum(subs) / len(subs) if subs else 0.0)


def py_lexicon(rows):
    acc = {}
    for w, v, p, s in rows:
        d = acc.setdefault(w.strip().lower(), {"valence": [], "polarity": [], "subjectivity": []})
        for k, x in (("valence", v), ("polarity", p), ("subjectivity", s)):
            if x is not None:
                d[k].append(x)
    return {w: {k: (sum(x) / len(x) if x else None) for k, x in d.items()} for w, d in acc.items()}


# Made-up posts for the test: negation, degree of valence, links, mentions, emoji, empty and null texts.
TEXTS = [
    "Stock is not good today, terrible crash!!",
    "@trader #ORVNX rally and SURGE http://example.test/x profit",
    "no idea... nothing bad here",
    "🚀🚀",
    "",
    None,
    "   ",
    "gain gain gain but loss",
    "Don't sell: growth is strong, dont panic",
]


def test_scores_match_rules(spark, data_root):
    lex_df = read_table(spark, os.path.join(data_root, "sf0.001"), "lexicon")
    lex = py_lexicon([tuple(r) for r in lex_df.collect()])
    posts = read_table(spark, os.path.join(data_root, "sf0.001"), "posts").select("text").limit(300).collect()
    texts = TEXTS + [r.text for r in posts]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    scored = sent.score_texts(df, "text", sent.prepare_lexicon(spark, lex_df), carry=["id"]).collect()
    assert len(scored) == len(texts)
    for r in scored:
        want = py_scores(texts[r.id], lex)
        for k, v in want.items():
            assert r[k] == pytest.approx(v, abs=1e-12), (texts[r.id], k)
        assert r.combined_polarity == pytest.approx((want["polarity"] + want["compound"]) / 2, abs=1e-12)


def test_panel_carries_friday_into_monday(spark):
    fri, sat, mon = dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 6), dt.datetime(2024, 1, 8)
    b = spark.createDataFrame([("A", fri, 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0), ("A", mon, 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0)],
                              "symbol string, ts timestamp_ntz, open double, high double, low double, close double, "
                              "volume bigint, dividends double, stock_splits double")
    d = spark.createDataFrame(
        [("A", fri.date(), 3, 10, 1, 1, 1, 0.5, None, 0.5, None, 0.0, None),
         ("A", sat.date(), 7, 99, 9, 9, 9, 0.1, None, 0.9, None, 0.0, None)],
        "symbol string, day date, news_count bigint, likes bigint, retweets bigint, replies bigint, quotes bigint, "
        "positive_mean double, positive_std double, neutral_mean double, neutral_std double, negative_mean double, "
        "negative_std double")
    out = {r.ts: r for r in social.clean_panel(b, d).collect()}
    assert out[mon].news_count == 3 and out[mon].likes == 10 and out[mon].positive_mean == 0.5


def test_the_panel_scores_posts_once(spark, tmp_path, monkeypatch):
    # a bar, a post and a word made up for the test
    tables = {
        "bars": "'A' symbol, '2024-01-05' datetime, 1D open, 1D high, 1D low, 1D close, 1L volume",
        "posts": "1L post_id, 'A' symbol, '2024-01-05 10:00:00' datetime, 'good news' text, 1L likes, 1L retweets, 1L replies, 1L quotes",
        "lexicon": "'good' word, 1.9D valence, 0.7D polarity, 0.6D subjectivity",
    }
    for name, row in tables.items():
        spark.sql(f"SELECT {row}").write.parquet(f"{tmp_path}/{name}.parquet")
    written = []
    monkeypatch.setattr(social, "write_table", lambda df, path: written.append(df) or write_table(df, path))
    assert [r.news_count for r in social.panel(spark, str(tmp_path)).collect()] == [1]
    # scoring is what takes texts apart into tokens
    assert sum(df._jdf.queryExecution().optimizedPlan().toString().count("Generate explode") for df in written) == 1


def test_headline_defaults_without_news(spark):
    lex = sent.prepare_lexicon(spark, spark.createDataFrame([("good", 1.9, 0.7, 0.6)], "word string, valence double, polarity double, subjectivity double"))
    heads = spark.createDataFrame(
        [(1, "A", dt.datetime(2024, 12, 30, 10), dt.datetime(2024, 12, 30, 11), "good news", "p"),
         (1, "A", dt.datetime(2024, 12, 30, 10), dt.datetime(2024, 12, 31, 11), "good news", "p")],
        "headline_id long, symbol string, published_at timestamp, fetched_at timestamp, title string, publisher string")
    symbols = spark.createDataFrame([("A",), ("B",)], "symbol string")
    got = {r.symbol: r for r in sent.headline_sentiment_as_of(heads, lex, symbols, dt.date(2024, 12, 31), dt.date(2024, 12, 31)).collect()}
    assert (got["B"].positive_mean, got["B"].negative_mean, got["B"].neutral_mean, got["B"].news_count) == (0.0, 0.0, 1.0, 0)
    assert got["A"].news_count == 1 and got["A"].news_count_7d_avg == 1.0
