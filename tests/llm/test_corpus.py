"""The corpus operators on small tables with odd rows. All texts, URLs and vectors are made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from barsense.llm import decontamination, embedding_dedup, language_model, licenses, line_dedup, near_dedup, packing, quality, toxicity, urls
from barsense.llm.components import connected_components

DOCS = "doc_id long, text string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(["ba", "do", "ki", "lu", "me"]) for _ in range(pick.randint(1, 4))) for _ in range(n))


def test_components(spark):
    links = spark.createDataFrame([(5, 4), (4, 3), (9, 8), (3, 9), (20, 21), (21, 20), (7, 7)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(3, 3), (4, 3), (5, 3), (8, 3), (9, 3), (20, 20), (21, 20), (7, 7)}


def test_repeated_lines(spark):
    rows = [(2, "A shared line\nown"), (1, "  a SHARED line\t\nshort\nshort"), (3, None), (None, "a shared line"), (4, "short\ntwice here\ntwice here"), (4, "twice here")]
    kept = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, DOCS).withColumn("n_lines", F.lit("clash")))
    got = {(r.doc.doc_id, r.kept_text, r.n_lines, r.n_dropped) for r in kept.collect()}
    assert got == {(2, "own", 2, 1), (1, "  a SHARED line\t\nshort\nshort", 3, 0), (3, "", 1, 0), (None, "", 1, 1), (4, "short\ntwice here\ntwice here", 3, 0), (4, "twice here", 1, 0)}


def test_near_duplicates(spark):
    text = prose(1, 200).split()
    near = [*text[:100], "changed", *text[101:]]
    rows = [(7, " ".join(text)), (3, " ".join(near).upper()), (9, " ".join(text)), (4, prose(2, 200)), (5, "few words"), (6, "few\nWords"), (8, None), (10, " ")]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.group_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert [got[i][1] for i in (3, 7, 9, 4, 5, 6, 8, 10)] == [3, 3, 3, 4, 5, 5, 8, 10]
    assert got[8] == (0, 8, True) and got[5][0] == 1 and not got[7][2]


def test_short_near_duplicates(spark):
    rows = []
    for i in range(600):
        text = [f"w{i}x{j}" for j in range(8)]
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join(text[:7]))]
    got = near_dedup.group_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert [r.doc_id for r in got if r.component_id != r.doc_id // 2 * 2] == []


def test_near_duplicates_of_a_lower_similarity(spark):
    text = prose(4, 104).split()
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(text[:74]))], DOCS)
    assert {r.component_id for r in near_dedup.group_near_duplicates(docs, percent=65).collect()} == {1}


def test_drifting_texts_against_all_pairs(spark):
    pick, text, texts = random.Random(3), prose(7, 150).split(), {}
    for i in range(300):
        texts[i * 7 % 300] = " ".join(text)
        text = [*text]
        for at in pick.sample(range(150), 4):
            text[at] = f"new{i}x{at}"
    sets = [near_dedup.shingles(texts[i].encode()) for i in range(300)]
    common = np.array([[len(np.intersect1d(x, y)) for y in sets] for x in sets])
    assert (near_dedup.common_shingles(sets) == common).all()
    size = np.array([len(x) for x in sets])
    linked = 100 * common >= 75 * (size[:, None] + size - common)
    reached = np.arange(300)
    for _ in range(300):
        reached = np.where(linked, reached, 300).min(axis=1)
    got = near_dedup.group_near_duplicates(spark.createDataFrame([*texts.items()], DOCS))
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(enumerate(reached.tolist()))


def test_near_vectors_against_all_pairs(spark):
    random_ = np.random.default_rng(5)
    centres = random_.normal(size=(6, 16))
    vectors = {i: (centres[i % 6] + 0.25 * random_.normal(size=16)).tolist() for i in range(60)}
    odd = [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [None] * 16), (104, [])]
    unit = np.array([*vectors.values()])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    got = {r.vec_id: r for r in embedding_dedup.group_near_vectors(spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")).collect()}
    assert [got[i].n_links for i in range(60)] == links.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd)


def test_forward_recursion_adds_up_all_paths():
    pick = np.random.default_rng(0)
    model = language_model.HiddenMarkovModel(pick.random(2), pick.random((2, 2)), pick.random((3, 2)))
    texts = [np.array(x) for x in itertools.product(range(3), repeat=3)]
    for text, score in zip(texts, model.log10(texts), strict=True):
        paths = sum(model.start[a] * model.step[a, b] * model.step[b, c] * model.emit[text, [a, b, c]].prod() for a, b, c in itertools.product(range(2), repeat=3))
        assert 10**score == pytest.approx(paths)
    scores = []
    for _ in range(5):
        scores.append(model.log10(texts[:9]).sum())
        model = language_model.HiddenMarkovModel(*model.expected(texts[:9]))
    assert scores == sorted(scores)


def test_text_scores(spark):
    rows = [(i, prose(i % 7, 40), i % 5 == 0) for i in range(40)] + [(99, None, True), (None, "Ba ba", None)]
    got = {r.doc_id: r for r in language_model.score_texts(spark.createDataFrame(rows, DOCS + ", held_out boolean"), states=2, rounds=1).collect()}
    assert got[99].n_tokens == 1 and got[None].n_tokens == 3 and got[0].train_tokens == 32 * 41 + 3
    assert all(r.score < 0 and r.base_score < 0 for r in got.values())


def test_packing_round_trip(spark):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = {1: "a  b \n c. <|endoftext|> d", 2: prose(3, 300), 3: None, 4: " leading, and  trailing ", 5: prose(4, 3)}
    pieces = packing.pack_documents(spark.createDataFrame([*texts.items()], DOCS), TOKENIZER, room=64, with_ids=True).collect()
    for i, text in texts.items():
        own = sorted((r for r in pieces if r.doc_id == i), key=lambda r: r.piece)
        assert [x for r in own for x in r.ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    places = sorted((r.sequence_id, r.offset, r.length) for r in pieces)
    for _, group in itertools.groupby(places, key=lambda x: x[0]):
        end = 0
        for _, offset, length in group:
            assert offset == end
            end += length
        assert end <= 64


def test_benchmark_passages(spark):
    item = prose(8, 30)
    docs = [(1, f"{prose(1, 50)}\n{item.upper()} {prose(2, 9)}"), (2, prose(5, 80)), (3, None), (4, " ".join(item.split()[1:])), (5, "")]
    found = decontamination.find_benchmark_passages(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(7, item), (8, None)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 7), (4, 7)}


def test_licences(spark):
    grant, condition = (licenses.SENTENCES[x] for x in ("mit-grant", "mit-condition"))
    docs = [(1, "Words.\nReleased under the MIT\nLicense. More."), (2, f"{grant}.\n\n{condition}."), (3, f"{condition}."), (4, None), (5, "Licensed under CC BY-NC 4.0.")]
    found = {(r.doc_id, r.license, r.n_sentences) for r in licenses.find_licenses(spark.createDataFrame(docs, DOCS)).collect()}
    assert found == {(1, "MIT", 1), (2, "MIT", 2), (5, "CC-BY-NC-4.0", 1)}


def test_standard_licence_headers(spark):
    apache = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""
    gpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
    names = """

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""
    expected = [(apache, "Apache-2.0", 3), (gpl, "GPL-3.0-or-later", 4), (bsd, "BSD-2-Clause", 3), (bsd + names, "BSD-3-Clause", 4), (mit, "MIT", 3)]
    plain = [(i, f"Copyright 2020 A. Body\n\n{text}\n\nWords.") for i, (text, *_) in enumerate(expected)]
    comments = [(i + 10, "".join(f"# {line}".rstrip() + "\n" for line in text.split("\n"))) for i, text in plain]
    found = {(r.doc_id, r.license, r.n_sentences) for r in licenses.find_licenses(spark.createDataFrame(plain + comments, DOCS)).collect()}
    assert found == {(i + more, *rest) for i, (_, *rest) in enumerate(expected) for more in (0, 10)}


def test_url_rules_and_words(spark):
    rows = [(1, "http://A.net/x?y"), (2, "https://m.example.net/en/1#top"), (3, "no url"), (4, None), (5, "http://cheappills.example.org/a"), (6, "http://bado.example.org/a"), (7, "http://a.net")]
    got = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame([(*r, "<p>bado a word</p>") for r in rows], "page_id long, url string, html string"), urls.RULES).collect()}
    assert [(got[i].rule, got[i].verdict) for i in (1, 2, 3, 4, 5, 6)] == [("net/", "block"), ("example.net/en/", "allow"), (None, "allow"), (None, "allow"), (None, "block"), (None, "allow")]
    assert got[1].host == "a.net" and got[1].path == "/x" and got[7].rule is None


def test_rare_url_words_count_like_frequent_ones(spark):
    rows = [(i, f"http://site{'abcdefgh'[i % 8]}.example.org/news/{i}") for i in range(40)]
    path = "jackpot/roulette/baccarat/blackjack"
    rows += [(100 + i, f"http://casino{x}.example.org/{path}") for i, x in enumerate("abcdefgh")]
    rows += [(200, f"http://garden.example.org/{path}"), (201, "http://garden.example.org/news")]
    pages = spark.createDataFrame([(*r, "<p>site site site news garden</p>") for r in rows], "page_id long, url string, html string")
    whole, few = ({r.page_id: (r.verdict, round(r.score, 9)) for r in urls.judge_urls(pages, {}, max_words=n).collect()} for n in (50_000, 2))
    assert few == whole and whole[200][0] == "block" and whole[201][0] == "allow"


def test_toxicity_and_quality_on_held_out_texts(spark):
    rows = [(i, prose(i, 60) + (" vilest grumpf" if i % 4 == 0 else "") + (" | $$ | $$" * 20 if i % 3 == 0 else "")) for i in range(240)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0), int(i % 3 > 0)) for i in range(160)] + [(None, 1, None)], "doc_id long, toxic int, quality int")
    toxic = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    good = {r.doc_id: r.score for r in quality.score_quality(docs, labels).collect()}
    assert all((toxic[i] >= 0.7) == (i % 4 == 0) and (good[i] >= 0.5) == (i % 3 > 0) for i in range(160, 240))
    assert 0 <= toxic[900] == toxic[901] <= 1 and 0 <= good[900] <= 1


def test_copy_of_a_toxic_example_without_common_toxic_words(spark):
    rows = [(i, prose(i, 60) + (" vilest" if i % 4 == 0 else "")) for i in range(80)]
    rows += [(100, "gnarp flidget oomblesnack wretchling"), (101, "gnarp flidget oomblesnack wretchling"), (102, prose(500, 60)), (103, prose(501, 60))]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(80)] + [(100, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(spark.createDataFrame(rows, DOCS), labels).collect()}
    assert got[101].score >= 0.7 and got[101].evidence[0] == 100
    assert got[102].score < 0.7 and got[102].evidence != got[103].evidence


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for out in (
        line_dedup.drop_repeated_lines(docs), near_dedup.group_near_duplicates(docs), licenses.find_licenses(docs), toxicity.score_toxicity(docs, labels),
        quality.score_quality(docs, labels), packing.pack_documents(docs, TOKENIZER), language_model.score_texts(docs.withColumn("held_out", F.lit(False))),
        decontamination.find_benchmark_passages(docs, docs.withColumnRenamed("doc_id", "item_id")),
        embedding_dedup.group_near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
        urls.judge_urls(spark.createDataFrame([], "page_id long, url string, html string"), urls.RULES),
    ):
        assert out.count() == 0


def test_stages_drop_rows_not_ids(spark, tmp_path):
    item = prose(8, 30)
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = [(None, item), (None, prose(1, 60)), (5, prose(2, 60)), (5, f"{item} more"), (6, prose(3, 60))]
    kept = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(docs, DOCS), str(tmp_path))
    assert {tuple(r) for r in kept.collect()} == {docs[1], docs[2], docs[4]}
    docs = [(None, prose(1, 60)), (None, prose(2, 60)), (9, prose(1, 60)), (4, prose(3, 60)), (4, prose(3, 60)), (4, prose(4, 60)), (3, prose(4, 60))]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(docs, DOCS), str(tmp_path))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([docs[1], docs[2], docs[3], docs[6]], key=str)


def test_stages_keep_the_columns_of_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, f"{data_root}/sf0.001")
        assert kept.columns == docs.columns and kept.count() > 0.8 * docs.count()


def test_words_are_counted_as_the_pattern_finds_them():
    draw = random.Random(4)  # the texts are made up, from signs of many scripts
    texts = ["", "Añb_1 c–d E\u00a0f", *("".join(chr(draw.choice([draw.randrange(128), draw.randrange(0x3100)])) for _ in range(200)) for _ in range(200))]
    assert all(toxicity.count_words(x) == Counter(toxicity.WORD.findall(x.lower())) for x in texts)


def test_nearest_examples_equal_dense_cosines():
    draw = np.random.default_rng(7)
    # two vocabularies that share a few terms, like texts of two languages; some examples repeat
    rows = [np.unique(np.append(draw.integers(0, 5, 3), draw.integers(5 + 300 * (i % 2), 305 + 300 * (i % 2), 40))) for i in range(230)]
    rows += rows[:20]
    vectors = np.zeros((len(rows), 605), np.float32)
    for i, terms in enumerate(rows):
        vectors[i, terms] = draw.random(len(terms)) if i < 230 else vectors[i - 230, terms]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    terms, weights, lengths = np.concatenate(rows).astype(np.int32), np.concatenate([vectors[i, x] for i, x in enumerate(rows)]), np.array([len(x) for x in rows])
    index = toxicity.BlockMaxIndex(terms, weights, lengths, np.zeros(250), np.arange(250), size=30)
    found = index.nearest([(x, vectors[i, x]) for i, x in enumerate(rows)], 11)
    for i, (places, cosines) in enumerate(found):
        want = np.round(vectors.astype(float) @ vectors[i], 5)
        assert np.allclose(cosines, np.sort(want)[::-1][:11], atol=2e-5) and np.allclose(want[places], cosines, atol=2e-5)
