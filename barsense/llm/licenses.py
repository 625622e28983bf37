"""Recognise licence texts and notices by their sentences."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsense.llm.common import saved
from barsense.sources.tables import read_table

#: Sentences of public licences and notices, in lower case with everything but letters and digits as one space.
#: A colon or semicolon ends a sentence too, so texts that run on across one stand here as several.
SENTENCES = {
    "mit-notice": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-title": "the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-condition": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "apache-notice": "licensed under the apache license version 2 0",
    "apache-header": "licensed under the apache license version 2 0 the license",
    "apache-use": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "gpl3-notice": "this work is licensed under the gnu general public license version 3",
    "gpl-free": "this program is free software",
    "gpl-header": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl-useful": "this program is distributed in the hope that it will be useful but without any warranty",
    "gpl-warranty": "without even the implied warranty of merchantability or fitness for a particular purpose",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "cc0-notice": "licensed under cc0 1 0",
} | {f"cc-{kind}": f"licensed under cc {kind.replace('-', ' ')} 4 0" for kind in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")}

#: Licences by the sentences that they need, in order; other known sentences may stand between. Of the rules that
#: match at the same first sentence, the longest counts.
RULES = [
    ("MIT", ["mit-notice"]), ("MIT", ["mit-licensed"]), ("MIT", ["mit-grant", "mit-condition"]), ("MIT", ["mit-grant", "mit-condition", "as-is"]),
    ("Apache-2.0", ["apache-notice"]), ("Apache-2.0", ["apache-header"]), ("Apache-2.0", ["apache-header", "apache-use", "apache-copy"]),
    ("GPL-3.0", ["gpl3-notice"]), ("GPL-3.0-or-later", ["gpl-free", "gpl-header"]), ("GPL-3.0-or-later", ["gpl-free", "gpl-header", "gpl-useful", "gpl-warranty"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]), ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("ISC", ["isc-grant"]), ("CC0-1.0", ["cc0-notice"]),
    *((f"CC-{kind.upper()}-4.0", [f"cc-{kind}"]) for kind in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")),
]

#: Every known sentence holds one of these, so a text without them has none.
MARKERS = "(?i)licen[sc]e|permission|redistribut|warrant|copyright"


def _normal(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(sentence), "[^\\p{L}\\p{N}]+", " "))


def _next(known: Column, sentence: str, after: Column) -> Column:
    """Place of the first ``sentence`` behind the place ``after``; null if there is none."""
    return F.array_min(F.transform(F.filter(known, lambda x: (x.sentence == sentence) & (x.place > after)), lambda x: x.place))


def find_licenses(docs: DataFrame) -> DataFrame:
    """The licences that each of ``docs`` (``doc_id``, ``text``) names or holds.

    Returns a row for each document and licence: ``doc_id``, ``license``, ``first_sentence`` and ``last_sentence``
    (places among the document's sentences) and ``n_sentences``, those that the matching rule asks for.

    Lines and sentence ends both cut a text; a second reading joins wrapped lines up to the next one without letters and
    digits, which may hold a comment mark.  Normalised sentences are looked up
    in ``SENTENCES``, and each document's known ones, in order, are held against ``RULES``.  Documents without a
    licence, and null or empty texts, have no row.  Repeated rows give repeated results.
    """
    texts = docs.select("doc_id", "text").filter(F.col("text").rlike(MARKERS)).withColumn("row", F.monotonically_increasing_id())
    ends = "(?<=[.!?:;])\\s+"
    read = lambda text, cut: F.transform(F.split(text, cut), lambda x, i: F.struct(i.alias("place"), _normal(x).alias("normal")))
    names = F.create_map(*[F.lit(x) for name, normal in SENTENCES.items() for x in (normal, name)])
    known = lambda found: F.filter(F.transform(found, lambda x: F.struct(x.place.alias("place"), F.try_element_at(names, x.normal).alias("sentence"))), lambda x: x.sentence.isNotNull())
    by_line = known(read(F.col("text"), f"{ends}|\\n"))
    wrapped = known(read(F.regexp_replace("text", "\\n(?![^\\p{L}\\p{N}\\n]*\\n)", " "), f"{ends}|\\n"))
    readings = texts.select("doc_id", "row", F.explode(F.array(by_line, wrapped)).alias("known"))
    readings = saved(readings.filter(F.size("known") > 0), "licenses")

    def match(license: str, sentences: list[str]) -> Column:
        places = [_next(F.col("known"), sentences[0], F.lit(-1))]
        places = reduce(lambda found, name: [*found, _next(F.col("known"), name, found[-1])], sentences[1:], places)
        found = F.struct(F.lit(license).alias("license"), places[0].alias("first_sentence"), places[-1].alias("last_sentence"), F.lit(len(sentences)).alias("n_sentences"))
        return F.when(places[-1].isNotNull(), found)

    rules = readings.select("doc_id", "row", F.explode(F.array_compact(F.array(*[match(*rule) for rule in RULES]))).alias("rule"))
    longest = rules.groupBy("row", "doc_id", "rule.first_sentence").agg(F.max_by("rule", F.struct("rule.n_sentences", "rule.license")).alias("rule"))
    best = F.max_by("rule", F.struct("rule.n_sentences", -F.col("rule.first_sentence"))).alias("rule")
    return longest.groupBy("row", "doc_id", "rule.license").agg(best).select("doc_id", "rule.*")


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences named or held by each document that has any."""
    return find_licenses(read_table(spark, data_dir, "documents"))
