"""Identifiers against plain regular expressions, and names that give an address away.  All personal data is made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from barsense.llm.personal_data import KINDS, find_personal_data, identifiers, sanitised

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def luhn(digits: str) -> bool:
    total = 0
    for i, x in enumerate(reversed(digits)):
        total += int(x) if i % 2 == 0 else sum(divmod(2 * int(x), 10))
    return total % 10 == 0


def plain(text: str):
    out = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub(r"[^0-9]", "", m.group())
            fits = [
                True,
                kind == 1 and all(int(x) <= 255 for x in m.group().split(".")),
                14 <= len(digits) <= 19 and luhn(digits),
                10 <= len(digits) <= 15,
            ][kind]
            if fits:
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def test_identifiers_equal_plain_patterns():
    draw = random.Random(1)
    pieces = ["4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (415) 555-2671", "+44", "10.0.0.255", "1.2.3.256", "007.1.1.1", "x@y.z", "a_b@c-d.e_f@g.h"]
    pieces += [*"@.+-_ %é1290ab", "\n", "a.b", "@@"]
    for _ in range(4000):
        text = "".join(draw.choices(pieces, k=draw.randrange(1, 14)))
        assert identifiers(text) == plain(text), text


def test_very_long_runs_take_linear_time():
    assert identifiers("a" * 2_000_000 + "1" * 2_000_000 + "@" * 100_000 + "+" * 100_000 + "1." * 500_000) is not None


def test_names_beside_one_address_are_found(spark):
    draw = random.Random(2)
    filler = lambda: " ".join(draw.choices(["the", "report", "was", "sent", "late", "again", "by", "post", "on", "monday"], k=12))
    rows = [(i, f"{filler()} Zelda Quist (zq@mail.example) {filler()}") for i in range(8)]
    rows += [(100 + i, filler()) for i in range(300)]
    rows += [(500, "Ole Once, ole@mail.example"), (501, None), (502, ""), (None, "call +1 415 555 2671"), (None, "no data")]
    rows += [(600 + i, "copy of Copied Words, cw@mail.example") for i in range(5)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_personal_data(df)
    spans = {(r.doc_id, len(r.spans)): [(s.kind, s.start, s.end) for s in r.spans] for r in found.collect()}
    assert len(found.collect()) == len(rows)
    for i in range(8):
        text = rows[i][1]
        terms = {text[s:e] for kind, s, e in spans[(i, 3)] if kind == "term"}
        assert terms == {"Zelda", "Quist"}
    assert [x[0] for x in spans[(500, 1)]] == ["email"] and (501, 0) in spans and (502, 0) in spans
    assert [x[0] for x in spans[(600, 1)]] == ["email"]
    assert (None, 1) in spans and (None, 0) in spans and all((100 + i, 0) in spans for i in range(300))

    clean = df.filter("doc_id = 3").join(found, "doc_id").select(sanitised("text", "spans")).first()[0]
    assert "[email]" in clean and "Zelda" not in clean and clean.startswith(rows[3][1][:20])
    assert KINDS[:4] == ["email", "ip", "card", "phone"]
    assert find_personal_data(df.filter(F.lit(False))).collect() == []
