"""CSV folders with one file per symbol. Posts and prices are made up for the tests."""

from __future__ import annotations

import csv
import os

from barsense.sources.schemas import RAW_POSTS
from barsense.sources.symbol_files import import_symbol_files, read_symbol_files

ODD_TEXTS = ['say "no", or \\"yes\\"', "  outer\t", "two\nlines\r\nand\rmore", "#tag ,", "\\", "Größe 🚀", "'", '"', "NaN", "null"]


def write(folder, name, text, encoding="utf-8"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding=encoding, newline="") as file:
        file.write(text)


def test_every_value_comes_back(spark, out_dir):
    folder = os.path.join(out_dir, "posts-csv")
    os.makedirs(folder, exist_ok=True)
    for name, columns, end in [("A&B 1+2%.csv", ["post_id", "datetime", "text", "likes"], "\n"), ("C.CSV", ["text", "extra", "DateTime", "post_id"], "\r\n")]:
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
            out = csv.writer(file, lineterminator=end)
            out.writerow(columns)
            for i, text in enumerate([*ODD_TEXTS, ""]):
                values = {"post_id": i, "datetime": "2024-01-01", "DateTime": "2024-01-01", "text": text, "likes": "7.0" if i else "", "extra": "x"}
                out.writerow([values[c] for c in columns])
    rows, skipped = read_symbol_files(spark, folder, RAW_POSTS, ("datetime", "text"))
    assert rows.schema == RAW_POSTS and skipped.isEmpty()
    got = {(r.symbol, r.post_id): (r.text, r.likes, r.datetime) for r in rows.collect()}
    want = {("A&B 1+2%", i): (t or None, 7 if i else None, "2024-01-01") for i, t in enumerate([*ODD_TEXTS, ""])}
    want |= {("C", i): (t or None, None, "2024-01-01") for i, t in enumerate([*ODD_TEXTS, ""])}
    assert got == want


def test_unreadable_files_are_reported(spark, out_dir):
    bars, posts, out = (os.path.join(out_dir, x) for x in ("bars-in", "posts-in", "imported"))
    write(bars, "GOOD.csv", "close,open,high,low,datetime\n1.5,NaN,2,x,2024-01-01\n")
    write(bars, "EMPTY.csv", "")
    write(bars, "SHORT.csv", "datetime,close\n2024-01-01,1\n")
    write(bars, "TWICE.csv", "datetime,open,high,low,close,Close\n")
    write(bars, "notes.txt", "not a table")
    write(posts, "LATIN.csv", "datetime,text,größe\n", "latin-1")
    table, no_posts = import_symbol_files(spark, bars, posts, out)
    assert [tuple(r) for r in table.collect()] == [("GOOD", "2024-01-01", None, 2.0, None, 1.5, None, None, None)]
    assert no_posts.isEmpty()
    report = spark.read.parquet(os.path.join(out, os.listdir(out)[0], "skipped_files.parquet")).collect()
    assert {os.path.basename(r.file): r.reason.split(" ")[0] for r in report} == {"EMPTY.csv": "has", "SHORT.csv": "the", "TWICE.csv": "names", "LATIN.csv": "isn't"}
