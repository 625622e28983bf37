"""The hash tree against one built by hand in plain Python, and proofs that hold only for unchanged documents."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

import barsense.llm.manifest as manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of ``nodes`` and each one's siblings, from the bottom up."""
    siblings: list[list[str]] = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for i in under[k]:
                    siblings[i] += [nodes[j] for j in run if j != k]
        nodes, under = [digest(*[nodes[k] for k in run]) for run in runs], [[i for k in run for i in under[k]] for run in runs]
    return nodes[0], siblings


def expected(rows):
    sources: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        sources.setdefault(row[1], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    below = {s: tree([leaf(r) for r in sources[s]]) for s in order}
    root, above = tree([below[s][0] for s in order])
    return sorted(
        (leaf(row), below[s][0], root, digest(*own, *above[i])) for i, s in enumerate(order) for row, own in zip(sources[s], below[s][1], strict=True)
    )


def found(spark, rows, **options):
    out = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA), keep={"changed": manifest.leaf_digest(F.concat("text", F.lit("!")))}, **options)
    out = out.withColumns({"same": manifest.folded_root("leaf"), "other": manifest.folded_root("changed"), "digest": manifest.proof_digest()}).collect()
    for row in out:
        assert row.same == row.root
        assert (row.other == row.root) == (row.changed == row.leaf)
    return sorted((r.leaf, r.subroot, r.root, r.digest) for r in out)


def test_equals_a_tree_built_by_hand(spark):
    rows = [(i * 37 - 500, "ab"[i % 5 == 0], "en", i, f"text {i}", 0) for i in range(60)]
    rows += [(7, "only", None, None, None, 0), (2**62, "é", "de", 1, "Größe\n" * 5000, 0), (-(2**62), "é", "de", 1, "", 0)]
    rows += [(63, None, "en", 1, "x", 0), (127, None, "en", 1, "y", 0)]
    assert found(spark, rows) == expected(rows)
    assert found(spark, rows, levels=2) == expected(rows)


def test_repeated_rows_and_missing_ids_have_leaves_of_their_own(spark):
    rows = [(5, "a", "en", 1, "same", 0)] * 4 + [(5, "a", "en", 1, "other", 0), (None, "a", "en", 1, "x", 0), (None, "a", None, 1, "y", 0), (6, "a", "en", 1, "z", 0)]
    assert found(spark, rows) == expected(rows)


def test_one_document_is_its_own_root_and_none_give_an_empty_manifest(spark):
    row = (1, "a", "en", 3, "abc", 0)
    assert found(spark, [row]) == [(leaf(row), leaf(row), leaf(row), digest())]
    assert found(spark, []) == []
