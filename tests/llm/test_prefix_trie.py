"""The trie against one built turn by turn in plain Python."""

from __future__ import annotations

import hashlib
import random

from barsense.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def expected(conversations: dict[int, list[tuple[str, str]]]):
    members: dict = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    out = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split(" ")) for n in below if n and n[-1][1])
        ends = ",".join(map(str, sorted(c for c in ids if len(conversations[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def test_equals_a_trie_built_turn_by_turn(spark):
    # made-up chat turns
    draw = random.Random(5)
    turns = [("user", "hello there"), ("assistant", "hi"), ("user", "a b c"), ("", ""), ("user", "hi")]
    conversations = {c: [draw.choice(turns[: 2 + c % 4]) for _ in range(draw.randrange(6))] for c in range(1, 90)}
    conversations[500] = [turns[i % 5] for i in range(300)]
    conversations[3] = conversations[500][:299]
    rows = [(c, t, role or None, text or None, "x") for c, said in conversations.items() for t, (role, text) in enumerate(said)]
    rows += [(None, 0, "user", "nobody's", "x")]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted(map(tuple, prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()), key=str) == expected(conversations)


def test_repeated_and_unnumbered_turns_count(spark):
    rows = [(c, turn, "user", text, "x") for c in (1, 2) for turn, text in [(None, "first"), (4, "same"), (4, "same")]]
    want = expected({c: [("user", "first"), ("user", "same"), ("user", "same")] for c in (1, 2)})
    assert sorted(map(tuple, prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()), key=str) == want


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
