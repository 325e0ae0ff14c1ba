"""The trie against one built from Python lists; all chat turns are made up for the test."""

import hashlib
import random

import pytest

from courtline.llm.conversation_trie import ordered_turns, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, node string"


def expected(conversations):
    nodes = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv_id)
    out = set()
    for prefix, members in nodes.items():
        below = [p for p in nodes if p[:len(prefix)] == prefix]
        inner = {p[:-1] for p in nodes if p}
        ends = ",".join(map(str, sorted(c for c in members if len(conversations[c]) == len(prefix))))
        out.add((min(members), len(prefix), min(nodes[prefix[:-1]]) if prefix else None, len(members),
                 sum(len(p) == len(prefix) + 1 for p in below), sum(p not in inner for p in below),
                 sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return out


def found(spark, rows, conversations=None):
    df = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)
    listed = df if conversations is None else spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    out = [tuple(r) for r in prefix_trie(ordered_turns(df), listed).collect()]
    assert len(set(out)) == len(out)
    return set(out)


def test_shared_beginnings(spark):
    rng = random.Random(4)
    conversations = {c: [(rng.choice("ab"), rng.choice(["", "x", "é😀"])) for _ in range(rng.choice([1, 2, 3, 5, 9]))]
                     for c in range(1, 60)}
    conversations[77] = conversations[78] = conversations[5] + [("a", "long")] * 12
    rows = [(c, i - 3, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    assert found(spark, rows) == expected(conversations)


def test_nulls_ties_and_conversations_without_turns(spark):
    rows = [(1, None, None, None), (1, 0, "user", "hi"), (1, 0, "user", "hi"), (2, 4, "", ""), (2, 9, "user", "hi"),
            (3, 1, "a", "1:b"), (4, 1, "a1:", "b"), (None, 1, "a", "b")]
    turns = {1: [("", ""), ("user", "hi"), ("user", "hi")], 2: [("", ""), ("user", "hi")], 3: [("a", "1:b")], 4: [("a1:", "b")],
             10: [], 0: []}
    assert found(spark, rows, [1, 2, 3, 4, 10, 0, 0, None]) == expected(turns)


@pytest.mark.parametrize("conversations", [[], [7]])
def test_no_turns(spark, conversations):
    assert found(spark, [], conversations) == expected({c: [] for c in conversations})


def test_conversation_over_several_partitions(spark):
    rows = [(5, i, "user", str(i)) for i in range(3000)] + [(6, 0, "user", "0")]
    numbered = ordered_turns(spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA))
    assert sorted((r.conv_id, r.turn, r.text) for r in numbered.collect()) == (
        [(5, i + 1, str(i)) for i in range(3000)] + [(6, 1, "0")])
