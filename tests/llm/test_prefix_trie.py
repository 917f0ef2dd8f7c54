"""The prefix trie against a dictionary of all prefixes. The chat turns are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from railyard.llm import prefix_trie as trie


def _brute(conversations):
    """(depth, smallest id) -> the other columns, from a dictionary of prefixes."""
    members = {}
    for conv, turns in conversations:
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = {}
    for prefix, convs in members.items():
        under = [p for p in members if p[:len(prefix)] == prefix]
        children = [p for p in under if len(p) == len(prefix) + 1]
        leaves = sum(not any(q[:-1] == p for q in members if q) for p in under)
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in under if p)
        parent = min(members[prefix[:-1]]) if prefix else None
        out[len(prefix), min(convs)] = (parent, len(convs), len(children), leaves, saved)
    return out


def _found(spark, conversations):
    df = spark.createDataFrame(conversations, "conv_id long, turns array<struct<role:string,text:string>>")
    rows = trie.prefix_trie(trie.prefix_paths(df)).collect()
    found = {(r["depth"], r["conv_id"]): (r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"],
                                          r["saved_tokens"]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_nodes_equal_all_prefixes(spark):
    draw = random.Random(1)
    turns = [("user", "a"), ("user", "é😀"), ("", "a"), ("user", ""), ("assistant", "one, two")]
    conversations = [(i, draw.choices(turns, [9, 2, 1, 1, 1], k=draw.choice([0, 1, 2, 3, 7]))) for i in range(150)]
    conversations += [(i, [("user", "a")] * 3) for i in range(200, 300)]  # a large group of copies
    assert _found(spark, conversations) == _brute(conversations)


def test_turnless_and_missing_conversations(spark):
    assert _found(spark, [(4, []), (3, [])]) == {(0, 3): (None, 2, 0, 1, 0)}
    assert _found(spark, [(4, None)]) == {(0, 4): (None, 1, 0, 1, 0)}
    assert _found(spark, []) == {}
    assert _found(spark, [(None, [("user", "x")])]) == {(0, None): (None, 1, 1, 1, 0), (1, None): (None, 1, 0, 1, 0)}


def test_turns_are_put_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", None), (1, 2, "user", "b"), (1, 2, "user", "b")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert [tuple(t) for t in trie.whole_conversations(df).first()["turns"]] == [
        ("", "a"), ("user", ""), ("user", "b"), ("user", "b"), ("user", "c")]


def test_slots_are_minimal_and_perfect():
    digests = np.random.default_rng(1).integers(1 << 63, size=(20_000, 2), dtype=np.uint64)
    table = trie.SlotTable(digests[:15_000])
    assert sorted(table.slots(digests[:15_000])) == list(range(15_000))
    assert (table.slots(digests[15_000:]) == -1).all()
    assert (trie.SlotTable(digests[:0]).slots(digests[:5]) == -1).all()
