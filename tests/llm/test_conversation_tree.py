"""The prefix tree against one built in dictionaries, on made-up chat turns."""

import hashlib
import random

import pytest

from feedloom.llm import conversation_tree
from feedloom.llm.conversation_tree import prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, depth int"


def made_up_conversations():
    """Branches, copies, null roles and texts, a very long one, conversations that end inside others."""
    rng = random.Random(5)
    found = {k: [(rng.choice(["user", None]), rng.choice(["hi there", "a b c", "", None])) for _ in range(rng.randint(1, 6))] for k in range(60)}
    found |= {100 + k: [("user", "same"), ("assistant", "words in all of these")] for k in range(30)}
    found |= {200: [("user", f"turn {k}") for k in range(500)], 201: [("user", f"turn {k}") for k in range(300)], -7: [("user", "only")]}
    return found


def plain_tree(conversations):
    """Each node's values by following every prefix."""
    members, ends = {}, {}
    for c, turns in conversations.items():
        turns = [(r or "", t or "") for r, t in turns]
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
        ends.setdefault(tuple(turns), []).append(c)
    children = {node: 0 for node in members}
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += children[node] == 0
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1].split()) if node else 0
    hashed = {node: hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest() for node in members}
    return sorted((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node], saved[node], hashed[node]) for node, own in members.items())


@pytest.mark.parametrize("sketch_bits", [27, 6])
def test_tree_equals_plain_one(spark, monkeypatch, sketch_bits):
    monkeypatch.setattr(conversation_tree, "SKETCH_BITS", sketch_bits)
    monkeypatch.setattr(conversation_tree, "BLOCK", 7)
    conversations = made_up_conversations()
    rows = [(c, k if k else None, r, t, 3) for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "x", 0)], SCHEMA)
    members = spark.createDataFrame([(900,), (901,), (None,), (1,)], "conv_id long")
    found = prefix_tree(turns, members)
    want = plain_tree(conversations | {900: [], 901: []})
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])


def test_no_conversations_make_no_tree(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []
