"""Prefix trie against a plain dictionary of all openings. All messages are made up."""

import hashlib
import random
from collections import defaultdict

from sondeo.llm import prefix_trie


def plain(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    out = {}
    for node in members:
        below = [x for x in members if x[:len(node)] == node]
        leaf = [x for x in below if x in ends and not any(len(y) == len(x) + 1 and y[:-1] == x for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below if x)
        digest = hashlib.sha256(",".join(map(str, ends.get(node, []))).encode()).hexdigest()
        children = sum(len(x) == len(node) + 1 for x in below)
        out[members[node][0], len(node)] = (members[node[:-1]][0] if node else None, len(members[node]), children, len(leaf), saved, digest)
    return out


def found(frame):
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in frame.collect()}


def test_against_plain_trie(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_JOINED", 3)
    rng = random.Random(3)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["a b", "c", "", "d  e\nf"]))
    conversations = {i: [turn() for _ in range(rng.choice([0, 1, 2, 3, 5, 9]))] for i in range(-5, 120)}
    opening = [turn() for _ in range(13)]
    conversations |= {200 + i: opening[:rng.randint(9, 13)] for i in range(30)}
    rows = [(c, i, r, t) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, position long, role string, text string").repartition(6)
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert found(prefix_trie.prefix_trie(turns, members)) == plain(conversations)
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_numbered_turns(spark):
    rows = [(1, 2, "b", "x", 0), (1, None, "a", "y", 0), (1, 2, "b", "x", 0), (1, 0, None, None, 0), (None, 0, "a", "b", 0), (2, 7, "a", "b", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position int")
    got = sorted(tuple(r) for r in prefix_trie.numbered_turns(table).collect())
    assert got == [(1, 0, "a", "y"), (1, 1, "", ""), (1, 2, "b", "x"), (1, 3, "b", "x"), (2, 0, "a", "b")]
