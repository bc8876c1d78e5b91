"""Packing: every piece placed once, sequences gapless and few."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sondeo.llm import encoding, packing


def places(lengths, capacity):
    sequence, offset = packing.best_two_fit(np.array(lengths, np.int64), capacity)
    held = {}
    for n, s, o in zip(lengths, sequence.tolist(), offset.tolist()):
        held.setdefault(s, []).append((o, n))
    for own in held.values():
        at = 0
        for o, n in sorted(own):
            assert o == at
            at += n
        assert at <= capacity
    return len(held)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 40), max_size=60))
def test_sequences_are_gapless(lengths):
    n = places(lengths, 40)
    assert n >= -(-sum(lengths) // 40)
    assert 10 * n <= 17 * -(-sum(lengths) // 40) + 10


def test_pair_replaces_the_smallest_piece():
    # 6 is filled with 3, leaving 1; 2 + 2 fit the room of 3 + 1 exactly.
    assert places([6, 3, 2, 2, 7], 10) == 2


def test_near_the_lower_bound():
    lengths = np.random.default_rng(1).lognormal(6, 1, 8000).astype(int).clip(1, 2048)
    assert places(lengths.tolist(), 2048) <= 1.002 * lengths.sum() / 2048 + 1


@pytest.mark.parametrize("rows", [[], [(1, "one two three " * 900, 5), (None, None, 1), (2, "", 2), (2, "", 2), (3, "a b", 3)]])
def test_documents(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id long, text string, length int")
    path = encoding.default_tokenizer()
    got = packing.pack(packing.token_pieces(documents, path, with_ids=True), group_pieces=2).collect()
    want = {}
    for i, text, _ in rows:
        ids = encoding.encoder(path).tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        want.setdefault(i, []).append(ids)
    found = {}
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == 2048 * r.piece and len(r.ids) == 4 * r.length
        found.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert found == {i: sum(v, []) for i, v in want.items()}


def test_groups_share_their_last_sequences(spark):
    lengths = np.random.default_rng(2).integers(5, 40, 3000).tolist()
    pieces = spark.createDataFrame([(i, 0, 0, n, i) for i, n in enumerate(lengths)], packing.PIECES)
    got = packing.pack(pieces, capacity=512, group_pieces=100).collect()
    assert sorted(r.doc_id for r in got) == list(range(3000))
    held = {}
    for r in got:
        held.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in held.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(own[-1]) <= 512
    assert len(held) <= -(-sum(lengths) // 512) + 1
