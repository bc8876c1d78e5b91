"""Token files: code properties and exact round trips."""

import heapq
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sondeo.llm import encoding, token_files
from sondeo.session import work_folder


def best_total(counts):
    """Total bits of an unlimited Huffman code."""
    heap = [c for c in counts if c]
    heapq.heapify(heap)
    total = sum(heap) if len(heap) == 1 else 0
    while len(heap) > 1:
        joined = heapq.heappop(heap) + heapq.heappop(heap)
        total += joined
        heapq.heappush(heap, joined)
    return total


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 10**6), min_size=1, max_size=60))
def test_lengths(counts):
    counts = np.array(counts)
    free, tight = token_files.code_lengths(counts, 40), token_files.code_lengths(counts, 6)
    assert (free * counts).sum() == best_total(counts.tolist())
    assert tight.max() <= 6 and ((tight > 0) == (counts > 0)).all()
    assert sum(2.0 ** -n for n in tight if n) <= 1


@settings(max_examples=100, deadline=None)
@given(st.lists(st.lists(st.integers(0, 300), min_size=1, max_size=200), min_size=1, max_size=5))
def test_bits_round_trip(documents):
    lengths = token_files.code_lengths(np.bincount(np.concatenate(documents)))
    codes, decoder = token_files.canonical_codes(lengths), token_files.Decoder(lengths)
    for ids in map(np.array, documents):
        bits, at = token_files.write_bits(codes[ids], lengths[ids])
        back = decoder.tokens(bits, at[::token_files.CHECKPOINT], token_files.lanes(np.array([len(ids)])))
        assert back.tolist() == ids.tolist()


def test_files(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 50)
    texts = {7: "Some words, and some more. " * 30, 3: None, 5: "", -2: "é ß x", 9: "last <|endoftext|>"}
    documents = spark.createDataFrame([(i, t, 0) for i, t in texts.items()] + [(5, "", 0)], "doc_id long, text string, start int")
    path, tokenizer = work_folder(spark, "test"), encoding.default_tokenizer()
    token_files.write_token_files(documents.repartition(3), path, tokenizer)
    got = token_files.read_token_files(spark, path, with_ids=True).orderBy("start").collect()
    start = 0
    for r, i in zip(got, [-2, 3, 5, 5, 7, 9], strict=True):
        ids = encoding.encoder(tokenizer).tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [1]
        raw = np.array(ids, "<u4").tobytes()
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32, bytes(r.ids)) == (i, start, len(ids), zlib.crc32(raw), raw)
        start += len(ids)


def test_empty_table(spark):
    path = work_folder(spark, "test")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, encoding.default_tokenizer())
    assert token_files.read_token_files(spark, path).count() == 0
