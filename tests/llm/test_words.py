"""Vectorized words and shingles against regular expressions."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sondeo.llm import words

WORD = re.compile("[^\x20\x09-\x0D]+")


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(text, k=5):
    found = WORD.findall(folded(text))
    return {tuple(found[i:i + k]) for i in range(max(1, len(found) - k + 1))} if found else set()


texts = st.lists(st.one_of(st.none(), st.text(alphabet="abAB é\n\x1c\x85\t ", max_size=40)), min_size=1, max_size=12)


@settings(max_examples=150, deadline=None)
@given(texts, st.sampled_from([1, 7, 1 << 20]))
def test_word_and_shingle_identity(rows, limit):
    seen_words, seen_shingles = {}, {}
    for lo, hi, raw, at in words.text_slices(pa.array(rows, pa.string()), limit):
        w = words.words_of(raw, at)
        s, first = words.shingles_of(w)
        for i in range(lo, hi):
            own = WORD.findall(folded(rows[i]))
            got = w.hashes[w.first[i - lo]:w.first[i - lo + 1]]
            assert len(own) == len(got)
            for a, b in zip(own, got):
                assert seen_words.setdefault(a, b) == b
            for a, b in zip([tuple(own[j:j + 5]) for j in range(max(1, len(own) - 4))] if own else [],
                            s[first[i - lo]:first[i - lo + 1]], strict=True):
                assert seen_shingles.setdefault(a, b) == b
    assert len(set(seen_words.values())) == len(seen_words)
    assert len(set(seen_shingles.values())) == len(seen_shingles)


def test_sets_are_sorted_distinct_and_sliced_arrays_work():
    rows = pa.array(["skip", "a b c d e f", None, "", "A b C d e a b c d e", "x"], pa.string())[1:]
    got = dict(words.shingle_sets(rows))
    assert [len(got[i]) for i in range(5)] == [2, 0, 0, 5, 1]
    assert all((np.diff(v.astype(object)) > 0).all() for v in got.values() if len(v) > 1)
    assert got[0][0] in got[3] or got[0][1] in got[3]


def test_hashes_do_not_depend_on_pieces(monkeypatch):
    rng = np.random.default_rng(1)
    text = " ".join("".join(rng.choice(list("abcé"), n)) for n in rng.choice([1, 3, 7, 8, 9, 40], 200))
    raw = np.frombuffer(text.encode(), np.uint8)
    whole = words.words_of(raw, np.array([0, len(raw)])).hashes
    for size in (1, 8, 64):
        monkeypatch.setattr(words, "PIECE_BYTES", size)
        assert (words.words_of(raw, np.array([0, len(raw)])).hashes == whole).all()
