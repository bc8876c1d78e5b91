"""Cached encoding against the tokenizer itself."""

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sondeo.llm import encoding

PATHS = [encoding.default_tokenizer(n) for n in ("word_bpe_49k.json", "byte_bpe_50k.json")]
ODD = ["", None, "It's 12.5% — Größe! ÉCOLE étude, naïve.", "a<|endoftext|>b <|startoftext|> c", "été ́x", "İSTANBUL ΣΟΦΟΣ",
       "tab\tnew\nline\x0b\x1c x y z", "end.,. ...a a... don't I'LL 'sword", "😀 mixed東京 text ŒUVRE ªº µ ÿ Ÿ"]


def direct(encoder, text):
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("path", PATHS, ids=os.path.basename)
def test_odd_texts(path):
    e = encoding.Encoder(path)
    assert [r.tolist() for r in e.rows(pa.array(ODD))] == [direct(e, t) for t in ODD]
    plain = [t for t in ODD if t and "<|" not in t]
    assert [r.tolist() for r in e.rows(pa.array(plain))] == [direct(e, t) for t in plain]


shared = encoding.Encoder(PATHS[0])


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("abcxyzéÉßñ'.,<|> \ns12"), st.characters(codec="utf-8")), max_size=60))
def test_any_text(text):
    assert next(shared.rows(pa.array([text]))).tolist() == direct(shared, text)


def test_memory_is_bounded(monkeypatch):
    monkeypatch.setattr(encoding, "WORDS_KEPT", 3)
    e = encoding.Encoder(PATHS[0])
    for text in ("one two three four five", "one two six", "seven one"):
        assert next(e.rows(pa.array([text]))).tolist() == direct(e, text)


def test_known_words_stay_when_nothing_is_new():
    e = encoding.Encoder(PATHS[0], words_kept=4)
    list(e.rows(pa.array(["one two three"])))
    kept = dict(e.entry)
    list(e.rows(pa.array(["three two one"])))
    assert e.entry == kept
