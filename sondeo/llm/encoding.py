"""Token ids of whole texts with a public tokenizer file, fast enough for every document.

Tokenizers that drop white space encode each space-separated word on its own, so a word's
ids are looked up after its first sight. Other tokenizers encode whole texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from .words import text_slices, words_of

WORDS_KEPT = 1_000_000
_LATIN_WORD = re.compile("[a-zß-öø-ÿ]+")
# A byte-level vocabulary writes printable bytes as themselves and the rest as 256, 257, ...
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_LETTER = {b: chr(b) for b in _PRINTABLE}
_BYTE_LETTER |= {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _BYTE_LETTER)}


class Encoder:
    """``rows(texts)`` gives each text's token ids, exactly as the tokenizer file defines them.

    Words seen lately are kept, up to ``words_kept``; then the memory starts afresh. About
    ``slice_bytes`` of text are worked on at a time, at some 60 times that in memory.
    """

    def __init__(self, path: str, words_kept: int | None = None, slice_bytes: int = 2 << 20):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.words_kept = words_kept or WORDS_KEPT
        self.slice_bytes = slice_bytes
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            config = json.load(f)
        steps = [x.get("type") for x in (config.get("normalizer") or {}).get("normalizers", [])]
        splits = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
        self.by_word = (steps == ["NFC", "Replace", "Lowercase"] and len(splits) == 2
                        and splits[0].get("behavior") == "Removed" and splits[0].get("invert") is True
                        and "[\\p{L}]+" in splits[0]["pattern"].get("Regex", "")
                        and splits[1].get("type") == "ByteLevel" and not splits[1].get("add_prefix_space"))
        self.four_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.forget()

    def forget(self) -> None:
        """Drop the words kept."""
        self.entry: dict[int, int] = {}
        self.begin = np.zeros(1 << 16, np.int64)
        self.length = np.zeros(1 << 16, np.int64)
        self.pool = np.zeros(1 << 18, "<u4")
        self.used = 0

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[bytes]) -> list[bytes]:
        """Ids of single words. A Latin word goes straight to the tokenizer's model."""
        tokenize, four, out, odd = self.tokenizer.model.tokenize, self.four_bytes, [], []
        marks = {b"": b""}
        for i, word in enumerate(words):
            core = word.rstrip(b".,")
            letters = core.decode().lower()
            if not core.isalpha():
                if not _LATIN_WORD.fullmatch(letters):
                    odd.append(i)
                    out.append(b"")
                    continue
                letters = "".join(map(_BYTE_LETTER.__getitem__, letters.encode()))
            mark = word[len(core):]
            if mark not in marks:
                marks[mark] = self._encode([mark.decode()])[0]
            out.append(b"".join([four[t.id] for t in tokenize(letters)]) + marks[mark])
        for i, ids in zip(odd, self._encode([words[i].decode() for i in odd])):
            out[i] = ids
        return out

    def _learn(self, hashes: list[int], words: list[bytes]) -> None:
        found = self._word_ids(words)
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        n, total = len(self.entry), int(lengths.sum())
        while n + len(found) > len(self.begin):
            self.begin, self.length = np.resize(self.begin, 2 * len(self.begin)), np.resize(self.length, 2 * len(self.length))
        while self.used + total > len(self.pool):
            self.pool = np.resize(self.pool, 2 * len(self.pool))
        self.begin[n:n + len(found)] = self.used + np.cumsum(lengths) - lengths
        self.length[n:n + len(found)] = lengths
        self.pool[self.used:self.used + total] = np.frombuffer(b"".join(found), "<u4")
        self.used += total
        self.entry.update(zip(hashes, range(n, n + len(found))))

    def _by_word(self, raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = words_of(raw, at)
        unique, place, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        keys = unique.tolist()
        new = [i for i, k in enumerate(keys) if k not in self.entry]
        if self.entry and len(self.entry) + len(new) > self.words_kept:
            self.forget()
            new = list(range(len(keys)))
        if new:
            data, where = raw.tobytes(), place[new]
            spans = zip(words.start[where].tolist(), words.end[where].tolist())
            self._learn([keys[i] for i in new], [data[a:b] for a, b in spans])
        entry = np.fromiter(map(self.entry.__getitem__, keys), np.int64, len(keys))[which]
        length = self.length[entry]
        after = np.concatenate([[0], np.cumsum(length)])
        ids = self.pool[np.arange(after[-1]) + np.repeat(self.begin[entry] - after[:-1], length)]
        return ids, after[words.first]

    def rows(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Each text's token ids as unsigned 32-bit integers; a missing text counts as empty."""
        for lo, hi, raw, at in text_slices(texts, self.slice_bytes):
            data = raw.tobytes()
            if self.by_word and b"<|" not in data:
                ids, first = self._by_word(raw, at)
                yield from (ids[first[i]:first[i + 1]] for i in range(hi - lo))
                continue
            for i in range(hi - lo):  # names of special tokens may occur: their case matters
                own = data[at[i]:at[i + 1]]
                if self.by_word and b"<|" not in own:
                    yield self._by_word(np.frombuffer(own, np.uint8), np.array([0, len(own)]))[0]
                else:
                    yield np.frombuffer(self._encode([own.decode()])[0], "<u4")


@lru_cache(maxsize=2)
def encoder(path: str, words_kept: int | None = None, slice_bytes: int = 2 << 20) -> Encoder:
    """The encoder of a tokenizer file, loaded once per worker."""
    return Encoder(path, words_kept, slice_bytes)


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
