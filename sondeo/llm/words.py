"""Vectorized words and word shingles of whole texts, straight from Arrow buffers.

A word is a run of bytes other than space and the control characters 9 to 13; A-Z compare
as a-z. Words and shingles are represented by 64-bit hashes that are equal on every worker.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# All of ASCII but digits and letters.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_random = np.random.default_rng(20240229)
_BYTE_CODE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODE[65:91] = _BYTE_CODE[97:123]
_POWER = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_POWER, -1, 2**64)
_PLACE = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Finalizing bit mixer: every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@dataclass
class Words:
    """The words of some consecutive rows: ``hashes[first[i]:first[i + 1]]`` belong to row i.

    ``start`` and ``end`` give each word's place among the rows' joined bytes.
    """

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray


PIECE_BYTES = 1 << 18
_UP, _DOWN = _powers(_POWER, PIECE_BYTES), _powers(_INVERSE, PIECE_BYTES)


def _word_codes(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The sum of byte codes times powers for each word, a piece of text at a time, so that long texts need little memory."""
    out, lo = np.empty(len(start), np.uint64), 0
    while lo < len(start):
        base = start[lo]
        hi = int(np.searchsorted(end, base + PIECE_BYTES, "right"))
        if hi > lo:
            piece = _BYTE_CODE[raw[base:end[hi - 1]]]
            piece *= _UP[:len(piece)]
            summed = np.concatenate([np.zeros(1, np.uint64), np.cumsum(piece, dtype=np.uint64)])
            out[lo:hi] = (summed[end[lo:hi] - base] - summed[start[lo:hi] - base]) * _DOWN[start[lo:hi] - base]
        else:  # one word longer than a piece
            hi, total = lo + 1, 0
            for at in range(base, end[lo], PIECE_BYTES):
                piece = _BYTE_CODE[raw[at:min(at + PIECE_BYTES, end[lo])]]
                total += int((piece * _UP[:len(piece)]).sum(dtype=np.uint64)) * pow(_POWER, int(at - base), 2**64)
            out[lo] = total % 2**64
        lo = hi
    return out


def release_memory() -> None:
    """Give freed memory back to the system, since Spark keeps its Python workers between stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def text_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows ``lo:hi`` with their joined bytes and offsets; a slice passes ``limit`` only for one long row."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    n = len(texts)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + limit, "right")) - 1)
        yield lo, hi, raw[at[lo]:at[hi]], at[lo:hi + 1] - at[lo]
        lo = hi
    if len(raw) > limit:
        release_memory()


def row_slices(columns: Iterator[pa.Array], rows: int = 500) -> Iterator[pa.Array]:
    """The same rows in short arrays, so that only a few texts at a time have copies."""
    for column in columns:
        yield from (column.slice(lo, rows) for lo in range(0, len(column), rows))


def words_of(raw: np.ndarray, at: np.ndarray, separators: np.ndarray = _SPACE) -> Words:
    """Word hashes of the rows whose bytes are ``raw[at[i]:at[i + 1]]``; ``separators`` marks the bytes between words."""
    if not len(raw):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(at), np.int64), none, none)
    letter = ~separators[raw]
    cuts = at[:-1][at[:-1] < len(raw)]
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    begins[cuts] = letter[cuts]
    ends = letter.copy()
    ends[:-1] &= ~letter[1:]
    before = cuts[cuts > 0] - 1
    ends[before] = letter[before]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    codes = _word_codes(raw, start, end) + (end - start).astype(np.uint64)
    return Words(mixed(codes), np.searchsorted(start, at), start, end)


def shingles_of(words: Words, k: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(shingle hashes, first): every run of ``k`` words; a row of fewer words is one whole shingle."""
    h, first = words.hashes, words.first
    count = np.diff(first)
    runs = np.where(count >= k, count - k + 1, (count > 0).astype(np.int64))
    out_first = np.concatenate([[0], np.cumsum(runs)])
    if not len(h):
        return np.zeros(0, np.uint64), out_first
    total = np.zeros(len(h), np.uint64)
    for j in range(min(k, len(h))):
        total[:len(h) - j] += h[j:] * _PLACE[j]
    offset = np.arange(out_first[-1]) - np.repeat(out_first[:-1], runs)
    out = total[np.repeat(first[:-1], runs) + offset]
    for n in range(1, k):
        short = np.flatnonzero(count == n)
        if len(short):
            place = first[:-1][short]
            value = np.full(len(short), np.uint64(n))
            for j in range(n):
                value += h[place + j] * _PLACE[j]
            out[out_first[:-1][short]] = value
    return mixed(out), out_first


def shingle_sets(texts: pa.Array, k: int = 5) -> Iterator[tuple[int, np.ndarray]]:
    """(row number, sorted distinct shingle hashes) of every row, empty for a row without words."""
    for lo, hi, raw, at in text_slices(texts):
        hashes, first = shingles_of(words_of(raw, at), k)
        for i in range(hi - lo):
            own = np.sort(hashes[first[i]:first[i + 1]])
            if len(own) > 1:
                own = own[np.concatenate([[True], own[1:] != own[:-1]])]
            yield lo + i, own
