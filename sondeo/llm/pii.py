"""Personal data in whole texts: fixed patterns, and a linear-chain CRF for what they miss.

The conditional random field labels words by their shape (how many digits, which marks) and
their neighbours' shapes. It learns from a small labelled table and is decoded by Viterbi for
all words of a batch at once: where a word's own score rules out every label but one
whatever its neighbours, the chain splits exactly, and only the short runs between are solved.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .pii_examples import EXAMPLES
from .stores import read_table
from .words import row_slices, text_slices, words_of

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)

# --- fixed patterns -------------------------------------------------------------------------

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str):
    """Matches around each ``@``, so that a long word costs its length once."""
    done, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and _LOCAL_END.match(text, begin - 1, begin):
            begin -= 1
        found = _DOMAIN.match(text, at) if begin < at else None
        if found:
            yield begin, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, begin, end) of the fixed patterns' matches, by kind, then begin."""
    spans = [("email", a, b) for a, b in _emails(text)]
    # At most 255, written without a sum of huge numbers: leading zeros do not count.
    small = lambda part: len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(small, m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = re.sub("[^0-9]", "", m[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return spans


# --- word shapes ----------------------------------------------------------------------------

# (bytes, most that counts) of each count in a shape; a shape is one number with mixed digits.
_COUNTS = [(b"0123456789", 20), (b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ_%=", 2), (b"@", 1), (b".", 4), (b"-", 4), (b"+", 1), (b"()", 2), (b":/,\"'", 1)]
SHAPES = int(np.prod([most + 1 for _, most in _COUNTS]))
_FIELD = np.zeros(256, np.uint64)
for _i, (_set, _) in enumerate(_COUNTS):
    _FIELD[list(_set)] = 1 << (8 * _i)
_FIELD[128:] = _FIELD[97]


def shapes_of(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The shape of each word; words of over 250 bytes look like plain letters."""
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_FIELD[raw], out=total[1:])
    counts = total[end] - total[start]
    out = np.zeros(len(start), np.int64)
    for i, (_, most) in enumerate(_COUNTS):
        out = out * (most + 1) + np.minimum(counts >> np.uint64(8 * i) & np.uint64(255), np.uint64(most)).astype(np.int64)
    plain = 2
    for _, most in _COUNTS[2:]:
        plain *= most + 1
    out[end - start > 250] = plain
    return out


def _parts() -> np.ndarray:
    """Features of every shape: each count, and pairs of counts that tell formats apart."""
    rest, digits = np.arange(SHAPES), []
    for _, most in reversed(_COUNTS):
        digits.append(rest % (most + 1))
        rest = rest // (most + 1)
    n, letters, at, dots, dashes, plus, round_, other = digits[::-1]
    columns = [n, letters, at, dots, dashes, plus, round_, other, n * 5 + dashes, n * 5 + dots, n * 3 + round_, letters * 21 + n, at * 3 + letters, n * 3 + letters + 70 * plus]
    base, out = 0, []
    for c in columns:
        out.append(c + base)
        base += int(c.max()) + 1
    return np.stack(out, 1)


class Crf:
    """Weights for the features of a word's shape and of both neighbours', and for label changes."""

    def __init__(self, own: np.ndarray, before: np.ndarray, after: np.ndarray, change: np.ndarray):
        self.own, self.before, self.after, self.change = own, before, after, change

    def scores(self, shapes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """A score for each word and label; ``first`` marks where each text's words begin."""
        out = self.own[shapes]
        inner = np.ones(len(shapes), bool)
        inner[first[:-1][first[:-1] < len(shapes)]] = False
        inner = np.flatnonzero(inner)
        inner = inner[inner > 0]
        out[inner] += self.before[shapes[inner - 1]]
        out[inner - 1] += self.after[shapes[inner]]
        return out

    def labels(self, shapes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The best label sequence of every text."""
        score = self.scores(shapes, first)
        # A change of one label alters at most two transitions.
        lead = score[:, 0] - score[:, 1:].max(1)
        open_ = lead <= 2 * (self.change.max() - self.change.min())
        out = np.zeros(len(shapes), np.int64)
        if not open_.any():
            return out
        where = np.flatnonzero(open_)
        text = np.searchsorted(first, where, "right")
        heads = np.flatnonzero(np.concatenate([[True], (np.diff(where) > 1) | (np.diff(text) > 0)]))
        begin, length = where[heads], np.diff(np.append(heads, len(where)))
        order = np.argsort(-length, kind="stable")
        begin, length = begin[order], length[order]
        at_start, at_end = np.isin(begin, first), np.isin(begin + length, first)
        best = score[begin] + np.where(at_start[:, None], 0, self.change[0])
        back = []
        for t in range(1, int(length[0])):  # runs still open come first
            n = int(np.searchsorted(-length, -t, "left"))
            ways = best[:n, :, None] + self.change
            back.append(ways.argmax(1))
            best[:n] = ways.max(1) + score[begin[:n] + t]
        label = (best + np.where(at_end[:, None], 0, self.change[:, 0])).argmax(1)
        out[begin + length - 1] = label
        for t in range(int(length[0]) - 1, 0, -1):
            n = len(back[t - 1])
            label[:n] = back[t - 1][np.arange(n), label[:n]]
            out[begin[:n] + t - 1] = label[:n]
        return out


def labelled(lines: str) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Word shapes and labels of each marked line."""
    shapes, labels = [], []
    for line in lines.strip().splitlines():
        text, spans = "", []
        for piece in re.split(r"(\{\w+\|[^}]*\})", line):
            if m := re.fullmatch(r"\{(\w+)\|([^}]*)\}", piece):
                spans.append((len(text), len(text) + len(m[2]), LABELS.index(m[1])))
                piece = m[2]
            text += piece
        raw = np.frombuffer(text.encode(), np.uint8)
        words = words_of(raw, np.array([0, len(raw)]))
        shapes.append(shapes_of(raw, words.start, words.end))
        labels.append(np.array([max([0, *(k for a, b, k in spans if s < b and e > a)]) for s, e in zip(words.start, words.end)]))
    return shapes, labels


def train(lines: str = EXAMPLES, rounds: int = 300, rate: float = 0.2, ridge: float = 0.01) -> Crf:
    """Maximize the labels' conditional likelihood by gradient steps over the whole labelled table."""
    shapes, labels = labelled(lines)
    parts, n_labels = _parts(), len(LABELS)
    size = int(parts.max()) + 1
    weights = np.zeros((3, size, n_labels))
    change = np.zeros((n_labels, n_labels))
    speed = [np.full_like(weights, 1e-8), np.full_like(change, 1e-8)]

    def spread(grad: np.ndarray, features: np.ndarray, values: np.ndarray) -> None:
        for column in features.T:
            np.add.at(grad, column, values)

    for _ in range(rounds):
        grad, grad_change = -ridge * weights, -ridge * change
        for own, gold in zip(shapes, labels):
            f, n = parts[own], len(own)
            score = weights[0][f].sum(1)
            score[1:] += weights[1][f[:-1]].sum(1)
            score[:-1] += weights[2][f[1:]].sum(1)
            forward, backward = [score[0]], [np.zeros(n_labels)]
            for t in range(1, n):
                forward.append(score[t] + np.logaddexp.reduce(forward[-1][:, None] + change, 0))
            for t in range(n - 1, 0, -1):
                backward.append(np.logaddexp.reduce(change + score[t] + backward[-1], 1))
            forward, backward = np.array(forward), np.array(backward[::-1])
            total = np.logaddexp.reduce(forward[-1])
            off = np.eye(n_labels)[gold] - np.exp(forward + backward - total)
            spread(grad[0], f, off)
            spread(grad[1], f[:-1], off[1:])
            spread(grad[2], f[1:], off[:-1])
            pairs = np.exp(forward[:-1, :, None] + change + (score + backward)[1:, None] - total)
            np.add.at(grad_change, (gold[:-1], gold[1:]), 1)
            grad_change -= pairs.sum(0)
        for value, g, s in ((weights, grad, speed[0]), (change, grad_change, speed[1])):
            s += g * g
            value += rate * g / np.sqrt(s)
    own, before, after = (w[parts].sum(1) for w in weights)
    return Crf(own, before, after, change)


@lru_cache(maxsize=1)
def default_model() -> Crf:
    return train()


# --- spans ----------------------------------------------------------------------------------

# What the model's label must hold to count; a run of labelled words may hold several.
_ITEM = {kind: re.compile(pattern) for kind, pattern in {
    "email": r"(?<![\w.%+-])\.*+([\w%+-][\w.%+-]*+@[\w-]+(?:\.[\w-]+)*)",
    "ip": r"(?<!\d)(?<!\d\.)(\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)",
    "card": r"(?<!\d)(?<!\d-)(\d{4}(?:[ -]?\d{4}){3}(?:[ -]?\d{1,3}(?![ .-]?\d))?)(?!-?\d)",
    "phone": r"(?<!\d)(?<!\d[.-])((?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)|\d{3}\)?)[ .-]\d{3}[ .-]\d{4}|\+\d[ \d().-]{6,20}\d)(?![.-]?\d)"}.items()}


def found_spans(model: Crf, texts: pa.Array):
    """(fixed patterns' spans, all spans) of each text; what the model adds overlaps no other span."""
    for lo, hi, raw, at in text_slices(texts):
        words = words_of(raw, at)
        labels = model.labels(shapes_of(raw, words.start, words.end), words.first)
        marked = np.flatnonzero(labels)
        row = np.searchsorted(words.first, marked, "right") - 1
        heads = np.flatnonzero(np.concatenate([[True], (np.diff(marked) > 1) | (np.diff(row) > 0) | (np.diff(labels[marked]) != 0)])) if len(marked) else []
        extra: dict[int, list] = {}
        data = raw.tobytes()
        for a, b in zip(heads, [*heads[1:], len(marked)]):
            begin, end = int(words.start[marked[a]]), int(words.end[marked[b - 1]])
            kind = LABELS[labels[marked[a]]]
            if items := [m.span(1) for m in _ITEM[kind].finditer(data[begin:end].decode())]:
                extra.setdefault(int(row[a]), []).append((kind, begin, items))
        for i in range(hi - lo):
            own = data[at[i]:at[i + 1]]
            base = base_spans(own.decode())
            spans = list(base)
            # Both lists go by place, so one walk over them finds what overlaps, however many there are.
            fixed, passed, covered = sorted((a, b) for _, a, b in base), 0, 0
            place, seen = 0, int(at[i])
            for kind, start, items in extra.get(i, ()):
                place, seen = place + len(data[seen:start].decode()), start
                for begin, end in ((place + a, place + b) for a, b in items):
                    while passed < len(fixed) and fixed[passed][0] < end:
                        covered = max(covered, fixed[passed][1])
                        passed += 1
                    if covered <= begin:
                        spans.append((kind, begin, end))
            yield base, spans


def printed(spans: list[tuple[str, int, int]]) -> str:
    """``kind:begin:end`` of each span in code points, by kind, then begin."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def personal_data(documents: DataFrame, model: Crf | None = None) -> DataFrame:
    """Spans of personal data in every whole text; a missing text counts as empty.

    ``n_<kind>`` and ``base_sha256`` describe the fixed patterns' spans; ``spans`` lists these and
    what the model adds. Rows that repeat are rows of their own.
    """
    ship_package(documents.sparkSession)
    model = model or default_model()

    def find(batches):
        for batch in batches:
            found = list(found_spans(model, batch.column(1)))
            counts = [pa.array([sum(k == kind for k, _, _ in base) for base, _ in found], pa.int64()) for kind in KINDS]
            digests = pa.array([hashlib.sha256(printed(base).encode()).hexdigest() for base, _ in found], pa.string())
            yield pa.record_batch([batch.column(0), *counts, digests, pa.array([printed(x) for _, x in found], pa.string())],
                                  ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def masked(documents: DataFrame, model: Crf | None = None) -> DataFrame:
    """``documents`` with every span of personal data in ``text`` replaced by its kind, such as ``<email>``."""
    ship_package(documents.sparkSession)
    model = model or default_model()

    def mask(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for text in row_slices(texts):
            out = []
            for own, (_, spans) in zip(text.to_pylist(), found_spans(model, text)):
                # Base spans of two kinds may overlap: the one that begins first covers the other.
                done, parts = 0, []
                for kind, begin, end in sorted(spans, key=lambda s: (s[1], -s[2])):
                    if begin >= done:
                        parts += [own[done:begin], f"<{kind}>"]
                    done = max(done, end)
                out.append("".join([*parts, own[done:]]) if spans else own)
            yield pa.array(out, pa.string())

    return documents.withColumn("text", F.arrow_udf(mask, "string")("text"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data(read_table(spark, folder, "documents"))
