"""Toxic passages: the stretches of a text whose words are toxic beyond chance, and a score from them.

Every word has log-odds of occurring in a toxic text. A word's odds start from those of its
first letters, theirs from fewer letters, and these from those of any word: each step is a
Dirichlet prior for the next, so an unseen form of a known stem still counts. One linear scan
finds all maximum-scoring segments. How high segments get in clean texts of some length by chance
follows an extreme-value distribution, which makes passages of texts of any length comparable.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .languages import fold
from .stores import read_table, stored
from .words import PUNCTUATION, Words, mixed, row_slices, text_slices, words_of

BUCKETS = 1 << 20
STEMS = (4, 5, 6, 7)  # lengths in bytes
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


def features(raw: np.ndarray, words: Words) -> np.ndarray:
    """Buckets of every word's stems and of the word itself, from general to exact (one row for each)."""
    code, out = np.zeros(len(words.start), np.uint64), []
    for i in range(max(STEMS)):
        at = words.start + i
        inside = at < words.end
        code[inside] = code[inside] * np.uint64(0x100000001B3) + _LOWER[raw[at[inside]]] + np.uint64(1)
        if i + 1 in STEMS:
            out.append(mixed(code + np.uint64(i)) % np.uint64(BUCKETS))
    return np.stack([*out, words.hashes % np.uint64(BUCKETS)]).astype(np.int64)


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximum-scoring segments (begin, end, sum) of a row of scores, none of which overlap.

    A segment is as good as any that it holds, and cannot be made better by growing. Runs of one
    sign are added up first, so the scan takes one step for each run of positive scores.
    """
    positive = scores > 0
    begin = np.flatnonzero(positive & ~np.concatenate([[False], positive[:-1]]))
    end = np.flatnonzero(positive & ~np.concatenate([positive[1:], [False]])) + 1
    total = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
    found: list[tuple[int, int, float, float, int]] = []  # begin, end, sum before, sum after, last with a lower sum before
    for a, b, low, high in zip(begin.tolist(), end.tolist(), total[begin].tolist(), total[end].tolist()):
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                break
            a, low = found[j][0], found[j][2]
            del found[j:]
        found.append((a, b, low, high, j))
    return [(a, b, high - low) for a, b, low, high, _ in found]


@dataclass(frozen=True)
class ToxicityModel:
    """Counts of texts (toxic, clean) by bucket, and the fitted calibration.

    ``prior`` is how many texts a stem's odds weigh in those of the next longer one, ``toll`` what every word
    costs a passage. ``decay`` and ``chance`` describe the best segments of clean texts;
    ``bias`` and ``slope`` turn evidence into a probability.
    """

    toxic: np.ndarray
    clean: np.ndarray
    prior: float = 10.0
    toll: float = 1.5
    decay: float = 1.0
    chance: float = 1.0
    bias: float = 0.0
    slope: float = 0.0

    def word_scores(self, buckets: np.ndarray, left_out: np.ndarray | None = None) -> np.ndarray:
        """Log-odds of every word less the toll. ``left_out`` (1 toxic, 0 clean) takes the word's own text out of the counts."""
        base = (self.toxic.sum() + 1) / (self.toxic.sum() + self.clean.sum() + 2)
        share = np.full(buckets.shape[1], base)
        for own in buckets:
            toxic, clean = self.toxic[own], self.clean[own]
            if left_out is not None:
                toxic, clean = toxic - left_out, clean - (1 - left_out)
            share = (toxic + self.prior * share) / (toxic + clean + self.prior)
        return np.log(share / (1 - share)) - np.log(base / (1 - base)) - self.toll

    def evidence(self, sums: np.ndarray, n: int) -> np.ndarray:
        """How far, in nats, each segment of a text of ``n`` words is beyond chance; 0 for ordinary ones."""
        return np.maximum(0, self.decay * sums - np.log(max(self.chance * n, 1e-300)))

    def probability(self, evidence: np.ndarray | float) -> np.ndarray | float:
        return 1 / (1 + np.exp(-(self.bias + self.slope * np.log1p(evidence))))


def bucket_counts(texts: pa.Array, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many toxic and how many clean texts hold each bucket."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for lo, hi, raw, at in text_slices(texts):
        words = words_of(raw, at, PUNCTUATION)
        row = np.repeat(np.arange(hi - lo), np.diff(words.first))
        own = np.unique((row * BUCKETS + features(raw, words)).ravel())
        which = toxic[lo + own // BUCKETS]
        for label in (0, 1):
            counts[label] += np.bincount(own[which == label] % BUCKETS, minlength=BUCKETS)
    return counts[1], counts[0]


def extreme_values(best: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """(decay, chance) of the law exp(-chance * n * exp(-decay * x)) for the best segment of a text of n words."""
    if len(best) < 2 or best.max() == best.min():
        return 1.0, 1.0
    low, high = 1e-3, 1e3
    for _ in range(60):  # the likelihood's slope in the decay changes its sign once
        decay = (low * high) ** 0.5
        weight = n * np.exp(-decay * (best - best.min()))
        low, high = (decay, high) if 1 / decay > best.mean() - (best * weight).sum() / weight.sum() else (low, decay)
    return decay, len(best) / (n * np.exp(-decay * best)).sum()


def logistic(x: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """(bias, slope) of a logistic curve, by Newton's method with a slight pull towards 0; without rows, it stays at 0."""
    if not len(x):
        return -700.0, 0.0
    design, weights = np.stack([np.ones_like(x), x], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (label - p) - 1e-2 * weights
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2), gradient)
        weights = weights + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return float(weights[0]), float(max(0, weights[1]))


def scanned(model: ToxicityModel, texts: pa.Array, toxic: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list]]:
    """(bytes, where words start, where they end, segments) of every text; ``toxic`` takes each text's own label out of the model."""
    for lo, hi, raw, at in text_slices(texts):
        words = words_of(raw, at, PUNCTUATION)
        own = None if toxic is None else np.repeat(toxic[lo:hi], np.diff(words.first))
        scores = model.word_scores(features(raw, words), own)
        for i in range(hi - lo):
            a, b = words.first[i], words.first[i + 1]
            yield raw[at[i]:at[i + 1]], words.start[a:b] - at[i], words.end[a:b] - at[i], segments(scores[a:b])


def calibrated(model: ToxicityModel, n: np.ndarray, toxic: np.ndarray, sums: list[np.ndarray]) -> ToxicityModel:
    """The model with its calibration fitted to texts of ``n`` words with these segment sums."""
    best = np.array([x.max(initial=0) for x in sums])
    ordinary = (toxic == 0) & (best > 0)
    decay, chance = extreme_values(best[ordinary], n[ordinary])
    model = replace(model, decay=decay, chance=chance)
    evidence = np.array([model.evidence(x, k).sum() for x, k in zip(sums, n)])
    bias, slope = logistic(np.log1p(evidence), toxic)
    return replace(model, bias=bias, slope=slope)


def trained(documents: DataFrame, labels: DataFrame, most: int = 50_000) -> ToxicityModel:
    """Fit on documents whose ``toxic`` in ``labels`` is 0 or 1: on about ``most`` at most, drawn by a hash of ``doc_id``.

    A document that several rows label is toxic if one of them says so. For the calibration
    each text is scored as if it had not been counted.
    """
    ship_package(documents.sparkSession)
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    share = min(1.0, most / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    texts = stored(documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic"), "labelled")  # ``most`` bounds it

    def count(batches):
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            total += bucket_counts(batch.column(0), batch.column(1).to_numpy())
        held = np.flatnonzero(total.any(0))
        yield pa.record_batch([pa.array(x) for x in (held, *total[:, held])], ["bucket", "toxic", "clean"])

    found = texts.mapInArrow(count, "bucket long, toxic long, clean long").groupBy("bucket").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toArrow()  # BUCKETS rows at most
    counts = np.zeros((2, BUCKETS), np.float32)
    counts[:, found.column("bucket").to_numpy()] = [found.column(c).to_numpy() for c in ("toxic", "clean")]
    model = ToxicityModel(*counts)

    def scan(batches):
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            rows = [(len(start), [x[2] for x in found]) for _, start, _, found in scanned(model, batch.column(0), toxic)]
            yield pa.record_batch([pa.array([r[0] for r in rows], pa.int64()), batch.column(1), pa.array([r[1] for r in rows], pa.list_(pa.float64()))],
                                  ["n", "toxic", "sums"])

    rows = texts.mapInArrow(scan, "n long, toxic long, sums array<double>").orderBy("n", "toxic", "sums").toArrow()
    sums = [np.array(x, float) for x in rows.column("sums").to_pylist()]
    return calibrated(model, np.maximum(1, rows.column("n").to_numpy()), rows.column("toxic").to_numpy(), sums)


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``: a ``score`` from 0 to 1 and the toxic ``passages`` of the whole text.

    Each passage has its ``begin`` and ``end`` in code points and its ``evidence`` in nats. A text that is
    missing or has no word has no passage and the score of a text without evidence. A column
    named ``toxicity`` is replaced.
    """
    ship_package(documents.sparkSession)
    passage = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64()), ("evidence", pa.float64())]))

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in row_slices(columns):
            totals, passages = [], []
            for raw, start, end, found in scanned(model, texts):
                evidence = model.evidence(np.array([x[2] for x in found]), max(1, len(start)))
                marked = [(start[a], end[b - 1], e) for (a, b, _), e in zip(found, evidence.tolist()) if e > 0]
                letters = np.cumsum((raw & 0xC0) != 0x80) if marked else None  # code points up to each byte
                passages.append([{"begin": int(letters[a]) - 1, "end": int(letters[b - 1]), "evidence": e} for a, b, e in marked])
                totals.append(evidence.sum())
            scores = model.probability(np.array(totals, float))
            yield pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(passages, passage)], ["score", "passages"])

    found = F.arrow_udf(score, "score double, passages array<struct<begin:long,end:long,evidence:double>>")
    return documents.withColumn("toxicity", found("text"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, with labels of documents outside one of five folds to learn from."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = trained(documents, read_table(spark, folder, "labels").where(fold(5) != 0))
    held_out = F.coalesce(fold(5) == 0, F.lit(False))
    scored = with_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "toxicity.*")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
