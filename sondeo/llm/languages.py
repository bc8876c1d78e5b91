"""Language identification with a string kernel.

A text is the set of its 1- to 3-byte runs of letters and spaces; two texts are as alike as
the sets' cosine. Kernel ridge regression, one language against the rest, is fitted on
Nyström features: each text's likeness to a few landmark texts. The kernel is linear in the
sets, so the fitted model folds into one weight for each run and language, and texts are
scored by batched matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .stores import read_table
from .words import row_slices, text_slices

RUNS = 1 << 13
_BATCH = 128
_FOLD = np.full(256, 32, np.uint32)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def presence(texts: pa.Array) -> Iterator[np.ndarray]:
    """Batches of rows of 0 and 1: which runs (hashed to ``RUNS`` columns) each text holds."""
    for lo, hi, raw, at in text_slices(texts, 1 << 20):
        for i in range(0, hi - lo, _BATCH):
            own = at[i:min(i + _BATCH, hi - lo) + 1]
            byte = _FOLD[raw[own[0]:own[-1]]]
            row = np.repeat(np.arange(len(own) - 1), np.diff(own))
            out = np.zeros((len(own) - 1, RUNS), np.float32)
            code = np.zeros(len(byte), np.uint32)
            for n in range(1, 4):
                m = len(byte) - n + 1
                if m <= 0:
                    break
                code = code[:m] * np.uint32(257) + byte[n - 1:]
                whole = row[:m] == row[n - 1:]
                column = (code * np.uint32(2654435769) + np.uint32(n * 40503)) >> np.uint32(32 - 13)
                out[row[:m][whole], column[whole]] = 1
            yield out


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray

    def scores(self, sets: np.ndarray) -> np.ndarray:
        return sets @ self.weights / np.sqrt(np.maximum(sets.sum(1, keepdims=True), 1))


def fit(sets: np.ndarray, labels: list[str], landmarks: int = 256, ridge: float = 1e-2) -> LanguageModel:
    """Kernel ridge regression on at most ``landmarks`` landmark texts, every language counting alike."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((RUNS, 0), np.float32))
    unit = sets / np.sqrt(np.maximum(sets.sum(1, keepdims=True), 1))
    which = np.array([languages.index(x) for x in labels])
    rank = np.zeros(len(which), np.int64)
    for c in range(len(languages)):
        rank[which == c] = np.arange((which == c).sum())
    chosen = unit[np.lexsort((which, rank))[:landmarks]]
    value, vector = np.linalg.eigh((chosen @ chosen.T).astype(np.float64))
    kept = value > 1e-6 * value.max()
    half = vector[:, kept] / np.sqrt(value[kept])
    features = (unit @ chosen.T) @ half
    share = 1 / np.bincount(which)[which] / len(languages)
    target = (which[:, None] == np.arange(len(languages))).astype(np.float64)
    gram = features.T @ (features * share[:, None]) + ridge / len(sets) * np.eye(features.shape[1])
    solved = np.linalg.solve(gram, features.T @ (target * share[:, None]))
    return LanguageModel(languages, (chosen.T @ (half @ solved)).astype(np.float32))


def trained(documents: DataFrame, rows_per_language: int = 500) -> LanguageModel:
    """Fit on rows with a ``lang``: about ``rows_per_language`` of each, drawn by a hash of id and text."""
    ship_package(documents.sparkSession)
    labelled = documents.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return fit(np.zeros((0, RUNS), np.float32), [])
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, rows_per_language / n))])
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def sets(batches):
        for batch in batches:
            packed = [row.tobytes() for block in presence(batch.column(1)) for row in np.packbits(block.astype(bool), axis=1)]
            yield pa.record_batch([batch.column(0), pa.array(packed, pa.binary())], ["lang", "runs"])

    rows = sorted(drawn.select("lang", "text").mapInArrow(sets, "lang string, runs binary").collect(), key=lambda r: (r["lang"], bytes(r["runs"])))
    found = np.unpackbits(np.frombuffer(b"".join(bytes(r["runs"]) for r in rows), np.uint8)).reshape(-1, RUNS)
    return fit(found.astype(np.float32), [r["lang"] for r in rows])


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) from whole texts alone.

    A text that is missing or has no letter gets ``und`` and 0, and so does every text if
    the model has seen no language.
    """
    ship_package(documents.sparkSession)

    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for text in row_slices(texts):
            blocks = [model.scores(x) for x in presence(text)]
            scores = np.concatenate(blocks) if blocks else np.zeros((0, len(model.languages)))
            letters = np.fromiter((t is not None and any(map(str.isalpha, t)) for t in text.to_pylist()), bool, len(text))
            known = letters & bool(model.languages)
            best = scores.argmax(1) if model.languages else np.zeros(len(text), np.int64)
            names = pa.array([*model.languages, "und"]).take(pa.array(np.where(known, best, len(model.languages))))
            top = np.clip(scores.max(1, initial=0), 0, 1)
            yield pa.StructArray.from_arrays([names, pa.array(np.where(known, top, 0.0).astype(float))], ["lang_pred", "score"])

    guess = F.arrow_udf(predict, "lang_pred string, score double")
    rows = documents.drop("lang_pred", "score").withColumn("_guess", guess("text"))
    return rows.select("*", "_guess.lang_pred", "_guess.score").drop("_guess")


def fold(parts: int) -> Column:
    """The remainder of a checksum of the document's id, which splits documents for training and testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language from documents outside one of four folds."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    model = trained(documents.where(~held_out))
    return with_language(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
