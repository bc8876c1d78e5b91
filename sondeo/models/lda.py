"""Latent Dirichlet allocation by batch variational updates.

Every round is one Spark pass: tasks find the topic shares of their documents in Arrow batches and
emit only the words' expected counts for each topic, which are summed into the next topics.
The first topics are the likeliest of several fits to a small sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

_SAMPLE = 1000
_BATCH = 4096


def digamma(x: np.ndarray) -> np.ndarray:
    """Derivative of log gamma for positive numbers: shifted up by 6, then by its series."""
    x = np.asarray(x, float)
    out = -sum(1 / (x + i) for i in range(6))
    x = x + 6
    y = 1 / (x * x)
    return out + np.log(x) - 0.5 / x - y * (1 / 12 - y * (1 / 120 - y / 252))


@dataclass(frozen=True)
class TopicModel:
    """``weights`` (topics x terms) are the topics' Dirichlet parameters, ``alpha`` is that of documents."""

    weights: np.ndarray
    alpha: float = 0.1

    @property
    def terms(self) -> np.ndarray:
        """Every topic's distribution over terms."""
        return self.weights / self.weights.sum(1, keepdims=True)

    def infer(self, document: np.ndarray, term: np.ndarray, count: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray, float]:
        """(topic weights of documents, expected counts by topic and term, log-likelihood).

        Entry i says that ``term[i]`` occurs ``count[i]`` times in ``document[i]``; documents are numbered from 0
        and their entries follow one another.
        """
        begin = np.flatnonzero(np.diff(document, prepend=-1))
        # One row for each topic: sums over topics and over a document's entries then run along whole rows.
        likely = np.take(np.exp(digamma(self.weights) - digamma(self.weights.sum(1, keepdims=True))), term, axis=1)
        theta = np.full((len(self.weights), len(begin)), self.alpha + 1.0)
        for _ in range(rounds):
            share = np.exp(digamma(theta) - digamma(theta.sum(0)))
            seen = np.maximum((np.take(share, document, axis=1) * likely).sum(0), 1e-300)
            new = self.alpha + share * np.add.reduceat(likely * (count / seen), begin, axis=1)
            moved = np.abs(new - theta).sum() / new.sum()
            theta = new
            if moved < 1e-4:
                break
        share = np.exp(digamma(theta) - digamma(theta.sum(0)))
        by_term = np.take(share, document, axis=1) * likely
        seen = np.maximum(by_term.sum(0), 1e-300)
        by_term *= count / seen
        expected = np.stack([np.bincount(term, own, self.weights.shape[1]) for own in by_term])
        return theta.T, expected, float((count * np.log(seen)).sum())


def _entries(indices: pa.Array, counts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    size = np.diff(np.asarray(indices.offsets))
    return np.repeat(np.arange(len(size)), size), np.asarray(indices.flatten()).astype(int), np.asarray(counts.flatten()).astype(float)


def _round(docs: DataFrame, model: TopicModel) -> tuple[np.ndarray, float]:
    """Expected counts by topic and term, and the log-likelihood, from one pass."""
    ship_package(docs.sparkSession)
    k, n_terms = model.weights.shape

    def run(batches):
        total = np.zeros((k, n_terms + 1))
        for batch in batches:
            for lo in range(0, len(batch), _BATCH):
                part = batch.slice(lo, _BATCH)
                _, expected, likelihood = model.infer(*_entries(part.column(0), part.column(1)))
                total[:, :-1] += expected
                total[0, -1] += likelihood
        yield pa.record_batch([pa.array(range(k), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))], ["topic", "v"])

    parts = docs.select("indices", "counts").mapInArrow(run, "topic int, v array<double>")
    sums = parts.groupBy("topic").agg(Summarizer.sum(array_to_vector("v")).alias("v")).orderBy("topic").collect()  # as large as the model
    found = np.stack([r["v"].toArray() for r in sums])
    return found[:, :-1], found[0, -1]


def _first_topics(docs: DataFrame, n_terms: int, k: int, seed: int, prior: float, starts: int = 5, rounds: int = 15) -> TopicModel:
    """The likeliest of several fits to at most ``_SAMPLE`` documents, each begun with documents that have little in common."""
    found = docs.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(_SAMPLE).select("indices", "counts").collect()
    document = np.repeat(np.arange(len(found)), [len(r["indices"]) for r in found])
    term, count = (np.concatenate([r[c] for r in found]) for c in ("indices", "counts"))
    rows = np.zeros((len(found), n_terms))
    rows[document, term] = count
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    rng, best = np.random.default_rng(seed), (-np.inf, None)
    for _ in range(starts):
        chosen = [int(rng.integers(len(rows)))]
        while len(chosen) < k:
            apart = np.maximum(1 - (rows @ rows[chosen].T).max(1), 0) ** 2 + 1e-12
            chosen.append(int(rng.choice(len(rows), p=apart / apart.sum())))
        nearest = (rows @ rows[chosen].T).argmax(1)
        model = TopicModel(np.stack([rows[nearest == i].sum(0) + rows[c] for i, c in enumerate(chosen)]) + prior)
        for _ in range(rounds):
            _, expected, likelihood = model.infer(document, term, count)
            model = TopicModel(prior + expected)
        best = max(best, (likelihood, model), key=lambda b: b[0])
    return best[1]


def fit_lda(docs: DataFrame, n_terms: int, k: int = 3, seed: int = 666, max_iter: int = 100, prior: float = 0.1,
            tol: float = 3e-5) -> TopicModel:
    """Fit ``k`` topics on sparse documents: ``id``, ``indices`` (below ``n_terms``) and ``counts``, none of them empty.

    Ends when a round raises the log-likelihood by less than ``tol`` of itself. Checkpoint ``docs`` first:
    each round reads it once.
    """
    if docs.isEmpty():
        return TopicModel(np.full((k, n_terms), 1.0))
    model, before = _first_topics(docs, n_terms, k, seed, prior), -np.inf
    for _ in range(max_iter):
        expected, likelihood = _round(docs, model)
        model = TopicModel(prior + expected)
        if likelihood - before < tol * abs(likelihood):
            break
        before = likelihood
    return model


def topic_shares(model: TopicModel, docs: DataFrame) -> DataFrame:
    """(id, shares): every document's topic proportions, which sum to 1."""
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            if len(batch):
                theta, _, _ = model.infer(*_entries(batch.column(1), batch.column(2)))
                shares = theta / theta.sum(1, keepdims=True)
                yield pa.record_batch([batch.column(0), pa.array(shares.tolist(), pa.list_(pa.float64()))], ["id", "shares"])

    return docs.select("id", "indices", "counts").mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, shares array<double>")
