"""A hashed maximum-entropy language model that scores whole texts.

A text's probability is the product over its words and one end mark of
P(class | words before) * P(word | class). Frequent words are classes of their own, others
share a class by their last letters. The first factor is a softmax over hashed features: the
word before, its ending, the endings of the two words before that (skips) and the pair of the
last two endings. The second factor is a softmax over hashed features too, taken as a chain of
two-way choices: the words of a class are the leaves of a tree, and at each node the word
before, the word before that (skip) and the pair of both shift the odds that the word counts
give. So any two words of a class can be told apart by their context. Workers update the
weights by gradient steps on their own documents, and after each round the updates are
averaged. Both weight tables double whenever the training tokens grow fourfold; they travel in
slices of one size, so that no program but the workers ever holds them whole. Frequent words
go to every task; the others share one leaf of their class, divided by their joined counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .languages import fold
from .stores import added, read_table, stored
from .words import text_slices, words_of

OWN_CLASSES = 24
END_CLASSES = 40
CLASSES = OWN_CLASSES + END_CLASSES
ENDINGS = 1 << 10
ROWS = 1 << 14
FEATURES = 5
WORD_FEATURES = 3
SHARED_WORDS = 1_000_000
END = np.uint64(0x0E0D0E0D0E0D0E0D)
SLICE = 1 << 20
_STEP = 8192
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


@dataclass
class Tokens:
    """Words and end marks of consecutive texts: hashes, ending codes, and where each text begins."""

    hashes: np.ndarray
    endings: np.ndarray
    first: np.ndarray


def tokens_of(raw: np.ndarray, at: np.ndarray) -> Tokens:
    words = words_of(raw, at)
    low = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint32)
    last, before = low[words.end - 1], np.where(words.end - words.start > 1, low[words.end - 2], 0)
    code = ((last * np.uint32(257) + before) * np.uint32(2654435769)) >> np.uint32(22)
    place = words.first[1:]  # one end mark after each text's words
    return Tokens(np.insert(words.hashes, place, END), np.insert(code, place, 0).astype(np.int64), words.first + np.arange(len(at)))


def table_rows(tokens: int) -> int:
    """Rows of the weight table for so many training tokens."""
    return ROWS << max(0, round(np.log2(max(1, tokens)) / 2 - 11))


def back(t: Tokens, values: np.ndarray, k: int) -> np.ndarray:
    """One more than the value ``k`` tokens before, 0 where the text has none."""
    index = np.arange(len(values)) - np.repeat(t.first[:-1], np.diff(t.first))
    out = np.zeros_like(values)
    out[k:] = values[:-k] + values.dtype.type(1)
    return np.where(index >= k, out, values.dtype.type(0))


def features_of(t: Tokens, rows: int = ROWS) -> np.ndarray:
    """Rows of the weight table for every token's history; a text's start is a history of its own."""
    word = back(t, (t.hashes >> np.uint64(20)).astype(np.int64) % (rows // 4), 1) % (rows // 4)
    one, two, three = (back(t, t.endings, k) % ENDINGS for k in (1, 2, 3))
    pair = (one * 7919 + two * 104729) % (rows // 2)
    return np.stack([word, rows // 4 + one, rows // 4 + ENDINGS + two, rows // 4 + 2 * ENDINGS + three, rows // 2 + pair], 1)


def word_histories(t: Tokens) -> np.ndarray:
    """A hash for each of the word before every token, the word before that, and both."""
    one, two = back(t, t.hashes, 1), back(t, t.hashes, 2)
    return np.stack([one * _ODD[0], two * _ODD[1], (one ^ (two * _ODD[0] >> np.uint64(7))) * _ODD[2]], 1)


def log_softmax(score: np.ndarray) -> np.ndarray:
    score = score - score.max(1, keepdims=True)
    return score - np.log(np.exp(score).sum(1, keepdims=True))


def summed_rows(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    out = weights.take(features[:, 0], 0)
    for k in range(1, FEATURES):
        out += weights.take(features[:, k], 0)
    return out


def sums_by_key(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``keys`` in ascending order, and the sum of each one's ``rows``."""
    order = np.argsort(keys, kind="stable")
    heads = np.flatnonzero(np.concatenate([[True], keys[order[1:]] != keys[order[:-1]]]))
    size = np.diff(heads, append=len(keys))
    sums = rows.take(order[heads], 0)
    for k in range(1, 8):  # most keys have few rows, which are added for all keys at once
        some = np.flatnonzero((size > k) & (size <= 8))
        sums[some] += rows.take(order[heads[some] + k], 0)
    for i in np.flatnonzero(size > 8):
        sums[i] = rows.take(order[heads[i]:heads[i] + size[i]], 0).sum(0)
    return keys[order[heads]], sums


def gradient_steps(weights: np.ndarray, speed: np.ndarray, features: np.ndarray, classes: np.ndarray, rate: float) -> None:
    """Adaptive steps up the likelihood of ``classes``, a few thousand tokens at a time."""
    for lo in range(0, len(classes), _STEP):
        own, gold = features[lo:lo + _STEP], classes[lo:lo + _STEP]
        off = summed_rows(weights, own)
        off -= off.max(1, keepdims=True)
        np.exp(off, out=off)
        off /= -off.sum(1, keepdims=True)
        off[np.arange(len(gold)), gold] += 1
        for column in own.T.astype(np.uint16 if len(weights) <= 1 << 16 else np.uint32):  # short keys sort fastest
            rows, step = sums_by_key(column, off)
            fast = speed.take(rows, 0)
            fast += step * step
            speed[rows] = fast
            step *= np.float32(rate)
            step /= np.sqrt(fast, out=fast)
            step += weights.take(rows, 0)
            weights[rows] = step


@dataclass
class WordTree:
    """A tree over the words of each class; class c starts at node c.

    A token at a node goes to ``child``, or to the node after it if its leaf is ``split`` or
    later; ``odds`` is the log of the odds for the latter by word counts. Ends have no child.
    """

    child: np.ndarray
    split: np.ndarray
    odds: np.ndarray

    @classmethod
    def of(cls, sizes: np.ndarray, first: np.ndarray) -> WordTree:
        """Halve the leaves ``first[c]:first[c + 1]`` of each class by ``sizes`` until they stand alone."""
        total = np.concatenate([[0.0], np.cumsum(sizes)])
        lo, hi, nodes, levels = first[:-1], first[1:], 0, []
        while len(lo):
            nodes += len(lo)
            inner = np.flatnonzero(hi - lo > 1)
            child, split, odds = np.full(len(lo), -1, np.int32), np.zeros(len(lo), np.int32), np.zeros(len(lo), np.float32)
            lo, hi = lo[inner], hi[inner]
            middle = np.clip(np.searchsorted(total, (total[lo] + total[hi]) / 2), lo + 1, hi - 1)
            child[inner], split[inner] = nodes + 2 * np.arange(len(inner)), middle
            odds[inner] = np.log((total[hi] - total[middle]) / (total[middle] - total[lo]))
            levels.append((child, split, odds))
            lo, hi = np.stack([lo, middle], 1).ravel(), np.stack([middle, hi], 1).ravel()
        return cls(*(np.concatenate(x) for x in zip(*levels)))

    def choices(self, classes: np.ndarray, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(token, node, whether it goes to the later half) of every choice on the way to the tokens' leaves."""
        token, node, out = np.arange(len(classes)), classes, []
        while len(token):
            inner = self.child[node] >= 0
            token, node = token[inner], node[inner]
            later = leaves[token] >= self.split[node]
            out.append((token, node, later))
            node = self.child[node] + later
        return tuple(np.concatenate(x) for x in zip(*out)) if out else (token, node, token > 0)


def choice_cells(histories: np.ndarray, token: np.ndarray, node: np.ndarray, size: int) -> np.ndarray:
    """Places in a table of ``size`` weights, a power of two, for each choice and feature."""
    key = histories[token] + (node.astype(np.uint64) * _ODD[1])[:, None]
    key = (key ^ (key >> np.uint64(32))) * _ODD[0]
    return (key >> np.uint64(65 - int(size).bit_length())).astype(np.int64)


def choice_scores(weights: np.ndarray, tree: WordTree, cells: np.ndarray, node: np.ndarray) -> np.ndarray:
    """Log odds for the later half at every choice."""
    own = weights.take(cells)
    return tree.odds[node] + own[:, 0] + own[:, 1] + own[:, 2]


def choice_steps(weights: np.ndarray, speed: np.ndarray, slope: np.ndarray, tree: WordTree, histories: np.ndarray,
                 classes: np.ndarray, leaves: np.ndarray, rate: float) -> None:
    """Adaptive steps up the likelihood of the words within their classes; ``slope`` is all zeros before and after."""
    for lo in range(0, len(classes), _STEP):
        token, node, later = tree.choices(classes[lo:lo + _STEP], leaves[lo:lo + _STEP])
        cells = choice_cells(histories[lo:lo + _STEP], token, node, len(weights))
        off = later - 1 / (1 + np.exp(-choice_scores(weights, tree, cells, node)))
        # In ascending order, since large tables are read and written much faster that way.
        cells = np.sort((cells << 24 | np.arange(len(cells))[:, None]).ravel())
        own, cells = off.astype(np.float32).take(cells & 0xFFFFFF), cells >> 24
        np.add.at(slope, cells, own)
        step = slope[cells]  # equal for equal cells, so that each cell is written one value
        slope[cells] = 0
        fast = speed[cells] + step * step
        speed[cells] = fast
        weights[cells] += np.float32(rate) * step / np.sqrt(fast)


def choice_logs(weights: np.ndarray, tree: WordTree, histories: np.ndarray, classes: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """Log probability of each token's leaf within its class."""
    out = []
    for lo in range(0, len(classes), _STEP):
        own = classes[lo:lo + _STEP]
        token, node, later = tree.choices(own, leaves[lo:lo + _STEP])
        score = choice_scores(weights, tree, choice_cells(histories[lo:lo + _STEP], token, node, len(weights)), node)
        wrong = np.where(later, -score, score)
        out.append(np.bincount(token, -np.maximum(wrong, 0) - np.log(1 + np.exp(-np.abs(wrong))), len(own)))
    return np.concatenate(out)


@dataclass
class WordTable:
    """Counts of frequent words, sorted by hash, and what each class holds."""

    words: np.ndarray
    counts: np.ndarray
    own: np.ndarray  # hashes of the words that are classes of their own
    class_logs: np.ndarray  # log10 of each class's smoothed total
    total: int
    distinct: int
    leaves: np.ndarray  # the leaf of each word
    last: np.ndarray  # the leaf of each class that its other words share
    rest_logs: np.ndarray  # log10 of that leaf's smoothed total
    tree: WordTree

    def classes(self, t: Tokens) -> np.ndarray:
        out = OWN_CLASSES + t.endings % END_CLASSES
        if len(self.own):
            place = np.minimum(np.searchsorted(self.own, t.hashes), len(self.own) - 1)
            out = np.where(self.own[place] == t.hashes, place, out)
        return out

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Counts of shared words, -1 for others."""
        if not len(self.words):
            return np.full(len(hashes), -1)
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[place] == hashes, self.counts[place], -1)

    def leaves_of(self, hashes: np.ndarray, classes: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return self.last[classes]
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[place] == hashes, self.leaves[place], self.last[classes])


def counted_words(training: DataFrame) -> DataFrame:
    """(word, ending, n): the occurrences of every word hash in all training texts, end marks included."""
    def count(batches):
        held: list[tuple] = []

        def joined():
            words, endings, n = (np.concatenate(x) for x in zip(*held))
            unique, place, which = np.unique(words, return_index=True, return_inverse=True)
            return unique, endings[place], np.bincount(which, n).astype(np.int64)

        for batch in batches:
            for _, _, raw, at in text_slices(batch.column(0)):
                t = tokens_of(raw, at)
                unique, place, n = np.unique(t.hashes, return_index=True, return_counts=True)
                held.append((unique, t.endings[place], n))
                if len(held) == 16:
                    held[:] = [joined()]
        if held:
            words, endings, n = joined()
            for lo in range(0, len(n), 1 << 16):
                part = slice(lo, lo + (1 << 16))
                yield pa.record_batch([pa.array(words[part].view(np.int64)), pa.array(endings[part]), pa.array(n[part])], ["word", "ending", "n"])

    counts = training.select("text").mapInArrow(count, "word long, ending long, n long")
    return counts.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def word_table(counts: DataFrame, shared_words: int = SHARED_WORDS) -> tuple[WordTable, int]:
    """The table that every task gets, and the smallest count in it; it has at most ``shared_words`` words."""
    steps = sorted(((r["n"], r["words"]) for r in counts.groupBy("n").agg(F.count("*").alias("words")).collect()), reverse=True)
    least, held = 1 << 62, 0
    for n, words in steps:
        if held + words > shared_words:
            break
        least, held = n, held + words

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # whole columns as bytes, so that the driver never holds a row object for each word
            yield pa.record_batch([pa.array([c.to_numpy().tobytes()], pa.binary()) for c in batch.columns], ["words", "counts", "endings"])

    table = counts.where(F.col("n") >= least).select("word", "n", F.col("ending").cast("short")).mapInArrow(packed, "words binary, counts binary, endings binary").collect()
    words = np.frombuffer(b"".join(r["words"] for r in table), np.uint64)
    n = np.frombuffer(b"".join(r["counts"] for r in table), np.int64)
    endings = np.frombuffer(b"".join(r["endings"] for r in table), np.int16)
    order = np.argsort(words)
    words, n, endings = words[order], n[order], endings[order]
    own = np.sort(words[np.lexsort((words, -n))[:OWN_CLASSES]])
    in_own = F.col("word").isin([int(w) for w in own.view(np.int64)]) if len(own) else F.lit(False)
    size = np.zeros((CLASSES, 2))
    size[:len(own), 0], size[:len(own), 1] = n[np.searchsorted(words, own)] if len(own) else 0, 1
    for r in counts.where(~in_own).groupBy((F.col("ending") % END_CLASSES).alias("c")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        size[OWN_CLASSES + r["c"]] = r["n"], r["v"]
    # A class of one word needs no share for unseen ones.
    smoothed = np.where(np.arange(CLASSES) < len(own), size[:, 0] + 0.5, size[:, 0] + 0.5 * (size[:, 1] + 1))
    classes = OWN_CLASSES + endings.astype(np.int64) % END_CLASSES
    classes[np.searchsorted(words, own)] = np.arange(len(own))
    rest = smoothed - np.bincount(classes, n + 0.5, CLASSES)
    shared = np.arange(OWN_CLASSES, CLASSES)
    # Frequent words come first in their class, which keeps their ways short; the shared leaf comes last.
    group, sizes = np.concatenate([classes, shared]), np.concatenate([n + 0.5, rest[shared]])
    order = np.lexsort((-sizes, np.arange(len(group)) >= len(n), group))
    leaves = np.empty(len(group), np.int32)
    leaves[order] = np.arange(len(group))
    first = np.searchsorted(group[order], np.arange(CLASSES + 1))
    return WordTable(words, n, own, np.log10(smoothed), int(size[:, 0].sum()), int(size[:, 1].sum()), leaves[:len(n)],
                     first[1:] - 1, np.log10(np.maximum(rest, 0.5)), WordTree.of(sizes[order], first)), least


def trained_weights(training: DataFrame, table, rounds: int = 3, rate: float = 0.3) -> list[Broadcast]:
    """Weights after one pass over all training documents, averaged over the workers after each part of it.

    They come in slices for ``whole_weights``. The first of the two tables is for classes, the
    second for words within their class.
    """
    context = training.sparkSession.sparkContext
    rows = table_rows(table.value.total)
    size = min(SLICE, 2 * rows * CLASSES)
    zeros = context.broadcast(np.zeros(size, np.float32))
    weights = [zeros] * (2 * rows * CLASSES // size)
    part = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(rounds))
    # Every task sends whole tables, so there are no more tasks than can run at once.
    training = training.coalesce(max(1, context.defaultParallelism))
    for number in range(rounds):
        start = list(weights)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, speed, seen = whole_weights(start), np.ones((2, rows * CLASSES), np.float32), 0
            slope, known = np.zeros(rows * CLASSES, np.float32), table.value
            for batch in batches:
                for _, _, raw, at in text_slices(batch.column(0)):
                    t = tokens_of(raw, at)
                    classes = known.classes(t)
                    gradient_steps(own[0].reshape(rows, CLASSES), speed[0].reshape(rows, CLASSES), features_of(t, rows), classes, rate)
                    choice_steps(own[1], speed[1], slope, known.tree, word_histories(t), classes, known.leaves_of(t.hashes, classes), rate)
                    seen += len(t.hashes)
            if seen:
                for i, new in enumerate(own.reshape(-1, size)):
                    moved = (new - start[i].value) * np.float32(seen)
                    yield pa.record_batch([pa.array([i], pa.int32()), pa.array([seen], pa.int64()), pa.array([moved.tobytes()], pa.binary())],
                                          ["slice", "seen", "moved"])

        updates = training.where(part == number).select("text").mapInArrow(learn, "slice int, seen long, moved binary")
        sums = updates.rdd.map(lambda r: (r["slice"], (r["seen"], np.frombuffer(r["moved"], np.float32)))).reduceByKey(
            added, min(len(weights), context.defaultParallelism))
        means = sums.map(lambda x: (x[0], start[x[0]].value + x[1][1] / np.float32(x[1][0])))
        for i, mean in means.toLocalIterator():
            weights[i] = context.broadcast(mean)
        for old in {id(x): x for x in start}.values():
            if not any(old is x for x in weights):
                old.unpersist()
    return weights


def whole_weights(slices: list[Broadcast]) -> np.ndarray:
    """A new copy of the two weight tables, one in each row."""
    return np.concatenate([x.value for x in slices]).reshape(2, -1)


def scored(documents: DataFrame, held_out: Column, shared_words: int = SHARED_WORDS) -> DataFrame:
    """Learn from the rows that are not ``held_out`` and score the whole text of every row.

    Per row: ``n_tokens`` (words and the end mark), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under smoothed word frequencies) and
    ``score`` (log10 probability under the model). A missing text counts as empty; rows that
    repeat are rows of their own.
    """
    spark = documents.sparkSession
    ship_package(spark)
    documents = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = documents.where("not held_out")
    counts = stored(counted_words(training), "word_counts")
    found, least = word_table(counts, shared_words)
    table = spark.sparkContext.broadcast(found)
    weights = trained_weights(training, table)
    base_log = float(np.log10(found.total + 0.5 * (found.distinct + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, number = table.value, TaskContext.get().partitionId() << 40
        model, choices = whole_weights(weights)
        model = model.reshape(-1, CLASSES)
        for batch in batches:
            for lo, hi, raw, at in text_slices(batch.column(1)):
                t = tokens_of(raw, at)
                features, classes, n = features_of(t, len(model)), known.classes(t), known.lookup(t.hashes)
                log_class = np.concatenate([log_softmax(summed_rows(model, features[k:k + _STEP]))[np.arange(len(classes[k:k + _STEP])), classes[k:k + _STEP]]
                                            for k in range(0, len(classes), _STEP)])
                log_word = choice_logs(choices, known.tree, word_histories(t), classes, known.leaves_of(t.hashes, classes))
                shared = n >= 0
                each = (log_class + log_word) / np.log(10) - np.where(shared, 0, known.rest_logs[classes])
                log_count = np.where(shared, np.log10(np.maximum(n, 0) + 0.5), 0)
                total = lambda x: np.add.reduceat(x.astype(np.float64), t.first[:-1])
                rare = np.flatnonzero(~shared)
                cuts = np.searchsorted(rare, t.first).astype(np.int32)
                yield pa.record_batch([
                    pa.array(number + np.arange(hi - lo)), batch.column(0).slice(lo, hi - lo), batch.column(2).slice(lo, hi - lo),
                    pa.array(np.diff(t.first)), pa.array(total(shared).astype(np.int64)), pa.array(total(log_count)), pa.array(total(each)),
                    pa.ListArray.from_arrays(pa.array(cuts), pa.array(t.hashes[rare].view(np.int64)))],
                    ["row", "doc_id", "held_out", "n_tokens", "shared", "log_count", "log_model", "rare"])
                number += hi - lo

    rows = stored(documents.mapInArrow(score, "row long, doc_id long, held_out boolean, n_tokens long, shared long, log_count double, log_model double, rare array<long>"), "word_scores")
    rare = (rows.select("row", F.explode("rare").alias("word")).join(counts.where(F.col("n") < least), "word", "left")
            .groupBy("row").agg(F.count("n").alias("seen"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more")))
    more = F.coalesce("more", F.lit(0.0))
    return rows.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("shared") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(found.total).cast("long").alias("train_tokens"), (F.col("log_count") + more - F.col("n_tokens") * base_log).alias("base_score"),
        (F.col("log_model") + more).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model of the documents outside one of five folds."""
    return scored(read_table(spark, folder, "documents"), fold(5) == 1)
