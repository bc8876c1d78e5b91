"""Ranked lexical search over all documents through successive owners of terms.

Terms are dealt to a few owners by how many documents hold them, the rarest first. Search items
travel in bundles, one for each block of documents, from owner to owner: each adds what its own
terms contribute to the documents' scores, in whole numbers. After every owner the tenth best
score so far is a floor for each item, so documents that can no longer reach it leave the bundle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .stores import read_table, stored
from .words import PUNCTUATION, text_slices, words_of

SLOTS = 1 << 20
ITEMS_PER_BUNDLE = 256
ROWS_PER_BLOCK = 1024
MOST_FOR_ONE_WEIGHT = 1_000_000  # a term never contributes more than this, times its weight
_BUNDLE = ("bundle long, block long, items array<long>, rows array<long>, scores array<long>,"
           " top_items array<long>, top_scores array<long>")


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values, pa.int64()))


def term_lists(texts: DataFrame, key: str, slots: list[int] | None = None) -> DataFrame:
    """``key``, the number ``n`` of terms in ``text``, and the distinct ``terms`` (64-bit hashes) with their ``counts``.

    With ``slots``, only terms whose hash ends in one of these numbers are listed; ``n`` counts all.
    """
    ship_package(texts.sparkSession)
    listed = np.full(SLOTS, slots is None)
    listed[slots or []] = True

    def count(batches):
        for batch in batches:
            for lo, hi, raw, at in text_slices(batch.column(1)):
                words = words_of(raw, at, PUNCTUATION)
                n = np.diff(words.first)
                own = listed[words.hashes & np.uint64(SLOTS - 1)]
                row, term = np.repeat(np.arange(hi - lo), n)[own], words.hashes[own]
                order = np.lexsort((term, row))
                row, term = row[order], term[order]
                new = np.ones(len(row), bool)
                new[1:] = (row[1:] != row[:-1]) | (term[1:] != term[:-1])
                begin = np.flatnonzero(new)
                first = np.searchsorted(row[begin], np.arange(hi - lo + 1))
                counts = np.diff(np.append(begin, len(row)))
                yield pa.record_batch([batch.column(0).slice(lo, hi - lo), pa.array(n, pa.int64()),
                                       _lists(term[begin].view(np.int64), first), _lists(counts, first)], [key, "n", "terms", "counts"])

    return texts.select(key, "text").mapInArrow(
        count, f"{key} {texts.schema[key].dataType.simpleString()}, n long, terms array<long>, counts array<long>")


def owner_limits(sizes: list[tuple[int, int]], owners: int) -> list[int]:
    """Document counts at which the next owner begins, so that each has about as many postings.

    ``sizes`` lists (documents that hold a term, number of such terms) in ascending order.
    """
    postings = np.cumsum([df * n for df, n in sizes])
    at = np.searchsorted(postings, postings[-1] * np.arange(1, owners) / owners) if len(postings) else []
    return [sizes[i][0] for i in at]


def add_contributions(best: int):
    """An owner's work on one bundle and block: add its postings to the scores that the bundle brings."""

    def add(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        bundle = bundles.to_pylist()[0]
        term, row, part = (postings.column(c).to_numpy() for c in ("term", "row", "part"))
        order = np.argsort(term, kind="stable")
        term, row, part = term[order], row[order], part[order]
        names, begin = np.unique(term, return_index=True)
        span = dict(zip(names.tolist(), zip(begin.tolist(), np.append(begin[1:], len(term)).tolist())))
        items, old_rows, old_scores = (np.array(bundle[k] or [], np.int64) for k in ("items", "rows", "scores"))
        rows = np.unique(np.concatenate([row, old_rows]))
        place, old_place = np.searchsorted(rows, row), np.searchsorted(rows, old_rows)
        parts = []
        for wish in bundle["wishes"]:
            score = np.zeros(len(rows), np.int64)
            own = items == wish["item"]
            score[old_place[own]] = old_scores[own]
            for t in wish["terms"]:
                if t in span:  # a document has one posting of a term, so no place repeats
                    a, b = span[t]
                    score[place[a:b]] += part[a:b]
            kept = np.flatnonzero((score > 0) & (score + wish["open"] >= wish["floor"]))
            top = np.sort(score[kept])[::-1][:best]
            parts.append((np.full(len(kept), wish["item"]), rows[kept], score[kept], np.full(len(top), wish["item"]), top))
        lists = [_lists(x, np.array([0, len(x)])) for x in map(np.concatenate, zip(*parts))]
        return pa.table([bundles.column("bundle").slice(0, 1), bundles.column("block").slice(0, 1), *lists],
                        ["bundle", "block", "items", "rows", "scores", "top_items", "top_scores"])

    return add


def best_documents(documents: DataFrame, items: DataFrame, best: int = 10, owners: int = 3) -> DataFrame:
    """The ``best`` highest-scoring documents of each item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored. Only documents that share a term with the item are listed, equal scores by ``doc_id``
    (missing first). A text that is missing or has no term matches nothing. Rows of ``items`` with the
    same ``item_id``, or with none, are one item; repeated rows of ``documents`` are documents of their own.
    """
    asked = stored(term_lists(items, "item_id").select("item_id", F.explode("terms").alias("term")).distinct(), "search_terms")
    numbered = stored(asked.select("item_id").distinct().withColumn("item", F.monotonically_increasing_id()), "search_items")
    bundles = max(1, -(-numbered.count() // ITEMS_PER_BUNDLE))
    asked = asked.alias("a").join(numbered.alias("b"), F.col("a.item_id").eqNullSafe(F.col("b.item_id"))).select(
        F.pmod(F.xxhash64("item"), F.lit(bundles)).alias("bundle"), "item", "term")
    # However many terms are asked for, at most SLOTS numbers go to the workers.
    slots = [r[0] for r in asked.select(F.col("term").bitwiseAND(SLOTS - 1)).distinct().collect()]
    counted = stored(term_lists(documents, "doc_id", slots).where("n > 0").withColumn("row", F.monotonically_increasing_id()), "search_documents")
    total, length = counted.agg(F.count("*"), F.sum("n")).first()

    block = F.shiftright("row", ROWS_PER_BLOCK.bit_length() - 1).alias("block")
    postings = counted.select("row", "n", F.explode(F.arrays_zip("terms", "counts")).alias("p")).select(
        block, "row", "n", F.col("p.terms").alias("term"), F.col("p.counts").alias("tf"))
    spread = postings.groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * total + 2) / (2.0 * F.col("df") + 1))).cast("long")
    wishes = stored(asked.join(spread, "term").withColumn("weight", weight), "search_weights")
    terms = wishes.groupBy("term", "df").agg(F.first("weight").alias("weight"))
    limits = owner_limits([tuple(r) for r in terms.groupBy("df").count().orderBy("df").collect()], owners)
    owner = sum([(F.col("df") > x).cast("int") for x in limits], F.lit(0))
    size = F.expr(f"10 + (90 * n * {total}L) div {length or 1}L")
    part = F.expr("weight * ((1000000000L * tf) div (1000 * tf + 8 * size))")

    state = counted.select(block).distinct().select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(bundles - 1).cast("long"))).alias("bundle"), "block")
    state = state.select("*", *(F.array().cast("array<long>").alias(c) for c in ("items", "rows", "scores")))
    floors = None
    for k in range(owners):
        own = wishes.where(owner == k).select("bundle", "term", "weight").distinct()
        found = postings.join(own, "term").withColumn("size", size).select("bundle", "block", "term", "row", part.alias("part"))
        open_ = F.sum(F.when(owner > k, F.col("weight")).otherwise(0)) * MOST_FOR_ONE_WEIGHT
        wish = wishes.groupBy("bundle", "item").agg(F.collect_list(F.when(owner == k, F.col("term"))).alias("terms"), open_.alias("open"))
        wish = wish.withColumn("floor", F.lit(0)) if floors is None else wish.join(floors, "item", "left")
        wish = wish.groupBy("bundle").agg(F.collect_list(F.struct("item", "terms", "open", F.coalesce("floor", F.lit(0)).alias("floor"))).alias("wishes"))
        left = state.select("bundle", "block", "items", "rows", "scores").join(wish, "bundle")
        state = stored(left.groupBy("bundle", "block").cogroup(found.groupBy("bundle", "block")).applyInArrow(add_contributions(best), _BUNDLE), "search_bundles")
        tops = state.select(F.explode(F.arrays_zip("top_items", "top_scores")).alias("t")).select(
            F.col("t.top_items").alias("item"), F.col("t.top_scores").alias("floor"))
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("floor")))
        floors = stored(tops.withColumn("place", place).where(F.col("place") == best).select("item", "floor"), "search_floors")

    scored = state.select(F.explode(F.arrays_zip("items", "rows", "scores")).alias("s")).select(
        F.col("s.items").alias("item"), F.col("s.rows").alias("row"), F.col("s.scores").alias("score"))
    scored = scored.join(floors, "item", "left").where("floor is null or score >= floor")
    scored = scored.join(counted.select("row", "doc_id"), "row").join(numbered, "item")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id", "row"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item, which shows where a corpus holds benchmark text."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
