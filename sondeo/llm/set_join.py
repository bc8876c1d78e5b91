"""Near-copies among documents: an exact Jaccard join of their word-shingle sets.

Equal sets are one. Shingles are ordered from rare to frequent, and an index lists, for every
shingle, the sets that hold it among their first ones: two sets as alike as the threshold must
meet there several times. Most lists belong to a family of similar sets, whose members are
compared with one another; where a short list joins different families, only blocks of sets with
fitting sizes meet, at positions that still allow enough common shingles. The sets of a long list,
such as that of a common passage, are compared like a family, block by block of sizes.

Inside a family a set's answers, its common shingles with all others, are derived from those
of a similar set: the counts of shingles that only one of the two holds are added or taken off.
Links leave a task as one row for each linked set, never as all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.lookup import checked_broadcast
from ..session import ship_package
from .groups import components, local_roots
from .stores import added, read_table, stored
from .words import shingle_sets

SKETCH_BITS = 20
LONG_LIST = 16  # sets in an index list from which on they are compared in tiles, not paired
SENT_PLACES = 500_000
TILE_SETS = 1024
TILE_SHINGLES = 1 << 19
TABLE_BYTES = 1 << 25


def frequency_levels(documents: DataFrame, k: int) -> np.ndarray:
    """How frequent the shingles of each hash bucket are over all documents, in 256 levels.

    The order only steers how short the index lists are; any order gives the same links. The
    table has ``2 ** SKETCH_BITS`` buckets at any input size.
    """
    size = 1 << SKETCH_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int32)
        for batch in batches:
            held, waiting = [], 0
            for _, own in shingle_sets(batch.column(0), k):
                held.append(own)
                waiting += len(own)
                if waiting > size:
                    total += np.bincount((np.concatenate(held) & np.uint64(size - 1)).astype(np.int64), minlength=size).astype(np.int32)
                    held, waiting = [], 0
            if waiting:
                np.add.at(total, (np.concatenate(held) & np.uint64(size - 1)).astype(np.int64), 1)
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["counts"])

    parts = documents.select("text").mapInArrow(count, "counts binary").rdd.map(lambda r: (1, np.frombuffer(r["counts"], np.int32)))
    _, total = parts.treeAggregate((0, np.int32(0)), added, added, depth=3)
    total = np.broadcast_to(total, size)
    edges = np.unique(np.quantile(total, np.linspace(0, 1, 257)[1:-1]))
    return np.searchsorted(edges, total, "left").astype(np.uint8)


def ordered(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Shingle keys in ascending order, rare ones first."""
    level = levels[(hashes & np.uint64(len(levels) - 1)).astype(np.int64)].astype(np.uint64)
    return np.sort(level << np.uint64(56) | hashes >> np.uint64(8))


def set_code(keys: np.ndarray) -> int:
    """A 64-bit checksum that stands for the whole set."""
    return int.from_bytes(hashlib.blake2b(keys.tobytes(), digest_size=8).digest(), "little", signed=True)


def least_common(n: int, percent: int) -> int:
    """Shingles that a set of ``n`` shares at least with any set it links with."""
    return -(-n * percent // 100)


def meetings(n):
    """How often two linked sets must meet in the index, by the smaller one's size."""
    return 1 + n // 16


def family_links(nodes: np.ndarray, sets: list[np.ndarray], right: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b) of linked sets; with ``right`` > 0, only links between the first ``right`` sets and the others.

    Sets are sorted by size, so the sets of fitting size are one block and all others are skipped.
    """
    size = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), size)
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1  # a shingle of one set is common to none
    column = np.cumsum(shared) - 1
    kept = shared[token]
    token, owner = column[token[kept]], owner[kept]
    theirs = np.arange(right, len(sets)) if right else np.arange(len(sets))
    theirs = theirs[np.argsort(size[theirs], kind="stable")]
    first = np.searchsorted(owner, np.arange(len(sets) + 1))
    mine = np.arange(right) if right else np.arange(len(sets))
    # The set whose shingles are most frequent here stands for the family.
    weight = np.bincount(owner, count[shared][token], len(sets)) / np.maximum(size, 1)
    leader = int(mine[np.argmax(weight[mine])])
    leading = token[first[leader]:first[leader + 1]]
    in_leader = np.zeros(int(shared.sum()), bool)
    in_leader[leading] = True
    out_a, out_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    width = max(1, TABLE_BYTES // max(1, len(in_leader)))
    for some in (theirs[k:k + width] for k in range(0, len(theirs), width)):
        place = np.full(len(sets), -1)
        place[some] = np.arange(len(some))
        holds = np.zeros((len(in_leader), len(some)), np.uint8)
        inside = place[owner] >= 0
        holds[token[inside], place[owner[inside]]] = 1
        answers = holds[leading].sum(0, dtype=np.int32)
        their_size = size[some]
        low = np.searchsorted(their_size, -(-size[mine] * percent // 100))
        high = np.searchsorted(their_size, size[mine] * 100 // percent, "right")
        for x, lo, hi in zip(mine[low < high], low[low < high], high[low < high]):
            own = token[first[x]:first[x + 1]]
            extra = own[~in_leader[own]]
            n_missing = len(leading) - (len(own) - len(extra))
            if len(extra) + n_missing < len(own):
                absent = in_leader.copy()
                absent[own] = False
                common = answers[lo:hi] + holds[extra, lo:hi].sum(0, dtype=np.int32) - holds[np.flatnonzero(absent), lo:hi].sum(0, dtype=np.int32)
            else:
                common = holds[own, lo:hi].sum(0, dtype=np.int32)
            linked = some[lo:hi][100 * common >= percent * (size[x] + their_size[lo:hi] - common)]
            linked = linked[linked != x]
            out_a.append(np.full(len(linked), x))
            out_b.append(linked)
    return np.concatenate(out_a), np.concatenate(out_b)


def with_family(rows: DataFrame, families: DataFrame, node: str, name: str) -> DataFrame:
    """Add the family of column ``node`` as ``name``; what is in no family is its own."""
    side = checked_broadcast(families.select(F.col("node").alias(node), F.col("family").alias(name)))[0]
    return rows.join(side, node, "left").withColumn(name, F.coalesce(name, node))


def between_families(met: DataFrame, percent: int, rounds: int = 3) -> DataFrame:
    """The index entries through which sets of different families can still link.

    A list within one family has none. A set with fewer entries left than its smallest possible
    partner needs has none either, which in turn frees lists.
    """
    for _ in range(rounds):
        mixed = met.groupBy("token").agg(F.min("family").alias("low"), F.max("family").alias("high")).where("low < high")
        met = stored(met.join(checked_broadcast(stored(mixed.select("token"), "mixed_lists"))[0], "token"), "mixed_meetings")
        enough = met.groupBy("node", "n").count().where(F.col("count") >= 1 + F.floor(F.col("n") * percent / 1600))
        met = met.join(checked_broadcast(stored(enough.select("node"), "mixed_sets"))[0], "node")
    return stored(met, "mixed_meetings")


def size_block(percent: int) -> Column:
    """Sets that link are in the same block of sizes or in neighbouring ones."""
    return F.floor(F.log("n") / F.lit(float(np.log(100 / percent)))).cast("int")


def long_lists(met: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """(family, node) for the sets of all long index lists, and the entries of the other lists.

    Lists with the same first set, such as those of one passage, make one family for each block of
    sizes. Two sets that share a long list are compared there; any others meet in short lists alone.
    """
    length = stored(met.groupBy("token").agg(F.count("*").alias("sets"), F.min("node").alias("opener"))
                    .where(F.col("sets") > LONG_LIST).select("token", "opener"), "long_lists")
    side = checked_broadcast(length)[0]
    block = F.explode(F.array(size_block(percent), size_block(percent) - 1)).alias("block")
    together = (met.join(side, "token").select("opener", "node", "n").distinct().select("opener", "node", block)
                .select(F.xxhash64("opener", "block", F.lit("list")).alias("family"), "node"))
    return together, met.join(side, "token", "left_anti")


def meetings_across(met: DataFrame, percent: int) -> DataFrame:
    """(x, y, n) for every index list where sets x and y of different families meet and may link; n is x's size, the smaller one.

    Lists are cut into blocks by size. A set meets only its own block and the next, and only at
    positions after which enough common shingles can follow.
    """
    met = met.withColumn("block", size_block(percent))
    a, b = met.alias("a"), met.withColumn("block", F.explode(F.array(F.col("block"), F.col("block") - 1))).alias("b")
    needed = F.ceil((F.col("a.n") + F.col("b.n")) * percent / (100 + percent) - 1e-9)
    fits = ((F.col("a.family") != F.col("b.family")) & (F.struct("a.n", "a.node") < F.struct("b.n", "b.node"))
            & (F.col("b.n") * percent <= F.col("a.n") * 100)
            & (F.least("a.at", "b.at") + F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at")) >= needed))
    return (a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.block") == F.col("b.block")) & fits)
            .select(F.col("a.node").alias("x"), F.col("b.node").alias("y"), F.col("a.n").alias("n")))


def tile_count() -> Column:
    """Into how many tiles a group of sets is cut, by their number and their sizes ``n``."""
    return F.greatest(F.ceil(F.count("*") / TILE_SETS), F.ceil(F.sum("n") / TILE_SHINGLES)).cast("int")


def gathered(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """(family, node): the sets to compare so that every pair (x, y) of ``pairs`` is.

    Pairs that hang together become one family where that sends fewer copies of sets than the
    single pairs would; a long thin chain stays in pairs.
    """
    pairs = stored(pairs.select("x", "y"), "pairs_across")
    placed = stored(components(pairs.select(F.col("x").alias("a"), F.col("y").alias("b"))), "joined_pairs")
    sent = placed.join(sizes, "node").groupBy("component").agg((F.count("*") * tile_count()).alias("sent"))
    pairs = pairs.join(placed.withColumnRenamed("node", "x"), "x")
    close = (pairs.groupBy("component").count().join(sent, "component").where("sent <= 2 * count").select("component"))
    close = checked_broadcast(stored(close, "close_pairs"))[0]
    single = pairs.join(close, "component", "left_anti")
    return (placed.join(close, "component", "left_semi").select(F.xxhash64("component", F.lit("pairs")).alias("family"), "node")
            .unionByName(single.select(F.xxhash64("x", "y").alias("family"), F.explode(F.array("x", "y")).alias("node"))))


def document_groups(documents: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """One row for each row of ``documents``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents link when the common shingles of ``k`` words are at least ``percent`` of all their
    shingles. ``component_id`` is the smallest id reachable by links. A document of fewer words is
    one shingle; without words or text it links with nothing. Rows that repeat an id count as
    rows of their own.
    """
    spark = documents.sparkSession
    ship_package(spark)
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    levels = spark.sparkContext.broadcast(frequency_levels(documents, k))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, codes, heads = [], [], []
            for _, own in shingle_sets(batch.column(1), k):
                keys = ordered(own, levels.value)
                n = len(keys)
                sizes.append(n)
                codes.append(set_code(keys) if n else None)
                heads.append(keys[:n - least_common(n, percent) + meetings(n)].view(np.int64) if n else keys.view(np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(h) for h in heads])]).astype(np.int32)
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(codes, pa.int64()),
                                   pa.ListArray.from_arrays(offsets, np.concatenate(heads) if heads else np.zeros(0, np.int64))],
                                  ["doc_id", "n_shingles", "node", "head"])

    rows = stored(documents.mapInArrow(index, "doc_id long, n_shingles long, node long, head array<long>"), "shingle_sets")
    entries = rows.where("node is not null").select("node", F.col("n_shingles").alias("n"), F.posexplode("head").alias("at", "token"))
    lists = stored(entries.groupBy("token").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
                   .where("leader < last").select("token", "leader"), "shingle_lists")
    # The lists grow with the input, so they are never broadcast.
    met = stored(entries.join(lists.hint("merge"), "token").distinct(), "shingle_meetings")

    # Sets that meet the same leader often enough to be similar are one family.
    votes = met.groupBy("node", "n", "leader").count().where(F.col("count") >= 1 + F.floor(F.col("n") / 16))
    families = stored(components(votes.select(F.col("node").alias("a"), F.col("leader").alias("b")))
                      .select("node", F.col("component").alias("family")), "families")
    placed = stored(with_family(with_family(met, families, "node", "family"), families, "leader", "led_by"), "placed_meetings")
    # A set may meet many members of a family, but each leader rarely: it joins the family all the same.
    votes = placed.where("family <> led_by").groupBy("node", "n", "family", "led_by").count()
    joined = components(votes.where(F.col("count") >= 1 + F.floor(F.col("n") * percent / 1600))
                        .select(F.col("family").alias("a"), F.col("led_by").alias("b")))
    joined = stored(joined.select("node", F.col("component").alias("family")), "joined_families")
    placed = with_family(placed.withColumnRenamed("family", "was"), joined, "was", "family").drop("was", "led_by")
    families = stored(placed.select("node", "family").distinct(), "families")
    together = stored(families.groupBy("family").count().where("count > 1").select("family"), "families")
    families = families.join(checked_broadcast(together)[0], "family", "left_semi")
    together, short = long_lists(between_families(placed, percent), percent)
    pairs = (meetings_across(short, percent)
             .groupBy("x", "y", "n").count().where(F.col("count") >= 1 + F.floor(F.col("n") / 16)))
    first_ids = stored(rows.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n")), "set_ids")
    compared = stored(families.select("family", "node").unionByName(together).unionByName(gathered(pairs, first_ids)), "compared_sets")
    tiles = stored(compared.join(first_ids, "node").groupBy("family").agg(tile_count().alias("tiles"), F.count("*").alias("sets"))
                   .where("sets > 1").select("family", "tiles"), "tiles")
    compared = stored(compared.join(tiles, "family"), "compared_sets")
    members = compared.join(first_ids, "node")
    wanted = stored(members.select("node", "first_id").distinct(), "wanted_sets")
    ids = checked_broadcast(wanted.select("first_id").distinct())[0]

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [ordered(own, levels.value) for _, own in shingle_sets(batch.column(0), k)]
            keys = [x for x in keys if len(x)]
            yield pa.record_batch([pa.array([set_code(x) for x in keys], pa.int64()), pa.array([x.tobytes() for x in keys], pa.binary())], ["node", "keys"])

    sets = stored(documents.join(ids, documents["doc_id"].eqNullSafe(ids["first_id"]), "left_semi").select("text")
                  .mapInArrow(full, "node long, keys binary"), "full_sets")
    own_tile = F.pmod(F.xxhash64("node"), "tiles").cast("int")
    # The places go to the sets where they fit in memory, so that whole sets are shuffled only once.
    places = stored(compared.withColumn("tile", own_tile).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
                    .select("family", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "node"), "tile_places")
    dealt = sets.join(checked_broadcast(places, SENT_PLACES)[0], "node")

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        node, tile = table["node"].to_numpy(), table["tile"].to_numpy()
        _, once = np.unique(node, return_index=True)
        once = once[np.argsort(tile[once], kind="stable")]
        node, tile = node[once], tile[once]
        right = 0 if key[1].as_py() == key[2].as_py() else int((tile == key[1].as_py()).sum())
        if len(node) < 2 or right == len(node) or key[1].as_py() != key[2].as_py() and not right:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        held = table["keys"].take(pa.array(once)).to_pylist()
        i, j = family_links(node, [np.frombuffer(x, np.uint64) for x in held], right, percent)
        root = local_roots(i, j, len(node))
        moved = np.flatnonzero(root != np.arange(len(node)))
        return pa.table({"a": node[moved], "b": node[root[moved]]})

    links = dealt.groupBy("family", "low", "high").applyInArrow(compare, "a long, b long")
    group = components(links)
    known = first_ids.join(group, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    answers = stored(known.join(lowest, "component").select("node", "component_id"), "document_groups")
    return rows.select("doc_id", "n_shingles", "node").join(answers, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_copy_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents whose five-word shingles agree to 80 percent or more."""
    return document_groups(read_table(spark, folder, "documents"))
