"""Prefix trie of conversations: which openings they share, and what encoding each opening once saves.

Conversations are cut at half of their depth again and again. Halves of equal text get one name,
so every cut names the prefixes that end there, for the upper part and all lower parts at once;
the number of rounds grows with the logarithm of the longest conversation. Totals of subtrees
come the other way: each round adds those of the lower parts to the nodes above the cut.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import row_ids
from ..session import ship_package
from .stores import stored

WORD = r"[^\x20\x09-\x0D]+"
_JOINED = 50_000  # ids in one piece of a joined list


def _digest(*parts: str) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` (from 0), ``role`` and ``text`` of every turn, in order of ``turn``, missing first.

    Rows of one turn follow one another by role and text. Missing roles and texts become empty,
    and rows without ``conv_id`` are left out. A conversation's rows may lie in many tasks.
    """
    rows = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("_key", F.xxhash64("role", "text"))
    ranked = stored(row_ids(rows, ["conv_id", "turn", "role", "_key"], "row"), "turns")
    first = ranked.groupBy("conv_id").agg(F.min("row").alias("first"))
    return ranked.join(first, "conv_id").select("conv_id", (F.col("row") - F.col("first")).alias("position"), "role", "text")


def named_prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` and ``node``: the smallest conversation with the same first ``depth`` turns.

    ``turns`` has ``conv_id``, ``position`` and ``key``, equal for equal turns.
    """
    blocks = [stored(turns.select("conv_id", F.col("position").alias("block"), "key"), "blocks")]
    while not blocks[-1].where("block > 0").isEmpty():
        left, right = (F.max(F.when(F.col("block") % 2 == i, F.col("key"))) for i in (0, 1))
        pairs = blocks[-1].groupBy("conv_id", F.shiftright("block", 1).alias("block")).agg(left.alias("l"), right.alias("r"))
        blocks.append(stored(pairs.where("r is not null").select("conv_id", "block", _digest("l", "r").alias("key")), "blocks"))
    names = blocks[0].limit(0).select("conv_id", F.col("block").alias("depth"), F.col("conv_id").alias("node"))
    for level in reversed(range(len(blocks))):
        size = 1 << level
        upper = blocks[level].where("block % 2 = 0").select("conv_id", (F.col("block") * size).alias("depth"), "key")
        upper = upper.join(names, ["conv_id", "depth"], "left").withColumn("top", F.coalesce("node", F.lit(0))).drop("node")
        same = upper.groupBy("depth", "top", "key").agg(F.min("conv_id").alias("node"))
        found = upper.join(same, ["depth", "top", "key"]).select("conv_id", (F.col("depth") + size).alias("depth"), "node")
        names = stored(names.unionByName(found), "prefixes")
    return names


def subtree_totals(nodes: DataFrame, prefixes: DataFrame, values: list[str]) -> DataFrame:
    """``nodes`` (``conv_id``, ``depth``, ``values``) with every value summed over the node's subtree.

    ``prefixes`` names the nodes that each conversation passes. Every round joins parts of the
    trie that lie under one another: the top node of each lower part hands its sums to its
    ancestors in the part above.
    """
    totals, size = nodes.select("conv_id", "depth", *values), 1
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    while size <= deepest:
        tops = totals.where(F.col("depth") % (2 * size) == size)
        steps = tops.select(F.col("conv_id").alias("member"), *values, F.explode(F.sequence(F.col("depth") - size, F.col("depth") - 1)).alias("depth"))
        above = steps.join(prefixes.withColumnRenamed("conv_id", "member"), ["member", "depth"]).select(F.col("node").alias("conv_id"), "depth", *values)
        totals = stored(totals.unionByName(above).groupBy("conv_id", "depth").agg(*(F.sum(v).alias(v) for v in values)), "totals")
        size *= 2
    return totals


def joined_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv_id`` of every ``node`` and ``depth``.

    Lists are joined in pieces, spread over all tasks however long one list is; then each
    list's pieces pass through the hash in order, one piece in memory at a time.
    """
    ship_package(ends.sparkSession)

    def join(batches):
        for batch in batches:
            node, depth, ids = (batch.column(i).to_numpy() for i in range(3))
            new = np.flatnonzero((node[1:] != node[:-1]) | (depth[1:] != depth[:-1])) + 1
            cuts = np.unique(np.concatenate([[0], new, np.arange(0, len(ids), _JOINED)]))
            lists = [",".join(map(str, x.tolist())) for x in np.split(ids, cuts[1:])] if len(ids) else []
            cuts = cuts[:len(lists)]
            yield pa.record_batch([*(pa.array(x[cuts]) for x in (node, depth, ids)), pa.array(lists, pa.string())], ["node", "depth", "first", "ids"])

    def digest(batches):
        now, sha = None, None
        for batch in batches:
            done = []
            for node, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("node", "depth", "ids"))):
                if (node, depth) == now:
                    sha.update(b",")
                else:
                    done += [(*now, sha.hexdigest())] if now else []
                    now, sha = (node, depth), hashlib.sha256()
                sha.update(ids.encode())
            yield rows(done)
        yield rows([(*now, sha.hexdigest())] if now else [])

    def rows(done):
        columns = zip(*done) if done else ([], [], [])
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["node", "depth", "ends_sha256"])

    parts = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = ends.select("node", "depth", "conv_id").repartitionByRange(parts, "node", "depth", "conv_id")
    pieces = spread.sortWithinPartitions("node", "depth", "conv_id").mapInArrow(join, "node long, depth long, first long, ids string")
    ordered = pieces.repartition(parts, "node", "depth").sortWithinPartitions("node", "depth", "first")
    return ordered.mapInArrow(digest, "node long, depth long, ends_sha256 string")


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening (its first ``depth`` turns) of the conversations in ``turns``.

    ``turns`` has ``conv_id`` (a whole number), ``position`` (from 0, without gaps), ``role`` and ``text``, as
    ``numbered_turns`` gives them. ``members`` lists every ``conv_id`` where some have no turns. An opening
    is named by its depth and smallest conversation. The result holds that of its parent, the
    numbers of conversations, children and childless openings below it, the words that need no
    second encoding below it, and a digest of the conversations that end there. The empty opening
    is there if any conversation is.
    """
    key = _digest(F.length("role").cast("string"), F.lit(":"), "role", "text")
    turns = stored(turns.select("conv_id", "position", key.alias("key"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("words")), "turn_keys")
    members = stored((turns if members is None else members).select("conv_id").distinct(), "members")
    top = members.agg(F.min("conv_id")).first()[0]
    root = members.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(top).cast("long").alias("node"))
    prefixes = stored(named_prefixes(turns).unionByName(root), "prefixes")

    words = turns.select("conv_id", (F.col("position") + 1).alias("depth"), "words")
    above = prefixes.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent_conv_id"))
    sizes = prefixes.groupBy(F.col("node").alias("conv_id"), "depth").agg(F.count("*").alias("n_convs"))
    nodes = stored(sizes.join(words, ["conv_id", "depth"], "left").join(above, ["conv_id", "depth"], "left"), "nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"))
    own = [F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), F.col("n_children").isNull().cast("long").alias("n_leaves"),
           ((F.col("n_convs") - 1) * F.coalesce("words", F.lit(0))).alias("saved_tokens")]
    nodes = stored(nodes.join(children, ["conv_id", "depth"], "left").select("conv_id", "depth", "parent_conv_id", "n_convs", *own), "nodes")
    totals = subtree_totals(nodes, prefixes, ["n_leaves", "saved_tokens"])
    ends = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("end")).select("conv_id", "end.*")
    digests = joined_digests(ends).withColumnRenamed("node", "conv_id")
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return (nodes.drop("n_leaves", "saved_tokens").join(totals, ["conv_id", "depth"]).join(digests, ["conv_id", "depth"], "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", nothing)))
