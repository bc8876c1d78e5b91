"""Mixing of sources to target weights, in exact word quotas over output shards.

Each source's documents stand in a fixed random order, end to end, and the stream repeats as
often as the source's target asks. The stream is cut into blocks of equal word counts. How
many of a source's blocks each shard gets comes from a splitting tree: every node divides its
blocks between two halves of the shards by a multivariate hypergeometric draw, so quotas are
exact at every level. A shard then takes its own part of the permuted blocks and is shuffled
by itself.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .stores import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_DOCUMENTS = 500
MOST_BLOCKS = 1 << 26


@dataclass(frozen=True)
class Mix:
    """``weights`` go to the sources in code-point order, repeating, a missing source last.

    Together the targets are ``share`` times all words; no target passes ``most`` times the
    words of its source, and what is cut off there goes to the others by weight.
    """

    weights: tuple[float, ...] = (5, 2, 1)
    share: float = 1.5
    most: float = 2.0
    block_words: int = 4096
    shard_words: int = 1 << 24
    most_shards: int = 4096
    seed: int = 17


def targets(sizes: np.ndarray, weights: np.ndarray, share: float, most: float) -> np.ndarray:
    """Words to take from each source."""
    top = most * sizes
    wanted = min(share * sizes.sum(), top.sum())
    out, open_ = np.zeros(len(sizes)), sizes > 0
    while open_.any():
        out[open_] = (wanted - top[~open_].sum()) * weights[open_] / weights[open_].sum()
        over = open_ & (out > top)
        if not over.any():
            break
        out[over] = top[over]
        open_ &= ~over
    return out


def split_quotas(blocks: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (row) for each shard (column); rows add up to ``blocks``."""
    if shards == 1:
        return blocks[:, None]
    half = shards // 2
    part = round(int(blocks.sum()) * half / shards)
    left = rng.multivariate_hypergeometric(blocks, part, method="marginals")
    return np.hstack([split_quotas(left, half, rng), split_quotas(blocks - left, shards - half, rng)])


def planned_mix(documents: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """Every row of ``documents`` with ``size`` (its words), ``source_size``, ``target`` and ``draws``.

    ``draws`` has one entry for each time the mix takes the document: ``words`` taken (all of
    them, but for the last document of a source's quota, which is cut), ``shard`` and ``place``,
    the order within the shard. A missing text has no words; rows that repeat are rows of
    their own. The source table is read by the driver: one row for each source.
    """
    spark = documents.sparkSession
    own = ["size", "source_size", "target", "draws"]
    documents = documents.drop(*own)
    buckets = max(1, documents.count() // BUCKET_DOCUMENTS)
    order = F.xxhash64(F.lit(mix.seed), "doc_id", F.substring("text", 1, 200))
    sized = documents.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"), "_order": order,
        "_source": F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("~"))})
    # A high part of the order names the bucket, so buckets follow one another in that order.
    sized = sized.withColumn("_bucket", F.floor((F.shiftrightunsigned("_order", 32) * F.lit(buckets)) / F.lit(2.0**32)).cast("int"))
    totals = stored(sized.groupBy("_source", "_bucket").agg(F.sum("size").alias("words")), "mix_buckets")

    sources = totals.groupBy("_source").agg(F.sum("words").alias("size")).toPandas()
    sources = sources.sort_values("_source").reset_index(drop=True)  # "=..." sorts before "~"
    size = sources["size"].to_numpy(np.int64)
    weights = np.resize(np.array(mix.weights, float), len(size))
    target = targets(size, weights, mix.share, mix.most)
    quota = np.minimum(np.rint(target).astype(np.int64), np.floor(mix.most * size).astype(np.int64))
    block_words = max(mix.block_words, -(-int(quota.sum()) // MOST_BLOCKS))
    blocks = -(-quota // block_words)
    shards = int(min(mix.most_shards, max(1, -(-int(quota.sum()) // mix.shard_words))))
    rng = np.random.default_rng(mix.seed)
    bounds = np.cumsum(split_quotas(blocks, shards, rng), axis=1) if len(size) else np.zeros((0, 1), np.int64)
    step = []
    for n in blocks.tolist():  # a step without common factor visits every block once
        a = int(rng.integers(0, max(1, n)))
        while math.gcd(a, n) != 1 and n > 1:
            a = (a + 1) % n
        step.append(a if n > 1 else 0)

    @F.pandas_udf("int")
    def shard_of(source: pd.Series, block: pd.Series) -> pd.Series:
        out = np.zeros(len(source), np.int32)
        for s in source.unique():
            mine = (source == s).to_numpy()
            out[mine] = np.searchsorted(bounds[s], block[mine], "right")
        return pd.Series(out)

    table = spark.createDataFrame(
        [(k, i, int(size[i]), float(target[i]), int(quota[i]), int(blocks[i]), step[i]) for i, k in enumerate(sources["_source"])],
        "_source string, _number int, source_size long, target double, _quota long, _blocks long, _step long")
    before = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_source", "_bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("_base"))
    within = (Window.partitionBy("_source", "_bucket").orderBy("_order", "doc_id", "size", F.xxhash64("text"))
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (sized.join(starts, ["_source", "_bucket"])
              .withColumn("_start", F.col("_base") + F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(F.broadcast(table), "_source"))
    taken = []
    for turn in range(math.ceil(mix.most)):
        start = F.col("_start") + turn * F.col("source_size")
        block = F.floor(start / block_words) % F.greatest("_blocks", F.lit(1))
        words = F.greatest(F.lit(0), F.least("size", F.col("_quota") - start)).cast("long")
        taken.append(F.struct(words.alias("words"),
                              shard_of("_number", block * F.col("_step") % F.greatest("_blocks", F.lit(1))).alias("shard"),
                              F.xxhash64("_order", F.lit(turn)).alias("place")))
    draws = F.filter(F.array(*taken), lambda d: d["words"] > 0)
    return placed.select(*documents.columns, "size", "source_size", "target", draws.alias("draws"))


def drawn_documents(documents: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The mix itself: one row for each time a document is taken, shuffled within its shard.

    The text of a document that its quota cuts keeps the first words, joined by spaces.
    """
    rows = planned_mix(documents, mix).withColumn("_draw", F.explode("draws"))
    edge = "[\\x20\\x09-\\x0D]+"
    cut = F.array_join(F.slice(F.split(F.regexp_replace("text", "^" + edge, ""), edge), F.lit(1), F.col("_draw.words").cast("int")), " ")
    return (rows.withColumn("text", F.when(F.col("_draw.words") < F.col("size"), cut).otherwise(F.col("text")))
            .withColumns({"shard": F.col("_draw.shard"), "place": F.col("_draw.place")})
            .repartition("shard", F.pmod("place", F.lit(64))).sortWithinPartitions("shard", "place")
            .select(*documents.columns, "shard"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document."""
    plan = planned_mix(read_table(spark, folder, "documents"))
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, d: total + d["words"])
    return plan.select("doc_id", "size", "source_size", "target", taken.alias("taken"), F.col("draws.shard").alias("shards"))
