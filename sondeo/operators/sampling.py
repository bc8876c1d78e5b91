"""Exact, seeded and partition-independent sampling: splits, downsampling and folds.

Rows are ordered by ``md5('<seed>:<key>')`` and then by key. The global position of a row in
that order is computed without a single partition: rows fall into hash-prefix buckets,
the (small) table of bucket counts gives each bucket its offset, and a row number inside
each bucket finishes the rank. The hash prefix is uniform, so buckets are balanced and no
hot key can form. The chosen rows never depend on partitioning or on the input order.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


SPLIT_SEED = 1000
DOWNSAMPLE_SEED = 1001
FOLD_SEED = 1002
QUARTILE_FOLD_SEED = 1003


def seeded_hash(key: str, seed: int):
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")))


def seeded_rank(df: DataFrame, key: str, seed: int, strata: list[str] | tuple = (),
                rank_col: str = "seeded_rank", bucket_digits: int = 4) -> DataFrame:
    """Add the 0-based position of each row within its stratum in seeded hash order.

    ``bucket_digits`` hex digits of the hash form the buckets (16**digits of them per
    stratum); only the bucket-count table, bounded by strata x buckets, is broadcast.
    """
    strata = list(strata)
    hashed = (df.withColumn("_h", seeded_hash(key, seed))
              .withColumn("_b", F.conv(F.substring("_h", 1, bucket_digits), 16, 10).cast("int")))
    counts = hashed.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    before = Window.partitionBy(*strata).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*strata, "_b", F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off"),
                            F.sum("_bn").over(Window.partitionBy(*strata)).alias("_stratum_n"))
    within = Window.partitionBy(*strata, "_b").orderBy("_h", key)
    ranked = hashed.join(F.broadcast(offsets), [*strata, "_b"], "inner")
    ranked = ranked.withColumn(rank_col, (F.col("_off") + F.row_number().over(within) - 1).cast("long"))
    return ranked.drop("_h", "_b", "_off")


def train_test_split(prepared: DataFrame, key: str = "id", seed: int = SPLIT_SEED,
                     train_fraction: float = 0.8) -> DataFrame:
    """Add ``sample`` = 'train' for exactly floor(train_fraction * n) rows, else 'test'.

    n comes from the bucket counts of the ranking itself, so the split needs no separate
    counting pass; the fraction is applied in exact integer arithmetic.
    """
    frac = Fraction(str(train_fraction))
    ranked = seeded_rank(prepared, key, seed, rank_col="_r")
    k = F.floor(F.col("_stratum_n") * F.lit(frac.numerator) / F.lit(frac.denominator))
    out = ranked.withColumn("sample", F.when(F.col("_r") < k, "train").otherwise("test"))
    return out.drop("_r", "_stratum_n")


def downsample(train: DataFrame, label: str = "pobre", key: str = "id", seed: int = DOWNSAMPLE_SEED,
               ratio: float = 1.5) -> DataFrame:
    """Keep min(class count, floor(ratio * minority count)) rows of each class.

    The minority class is kept whole; which majority rows stay is a seeded choice.
    """
    ranked = seeded_rank(train, key, seed, strata=[label], rank_col="_r")
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("_cn"))
    caps = counts.select(label, "_cn", F.min("_cn").over(Window.partitionBy()).alias("_m"))
    caps = caps.select(label, F.least(F.col("_cn"), F.floor(F.col("_m") * F.lit(ratio))).alias("_cap"))
    kept = ranked.join(F.broadcast(caps), label, "inner").where(F.col("_r") < F.col("_cap"))
    return kept.drop("_r", "_cap", "_stratum_n")


def stratified_folds(df: DataFrame, strata: list[str], v: int = 5, key: str = "id",
                     seed: int = FOLD_SEED, fold_col: str = "fold") -> DataFrame:
    """Deal the rows of each stratum into folds 1..v in seeded order (sizes differ by at most 1)."""
    ranked = seeded_rank(df, key, seed, strata=strata, rank_col="_r")
    return ranked.withColumn(fold_col, (F.col("_r") % F.lit(v) + 1).cast("int")).drop("_r", "_stratum_n")
