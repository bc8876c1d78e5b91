"""Ranking operators that stay distributed: top-k with ties and Holm-adjusted p-values.

Neither operator sorts the whole table in one task. Top-k finds the k-th value with a
per-partition top-k (``TakeOrderedAndProject``) and filters against it; Holm ranks rows
through range partitions whose small per-partition summaries are combined as offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def top_k_with_ties(df: DataFrame, column: str, k: int, largest: bool = True) -> DataFrame:
    """Rows whose value is among the k largest (or smallest), all ties at the k-th value kept.

    NULL values never qualify. With fewer than k non-NULL rows every such row is kept.
    """
    c = F.col(column)
    valid = df.where(c.isNotNull())
    order = c.desc() if largest else c.asc()
    kth = valid.select(c.alias("_v")).orderBy(order).limit(k).agg(
        (F.min("_v") if largest else F.max("_v")).alias("_kth"))
    kept = valid.crossJoin(F.broadcast(kth))  # one row
    return kept.where(c >= F.col("_kth") if largest else c <= F.col("_kth")).drop("_kth")


def holm_adjust(df: DataFrame, p_col: str, tiebreak: list[str], out: str = "p_adjusted") -> DataFrame:
    """Holm step-down adjustment over all non-NULL p-values of the table.

    With p sorted ascending (ties by ``tiebreak``) and m non-NULL values, the adjusted value
    at rank i is min(1, max over j <= i of (m - j + 1) p_(j)). Tied p-values get equal
    adjusted values whatever their order. NULL p gives NULL.

    Rows are range-partitioned on (p, tiebreak); each partition ranks and takes running
    maxima locally, and the per-partition counts and maxima (one row each) supply the
    offsets, so no task holds more than one range of rows.
    """
    p = F.col(p_col)
    valid = df.where(p.isNotNull())
    missing = df.where(p.isNull()).withColumn(out, F.lit(None).cast("double"))
    m = valid.count()
    if m == 0:
        return missing
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Written once: every later branch must see the same range bounds.
    ranged = cut_lineage(valid.repartitionByRange(parts, p_col, *tiebreak).withColumn("_part", F.spark_partition_id()))
    local = Window.partitionBy("_part").orderBy(p_col, *tiebreak)
    ranked = ranged.withColumn("_rn", F.row_number().over(local))
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    scaled = (ranked.join(F.broadcast(offsets), "_part")  # one row per partition
              .withColumn("_v", (F.lit(m) - (F.col("_off") + F.col("_rn")) + 1) * p))
    run = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scaled = scaled.withColumn("_cm", F.max("_v").over(run))
    part_max = scaled.groupBy("_part").agg(F.max("_v").alias("_pm"))
    prev = part_max.select("_part", F.max("_pm").over(before).alias("_prev"))
    adjusted = (scaled.join(F.broadcast(prev), "_part")
                .withColumn(out, F.least(F.lit(1.0), F.greatest(F.col("_cm"), F.coalesce(F.col("_prev"), F.col("_cm")))))
                .drop("_part", "_rn", "_off", "_v", "_cm", "_prev"))
    return adjusted.unionByName(missing)


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float], names: list[str]) -> DataFrame:
    """Per group of ``keys``: n and the quantiles at ``probs`` with linear interpolation between
    order statistics (position p * (n - 1), 0-based), NULL values left out.

    No group is ever gathered in one place: rows are range-partitioned on (keys, value),
    per-partition group sizes (one row each) give every partition its rank offset, and only
    the few rows at the needed ranks are selected and interpolated.
    """
    v = F.col(value)
    valid = df.select(*keys, v.cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A row id breaks ties so that a value repeated in a third of the rows still spreads
    # over several range partitions; the result is checkpointed, so it is computed once.
    valid = valid.withColumn("_t", F.monotonically_increasing_id())
    ranged = valid.repartitionByRange(parts, *keys, "_v", "_t").withColumn("_part", F.spark_partition_id())
    ranged = cut_lineage(ranged)
    sizes = ranged.groupBy("_part", *keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    totals = sizes.groupBy(*keys).agg(F.sum("_n").alias("n"))
    # needed 0-based ranks per group: floor and ceil of p (n - 1)
    wanted = totals.select(*keys, "n", F.inline(F.array(*[
        F.struct(F.lit(i).alias("_q"), (F.lit(p) * (F.col("n") - 1)).alias("_h")) for i, p in enumerate(probs)])))
    ranks = wanted.select(*keys, "_q", "_h", F.explode(F.array(F.floor("_h"), F.ceil("_h"))).alias("_r")).distinct()
    located = ranks.join(sizes, keys).where((F.col("_r") >= F.col("_off")) & (F.col("_r") < F.col("_off") + F.col("_n")))
    located = located.select(*keys, "_q", "_h", "_r", "_part", (F.col("_r") - F.col("_off") + 1).alias("_local"))
    targets = located.select("_part", *keys).distinct()
    local = Window.partitionBy("_part", *keys).orderBy("_v", "_t")
    picked = (ranged.join(F.broadcast(targets), ["_part", *keys], "left_semi")  # probs x groups rows
              .withColumn("_local", F.row_number().over(local)))
    values = picked.join(F.broadcast(located), ["_part", *keys, "_local"]).select(*keys, "_q", "_h", "_r", "_v")
    at = values.groupBy(*keys, "_q", "_h").agg(
        F.min(F.when(F.col("_r") == F.floor("_h"), F.col("_v"))).alias("_lo"),
        F.min(F.when(F.col("_r") == F.ceil("_h"), F.col("_v"))).alias("_hi"))
    q = at.select(*keys, "_q", (F.col("_lo") + (F.col("_h") - F.floor("_h")) * (F.col("_hi") - F.col("_lo"))).alias("_x"))
    wide = q.groupBy(*keys).pivot("_q", list(range(len(probs)))).agg(F.first("_x"))
    wide = wide.select(*keys, *[F.col(str(i)).alias(n) for i, n in enumerate(names)])
    return totals.join(wide, keys)


def row_ids(df: DataFrame, order: list[str], out: str = "row_id", start: int = 1) -> DataFrame:
    """Consecutive ids start, start+1, ... following ``order`` (which should end in a unique key).

    Computed like the other global ranks here: range partitions on the order, one size row
    per partition for the offsets, and a row number inside each partition.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Written once: sizes and numbers must come from the same range bounds.
    ranged = cut_lineage(df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = Window.partitionBy("_part").orderBy(*order)
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn(  # one row per partition
        out, (F.col("_off") + F.row_number().over(local) - 1 + F.lit(start)).cast("long"))
    return numbered.drop("_part", "_off")
