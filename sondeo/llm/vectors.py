"""Near-copies among embedding vectors: every pair with a cosine at or above a threshold.

Equal vectors are compared once. The distinct ones are cut into tiles, and each pair of tiles
is one task's work: vectors rounded to 8 bits are multiplied as matrices, and each vector's
rounding error bounds how far such a product can be off. Only pairs that the bounds leave
open are computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .groups import components, local_roots
from .stores import read_table, stored

TILE_ROWS = 4096
_STRIP = 512


def quantized(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(8-bit codes, scale, error): ``error`` is at least the length of ``unit - codes * scale``."""
    scale = np.abs(unit).max(1, initial=0) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1) * (1 + 1e-9) + 1e-12


def tile_links(left: np.ndarray, right: np.ndarray, threshold: float):
    """Yield (i, j) position arrays of all pairs of unit vectors with ``left[i] . right[j] >= threshold``.

    For vectors x, y of length 1 with errors e, f the exact product differs from the product
    of the rounded vectors by at most e + f + e * f.
    """
    (a, a_scale, a_error), (b, b_scale, b_error) = quantized(left), quantized(right)
    wide = b.astype(np.float32).T  # whole numbers: sums stay exact below 2 ** 24
    step = max(1, (1 << 24) // (127 * 127))
    for lo in range(0, len(a), _STRIP):
        rows = a[lo:lo + _STRIP].astype(np.float32)
        product = sum((rows[:, k:k + step] @ wide[k:k + step]).astype(np.float32 if rows.shape[1] <= step else np.float64)
                      for k in range(0, rows.shape[1], step))
        e = a_error[lo:lo + _STRIP]
        slack = e.max() + b_error + e.max() * b_error + 1e-5
        possible = product >= ((threshold - slack) / b_scale)[None, :] / a_scale[lo:lo + _STRIP, None]
        i, j = np.nonzero(possible)
        rough = product[i, j].astype(np.float64) * a_scale[lo + i] * b_scale[j]
        slack = a_error[lo + i] + b_error[j] + a_error[lo + i] * b_error[j] + 1e-12
        linked = rough - slack >= threshold
        open_ = np.flatnonzero(~linked & (rough + slack >= threshold))
        for k in range(0, len(open_), 1 << 16):
            part = open_[k:k + (1 << 16)]
            linked[part] = np.einsum("ij,ij->i", left[lo + i[part]], right[j[part]]) >= threshold
        yield lo + i[linked], j[linked]


def vector_groups(vectors: DataFrame, threshold: float = 0.9, tile_rows: int = TILE_ROWS) -> DataFrame:
    """One row for each row of ``vectors`` (``vec_id``, ``embedding``): ``n_links`` other rows linked
    to it directly, ``component_id``, the smallest id reachable by links, and ``kept``.

    Links have a cosine of at least ``threshold`` in double precision. A vector that is missing
    or zero, or holds a missing or non-finite component, links with nothing; vectors of different
    lengths never link. Rows that repeat an id count as rows of their own.
    """
    ship_package(vectors.sparkSession)
    x = F.col("embedding").cast("array<float>")
    sound = (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    rows = stored(vectors.select(F.col("vec_id").cast("long"), F.when(sound, x).alias("embedding"))
                  .withColumn("code", F.when(F.col("embedding").isNotNull(), F.sha2(F.to_json(F.struct("embedding")), 256))),
                  "vectors")
    classes = stored(rows.where("code is not null").groupBy("code").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding"))
        .withColumn("node", F.xxhash64("code")), "vector_classes")
    tiles = max(1, -(-classes.count() // tile_rows))

    def tile(key, table):
        values = table["embedding"].combine_chunks()
        data = np.asarray(values.flatten(), np.float32)
        return pa.table({"tile": [key[0].as_py()], "dims": [key[1].as_py()],
                         "nodes": [table["node"].to_numpy().tobytes()], "copies": [table["copies"].to_numpy().tobytes()],
                         "data": [data.tobytes()]},
                        pa.schema([("tile", pa.int64()), ("dims", pa.int32()), ("nodes", pa.binary()), ("copies", pa.binary()), ("data", pa.binary())]))

    cut = stored(classes.select("node", "copies", "embedding", F.pmod("node", F.lit(tiles)).alias("tile"),
                                F.size("embedding").alias("dims")).groupBy("tile", "dims")
                 .applyInArrow(tile, "tile long, dims int, nodes binary, copies binary, data binary"), "vector_tiles")
    # A tile goes to its pair with every tile, so each pair is one group of two rows.
    other = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)).cast("array<long>"))
    met = cut.withColumn("other", other).withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})

    def compare(key, table):
        sides = []
        for r in table.to_pylist():
            data = np.frombuffer(r["data"], np.float32).reshape(-1, r["dims"]).astype(np.float64)
            data = data / np.abs(data).max(1, keepdims=True)  # keeps squares within range
            sides.append((np.frombuffer(r["nodes"], np.int64), np.frombuffer(r["copies"], np.int64),
                          data / np.linalg.norm(data, axis=1, keepdims=True)))
        alone = key[0].as_py() == key[1].as_py()
        if len(sides) < 2 and not alone:
            return empty
        left, right = sides[0], sides[-1]
        shift = 0 if alone else len(left[0])
        nodes = left[0] if alone else np.concatenate([left[0], right[0]])
        n_links, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        for i, j in tile_links(left[2], right[2], threshold):
            if alone:
                i, j = i[i != j], j[i != j]
                np.add.at(n_links, i, left[1][j])
            else:
                np.add.at(n_links, i, right[1][j])
                np.add.at(n_links, j + shift, left[1][i])
            root = local_roots(np.concatenate([np.arange(len(nodes)), i]), np.concatenate([root, j + shift]), len(nodes))
        some = np.flatnonzero(n_links)
        return pa.table({"node": nodes[some], "root": nodes[root[some]], "n": n_links[some]})

    empty = pa.table({k: pa.array([], pa.int64()) for k in ("node", "root", "n")})
    found = stored(met.groupBy("low", "high", "dims").applyInArrow(compare, "node long, root long, n long"), "vector_links")
    group = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("node").agg(F.sum("n").alias("n"))
    known = classes.select("node", "code", "first_id", "copies").join(linked, "node", "left").join(group, "node", "left")
    known = known.withColumn("component", F.coalesce("component", "node"))
    lowest = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    answers = stored(known.join(lowest, "component").select(
        "code", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "vector_groups")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(answers, "code", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_copy_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.9 or more."""
    return vector_groups(read_table(spark, folder, "embeddings"))
