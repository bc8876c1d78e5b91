"""Compressed token files: one canonical Huffman code for all ids, blocks that decode alone.

A token file is a folder with two Parquet tables. ``code`` holds the code length of every
token id. ``blocks`` holds the documents in ascending id order: each block carries its
documents' ids and token counts, the joined codes, and the bit offset of every
``CHECKPOINT``-th token, from which decoding can start.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_package, work_folder
from .encoding import default_tokenizer, encoder
from .stores import read_table, stored

LONGEST_CODE = 18
CHECKPOINT = 64
BLOCK_TOKENS = 1 << 18
BLOCKS = ("part int, block int, first long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
          "checkpoints binary, codes binary")


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Code length of each symbol: the shortest total with no code over ``longest`` bits (package-merge).

    Symbols that never occur get length 0, a lone symbol gets 1.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols need codes of more than {longest} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.int64)
    level, is_leaf = leaves, [np.ones(len(leaves), bool)]
    for _ in range(longest - 1):
        pairs = level[:len(level) // 2 * 2].reshape(-1, 2).sum(1)
        joined = np.concatenate([leaves, pairs])
        order = np.argsort(joined, kind="stable")
        level = joined[order]
        is_leaf.append(order < len(leaves))
    take = 2 * len(leaves) - 2
    for flags in reversed(is_leaf):
        chosen = int(flags[:take].sum())
        lengths[used[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes numbered by length, then by symbol, so that the lengths alone define them."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    if len(order):
        own = lengths[order]
        step = np.uint64(1) << (own.max() - own).astype(np.uint64)
        codes[order] = (np.cumsum(step) - step) >> (own.max() - own).astype(np.uint64)
    return codes


def write_bits(codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The codes joined from the highest bit on, and each code's bit offset."""
    after = np.cumsum(lengths)
    at = after - lengths
    word = at >> 5
    shifted = codes << (64 - lengths - (at & 31)).astype(np.uint64)
    heads = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
    sums = np.add.reduceat(shifted, heads)
    out = np.zeros(int(word[-1]) + 2, np.uint64)
    out[word[heads]] += sums >> np.uint64(32)
    out[word[heads] + 1] += sums & np.uint64(0xFFFFFFFF)
    return out.astype(">u4").tobytes()[:-(-int(after[-1]) // 8)], at


class Decoder:
    """Table-driven decoding: the next ``widest`` bits name a symbol and its code length."""

    def __init__(self, lengths: np.ndarray):
        self.widest = int(lengths.max(initial=1))
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        span = 1 << (self.widest - lengths[order])
        self.symbol = np.zeros(1 << self.widest, np.uint32)
        self.length = np.ones(1 << self.widest, np.int64)
        self.symbol[:span.sum()] = np.repeat(order, span)
        self.length[:span.sum()] = np.repeat(lengths[order], span)

    def tokens(self, codes: bytes, checkpoints: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """``counts[i]`` symbols from each bit offset ``checkpoints[i]`` on; all offsets advance together."""
        raw = np.frombuffer(codes + bytes(8), np.uint8).astype(np.uint64)
        window = sum(raw[i:len(raw) - 4 + i] << np.uint64(8 * (4 - i)) for i in range(5))
        at, last = checkpoints.astype(np.int64), len(window) - 1
        out = np.zeros((int(counts.max(initial=0)), len(at)), np.uint32)
        for step in out:
            place = np.minimum(at >> 3, last)
            bits = window[place] >> (40 - self.widest - (at & 7)).astype(np.uint64)
            key = (bits & np.uint64((1 << self.widest) - 1)).astype(np.int64)
            step[:] = self.symbol[key]
            at += self.length[key]
        return out.T[np.arange(len(out)) < counts[:, None]]


def lanes(counts: np.ndarray) -> np.ndarray:
    """Tokens after each checkpoint of documents with ``counts`` tokens."""
    per = -(-counts // CHECKPOINT)
    out = np.full(int(per.sum()), CHECKPOINT, np.int64)
    full = counts > 0
    out[np.cumsum(per)[full] - 1] = counts[full] - (per[full] - 1) * CHECKPOINT
    return out


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode every whole text, append ``end_id`` and write the ids to the new folder ``path``.

    A missing text counts as empty. Documents follow in ascending ``doc_id`` order, those
    without an id first; rows that repeat an id are all kept.
    """
    spark = documents.sparkSession
    ship_package(spark)
    end = np.array([end_id], "<u4")

    def encode(batches):
        for batch in batches:
            ids = [np.concatenate([r, end]) for r in encoder(tokenizer).rows(batch.column(1))]
            small = all(int(r.max()) < 1 << 16 for r in ids)
            yield pa.record_batch([batch.column(0), pa.array([small] * len(ids), pa.bool_()),
                                   pa.array([r.astype("<u2" if small else "<u4").tobytes() for r in ids], pa.binary())],
                                  ["doc_id", "small", "ids"])

    def read_ids(batch):
        for small, ids in zip(batch.column("small").to_pylist(), batch.column("ids").to_pylist()):
            yield np.frombuffer(ids, "<u2" if small else "<u4")

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in read_ids(batch):
                own = np.bincount(ids) if len(ids) > 4096 else None
                size = len(own) if own is not None else int(ids.max()) + 1
                if size > len(total):
                    total = np.concatenate([total, np.zeros(size - len(total), np.int64)])
                if own is not None:
                    total[:size] += own
                else:
                    np.add.at(total, ids, 1)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["id", "n"])

    encoded = stored(documents.select(F.col("doc_id").cast("long"), "text")
                     .mapInArrow(encode, "doc_id long, small boolean, ids binary"), "token_ids")
    counted = encoded.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["id"]] = counted["n"]
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)], "id int, length int") \
        .coalesce(1).write.parquet(f"{path}/code")

    def compress(batches):
        for batch in batches:
            rows = []
            for ids in read_ids(batch):
                bits, at = write_bits(codes[ids], lengths[ids])
                rows.append((len(ids), at[::CHECKPOINT].astype("<u4").tobytes(), bits))
            n, checkpoints, bits = list(zip(*rows)) or [()] * 3
            yield pa.record_batch([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(checkpoints, pa.binary()),
                                   pa.array(bits, pa.binary())], ["doc_id", "n", "checkpoints", "codes"])

    def blocks(batches):
        part, block, first, size, held = TaskContext.get().partitionId(), 0, 0, 0, []

        def row():
            ids, n, checkpoints, bits = zip(*held)
            base = np.cumsum([0] + [8 * len(b) for b in bits[:-1]])
            marks = np.concatenate([np.frombuffer(c, "<u4") + b for c, b in zip(checkpoints, base)])
            values = [part, block, first, sum(n), ids, n, marks.astype("<u8").tobytes(), b"".join(bits)]
            return pa.record_batch([pa.array([v], t) for v, t in zip(values, types)], names)

        types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                 pa.binary(), pa.binary()]
        names = [c.split()[0] for c in BLOCKS.split(", ")]
        for batch in batches:
            for one in zip(*(c.to_pylist() for c in batch.columns)):
                held.append(one)
                size += one[1]
                if size >= BLOCK_TOKENS:
                    yield row()
                    first, block, size, held = first + size, block + 1, 0, []
        if held:
            yield row()

    (encoded.mapInArrow(compress, "doc_id long, n long, checkpoints binary, codes binary")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "n", "codes")
     .mapInArrow(blocks, BLOCKS).write.parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Documents of a token file: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32``, the checksum of its ids as little-endian unsigned 32-bit integers.

    ``with_ids`` adds those integers as ``ids``. The code table has one row for each token id
    of the vocabulary and is read by every task.
    """
    ship_package(spark)
    code = spark.read.parquet(f"{path}/code").toPandas()
    lengths = np.zeros(int(code["id"].max()) + 1 if len(code) else 1, np.int64)
    lengths[code["id"]] = code["length"]
    stored_blocks = spark.read.parquet(f"{path}/blocks")
    parts = stored_blocks.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("part_start"))
    names = ["doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids

    def decode(batches):
        decoder = Decoder(lengths)
        for batch in batches:
            for r in batch.to_pylist():
                n = np.array(r["doc_tokens"], np.int64)
                ids = decoder.tokens(r["codes"], np.frombuffer(r["checkpoints"], "<u8"), lanes(n)).astype("<u4")
                after = np.cumsum(n)
                own = [ids[a:b].tobytes() for a, b in zip(after - n, after)]
                columns = [pa.array(r["doc_ids"], pa.int64()), pa.array(after - n + r["first"] + r["part_start"], pa.int64()),
                           pa.array(n, pa.int64()), pa.array([zlib.crc32(x) for x in own], pa.int64()), pa.array(own, pa.binary())]
                yield pa.record_batch(columns[:len(names)], names)

    return (stored_blocks.join(F.broadcast(parts), "part")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token files and read every document back from them."""
    path = work_folder(spark, "token_files")
    write_token_files(read_table(spark, folder, "documents"), path, default_tokenizer())
    return read_token_files(spark, path)
