"""Packing of tokenized documents into fixed-length training sequences by best-two-fit.

Documents longer than a sequence are cut; every piece is placed whole. Pieces are dealt at
random into groups of bounded size, and each group is packed on its own: a sequence is
filled with the largest pieces that fit, then its smallest piece gives way to two unpacked
ones if they fill the freed room more tightly.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .encoding import default_tokenizer, encoder
from .stores import read_table, stored
from .words import release_memory

GROUP_PIECES = 4096
WORDS_KEPT = 250_000  # packing shares a worker's memory with the stages before it
SLICE_BYTES = 1 << 19
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                 with_ids: bool = False) -> DataFrame:
    """The pieces of every document: its token ids and ``end_id``, cut every ``capacity`` ids.

    ``start`` counts the document's ids before the piece; ``ids_crc32`` is the checksum of the
    piece's ids as little-endian unsigned 32-bit integers, which ``with_ids`` adds as ``ids``.
    A missing text counts as empty and gives one piece holding only ``end_id``. Repeated rows
    and rows without an id give their own pieces.
    """
    ship_package(documents.sparkSession)
    end = np.array([end_id], "<u4")
    names = [c.split()[0] for c in PIECES.split(", ")] + ["ids"] * with_ids

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def written(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

    def cut(batches):
        words = encoder(tokenizer, WORDS_KEPT, SLICE_BYTES)
        for batch in batches:
            out = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), words.rows(batch.column(1))):
                ids = np.concatenate([ids, end])
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start:start + capacity].tobytes()
                    out.append((doc_id, piece, start, len(own) // 4, zlib.crc32(own), own)[:len(names)])
                if len(out) >= 500:
                    yield written(out)
                    out = []
            yield written(out)
        words.forget()  # the worker lives on for other work
        release_memory()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES + ", ids binary" * with_ids)


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece, every length being 1 to ``capacity``.

    The lengths still unpacked are the set bits of one integer, so the longest piece that
    fits a gap, or a pair of pieces with a given sum, is found by a few bit operations.
    """
    waiting: dict[int, list[int]] = {}
    for i in np.argsort(lengths, kind="stable")[::-1].tolist():
        waiting.setdefault(int(lengths[i]), []).append(i)
    up = sum(1 << n for n in waiting)
    down = sum(1 << (capacity - n) for n in waiting)

    def take(n: int) -> tuple[int, int]:
        nonlocal up, down
        item = waiting[n].pop()
        if not waiting[n]:
            up, down = up ^ (1 << n), down ^ (1 << (capacity - n))
        return n, item

    def put_back(n: int, item: int) -> None:
        nonlocal up, down
        waiting[n].append(item)
        up, down = up | (1 << n), down | (1 << (capacity - n))

    def tighter_pair(low: int, high: int) -> tuple[int, int] | None:
        """Two unpacked lengths with the largest sum above ``low`` and up to ``high``."""
        for total in range(high, low, -1):
            both = up & (down >> (capacity - total))
            if total % 2 == 0 and both >> (total // 2) & 1 and len(waiting[total // 2]) < 2:
                both ^= 1 << (total // 2)
            if both:
                a = both.bit_length() - 1
                return a, total - a
        return None

    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number = 0
    while up:
        held, gap = [], capacity
        while fits := up & ((1 << (gap + 1)) - 1):
            held.append(take(fits.bit_length() - 1))
            gap -= held[-1][0]
        if gap and up and len(held) > 1:
            smallest = held[-1]
            if pair := tighter_pair(smallest[0], gap + smallest[0]):
                held[-1:] = [take(pair[0]), take(pair[1])]
                put_back(*smallest)
        at = 0
        for n, item in held:
            sequence[item], offset[item] = number, at
            at += n
        number += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Sequences are gapless from offset 0 and hold at most ``capacity`` ids. Groups hold about
    ``group_pieces`` pieces at any input size. What lies in the last, part-filled sequence of each is packed
    again with that of other groups, until one is left. Only pieces that carry their ``ids``
    are packed once, since every further round would write all ids again.
    """
    ship_package(pieces.sparkSession)
    pieces = stored(pieces, "pieces")
    again, first_group, done = "ids" not in pieces.columns, 0, None
    places = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long"), "_last": F.lit(False)}).schema

    def place(key: tuple, rows: pa.Table) -> pa.Table:
        length = rows["length"].to_numpy()
        sequence, offset = best_two_fit(length, capacity)
        last = (sequence == sequence.max()) & (length[sequence == sequence.max()].sum() < capacity)
        columns = {"sequence_id": (key[0].as_py() << 32) + sequence, "offset": offset, "_last": last}
        rows = rows.drop_columns(["packing_group"])
        for name, values in columns.items():
            rows = rows.append_column(name, pa.array(values))
        return rows

    while True:
        groups = max(1, -(-pieces.count() // group_pieces))
        key = F.xxhash64("doc_id", "piece", "ids_crc32", F.monotonically_increasing_id())
        packed = (pieces.withColumn("packing_group", F.pmod(key, F.lit(groups)) + first_group)
                  .groupBy("packing_group").applyInArrow(place, places))
        if not again or groups == 1:
            packed = packed.drop("_last")
            return packed if done is None else done.unionByName(packed)
        packed = stored(packed, "packed")
        settled = packed.where("not _last").drop("_last")
        done = settled if done is None else done.unionByName(settled)
        pieces = packed.where("_last").drop("sequence_id", "offset", "_last")
        first_group, group_pieces = first_group + groups, 2 * group_pieces


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 2048 ids: one row for each piece with its place."""
    documents = read_table(spark, folder, "documents")
    return pack(token_pieces(documents, default_tokenizer()))
