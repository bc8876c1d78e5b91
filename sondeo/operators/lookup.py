"""Joins against lookup tables (word lists, lexicons) with a checked broadcast.

A lookup side is broadcast only after counting it: below the bound every executor gets a
copy and the large side is never shuffled; above it the join falls back to a shuffle join
(where adaptive execution can still split skewed keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 2_000_000


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """``(broadcast(df), True)`` when df has at most ``max_rows`` rows, else ``(df, False)``."""
    n = df.count()
    return (F.broadcast(df), True) if n <= max_rows else (df, False)


# Longest word list kept as a set inside the plan; longer lists are removed with an anti join instead.
MAX_INLINE_WORDS = 10_000


def word_set(words: DataFrame, column: str, key, max_rows: int = MAX_INLINE_WORDS) -> list[str] | None:
    """The distinct keys of a word list, or None if there are more than ``max_rows``.

    ``key`` maps the word column to the compared form (for example accent-folded).
    """
    keyed = words.select(key(F.col(column)).alias("_w")).where(F.col("_w").isNotNull()).distinct()
    found = [r["_w"] for r in keyed.limit(max_rows + 1).collect()]
    return sorted(found) if len(found) <= max_rows else None


def anti_join_words(rows: DataFrame, column: str, words: DataFrame, word_column: str, key,
                    max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Rows whose ``column`` is not among the keys of the word list (NULL rows are kept)."""
    keyed = words.select(key(F.col(word_column)).alias("_w")).where(F.col("_w").isNotNull()).distinct()
    side, _ = checked_broadcast(keyed, max_rows)
    return rows.join(side, rows[column] == side["_w"], "left_anti")
