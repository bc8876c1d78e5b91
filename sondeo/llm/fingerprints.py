"""Document fingerprints: every word shingle whose hash falls below a fixed share of all hashes.

Because the share is fixed, a fingerprint grows with its document, the union of two
fingerprints is the fingerprint of both texts together, and containment can be estimated
between a short text and a very long one. Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
KEPT_SHARE = 1 / 8


def sketch(text: Column, k: int = SHINGLE_WORDS, share: float = KEPT_SHARE) -> Column:
    """Sorted distinct hashes of the shingles of ``k`` lower-cased words, those below ``share`` of the range.

    A text of fewer words is one shingle; if no hash is low enough the smallest one stands in,
    so only a missing text or one without words has an empty sketch.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def of(words: Column) -> Column:
        last = F.greatest(F.size(words) - (k - 1), F.lit(1))
        return F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, k)))

    def low(hashes: Column) -> Column:
        kept = F.filter(hashes, lambda h: h <= F.lit(int(2**64 * share) - 2**63 - 1))
        return F.when(F.size(kept) > 0, F.array_sort(F.array_distinct(kept))).otherwise(F.array(F.array_min(hashes)))

    none = F.array().cast("array<long>")
    # A one-element transform names a value, so that it is computed once.
    return F.transform(F.array(words), lambda w: F.when(F.size(w) == 0, none).otherwise(
        F.transform(F.array(of(w)), low)[0]))[0]


def printed(sketch: Column) -> Column:
    """The fingerprint as a string."""
    return F.array_join(sketch.cast("array<string>"), " ")


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two texts together."""
    return F.array_sort(F.array_union(a, b))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all shingles of both texts, 0 to 1; two empty texts are alike."""
    common = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(
        common / F.greatest(F.size(a) + F.size(b) - common, F.lit(1)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` holds too, 0 to 1; an empty ``a`` is contained."""
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.lit(1)))


def with_sketch(documents: DataFrame, text: str = "text", name: str = "sketch") -> DataFrame:
    """Add the fingerprint of a text column as an array of hashes."""
    return documents.withColumn(name, sketch(F.col(text)))


def compared_versions(documents: DataFrame) -> DataFrame:
    """Fingerprint an edited version of each document and compare it.

    ``documents`` holds ``doc_id``, ``text``, its ``sketch``, the edited text ``edited`` and
    ``next_sketch``, the fingerprint of another document. ``near_edited`` and ``near_next`` are the
    likeness to each; the last two columns say how much of the document they contain.
    """
    rows = with_sketch(documents, "edited", "edited_sketch")
    return rows.select(
        "doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")).cast("binary"), 256).alias("edited_sha256"),
        printed(F.col("sketch")).alias("fingerprint"), printed(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        containment(F.col("sketch"), F.col("edited_sketch")).alias("held_by_edited"),
        containment(F.col("sketch"), F.col("next_sketch")).alias("held_by_next"))
