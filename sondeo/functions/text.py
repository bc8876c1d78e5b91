"""Text column expressions: Unicode forms, accent folding, cleaning and word tokens.

Everything here is a built-in Spark expression (or a static JVM method called through
``reflect``), so it runs inside whole-stage code generation without Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin letters that have no decomposition into base letter + mark, with their ASCII
# spelling (Latin-to-ASCII transliteration); accented letters are handled by decomposition.
LATIN_EXPANSIONS = {
    "ß": "ss", "ẞ": "SS", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE", "ø": "o", "Ø": "O",
    "đ": "d", "Đ": "D", "ð": "d", "Ð": "D", "þ": "th", "Þ": "TH", "ł": "l", "Ł": "L", "ı": "i",
}

# A word: maximal runs of letters, marks, digits and '_'; '.' or an apostrophe between two
# letters, or '.' or ',' between two digits, joins two runs (so t.co, 3,5 and a_b stay whole).
WORD_PATTERN = (
    r"[\p{L}\p{M}\p{N}_]+(?:(?:(?<=\p{L})[.'’](?=\p{L})|(?<=\p{N})[.,](?=\p{N}))[\p{L}\p{M}\p{N}_]+)*"
)

# Fragments of links that are not words.
LINK_NOISE = ["https", "t.co", "co", "t"]


def nfc(text: Column) -> Column:
    """Canonical composition (NFC): a letter followed by a combining accent becomes one character."""
    composed = F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"),
                               F.coalesce(text, F.lit("")), F.lit(False))
    return F.when(text.isNotNull(), composed)


def fold_accents(text: Column) -> Column:
    """Latin letters to ASCII: accents and other combining marks dropped, ß to ss and the like."""
    stripped = F.call_function("java_method", F.lit("org.apache.commons.lang3.StringUtils"),
                               F.lit("stripAccents"), text)
    stripped = F.regexp_replace(stripped, r"\p{M}+", "")
    one_to_one = {k: v for k, v in LATIN_EXPANSIONS.items() if len(v) == 1}
    out = F.translate(stripped, "".join(one_to_one), "".join(one_to_one.values()))
    for k, v in LATIN_EXPANSIONS.items():
        if len(v) > 1:
            out = F.replace(out, F.lit(k), F.lit(v))
    return out


def fold_lower(text: Column) -> Column:
    """Accent-folded, then lower-cased (the key used to compare words with word lists)."""
    return F.lower(fold_accents(text))


def clean_for_topics(text: Column) -> Column:
    """Fold accents, lower-case, non-alphanumerics to a space, digits deleted, spaces squished.

    Stopwords are removed separately (see ``remove_words``), after this cleaning and before
    the final squish, as whole space-separated words.
    """
    t = F.lower(fold_accents(text))
    t = F.regexp_replace(t, r"[^\p{L}\p{Nd}]", " ")
    return F.regexp_replace(t, r"\p{Nd}+", "")


def squish(text: Column) -> Column:
    """Runs of white space become one space; both ends trimmed."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def split_words(text: Column) -> Column:
    """Non-empty space-separated words of an already cleaned text (empty array for '')."""
    return F.filter(F.split(text, " "), lambda w: w != F.lit(""))


def remove_words(words: Column, drop: list[str]) -> Column:
    """Words not in ``drop``, repeats and order kept (unlike ``array_except``); each is looked up in a hash set."""
    return F.filter(words, lambda w: ~w.isin(drop))


def word_tokens(text: Column) -> Column:
    """Array of word tokens of NFC, lower-cased text (NULL text gives an empty array)."""
    return F.coalesce(F.regexp_extract_all(F.lower(nfc(text)), F.lit(WORD_PATTERN), F.lit(0)),
                      F.array().cast("array<string>"))
