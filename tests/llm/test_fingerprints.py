"""Fingerprints: identity, likeness close to the exact one, and merging."""

import random

from pyspark.sql import functions as F

from sondeo.llm import fingerprints as fp


def shingles(text):
    w = text.lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_likeness(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    base = [word() for _ in range(4000)]
    texts = [" ".join(base), " ".join(base[:3000] + [word() for _ in range(1000)]), " ".join(base[:400]), "", None, "Two  Words", "two words",
             " \n", " ".join(word() for _ in range(2000))]
    rows = [(i, j, a, b) for i, a in enumerate(texts) for j, b in enumerate(texts)]
    a, b = F.col("sa"), F.col("sb")
    got = (spark.createDataFrame(rows, "i int, j int, a string, b string").withColumns({"sa": fp.sketch(F.col("a")), "sb": fp.sketch(F.col("b"))})
           .select("*", fp.likeness(a, b).alias("like"), fp.containment(a, b).alias("held"), fp.printed(a).alias("pa"), fp.printed(b).alias("pb")).collect())
    for r in got:
        x, y = shingles(r.a or ""), shingles(r.b or "")
        assert (r.pa == r.pb) == (x == y)
        assert abs(r.like - (len(x & y) / len(x | y) if x | y else 1)) < 0.1
        assert abs(r.held - (len(x & y) / len(x) if x else 1)) < 0.1
        assert len(r.sa) <= max(1, 0.16 * len(x))


def test_merging(spark):
    texts = ["a b c d e f g h", "x y z u v w a b c"]
    r = spark.createDataFrame([texts], "a string, b string").select(fp.sketch(F.col("a"), share=1.0).alias("a"), fp.sketch(F.col("b"), share=1.0).alias("b")) \
        .select("a", "b", fp.merged(F.col("a"), F.col("b")).alias("both")).first()
    assert r.both == sorted(set(r.a) | set(r.b)) and len(r.both) == 9
