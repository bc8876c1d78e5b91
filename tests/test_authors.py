"""Author attribution on made-up posts."""

import random

from pyspark.sql import functions as F

from sondeo.models import authors
from sondeo.plans import post_jobs


def test_authors_are_told_by_their_words(spark):
    rng = random.Random(3)
    words = {"ana": ["mar", "sol", "ola"], "luz": ["río", "pez", "red"], "teo": ["cal", "luz", "pan"]}
    rows = [(str(i), name, " ".join(rng.choices(own + ["de", "la", "que"], k=9))) for i, (name, own) in enumerate(list(words.items()) * 60)]
    rows += [(f"x{i}", "ana", text) for i, text in enumerate([None, "", "de la que", "Mar SOL"])]
    posts = spark.createDataFrame(rows, "id string, name string, text string")
    model = authors.fit_authors(posts.where("id not like 'x%'").where(F.expr("int(id) % 5 > 0")).unionByName(posts.where("id = 'x0'")))
    got = {r.id: r for r in authors.likeliest_author(model, posts.withColumn("name", F.lit("nobody"))).collect()}
    assert len(got) == len(rows) and all(1 / 3 - 1e-9 <= r.probability <= 1 for r in got.values())
    assert sum(got[i].predicted_name == name for i, name, _ in rows[:180]) > 170
    assert got["x3"].predicted_name == "ana" and got["x0"].predicted_name == got["x1"].predicted_name


def test_attribution_beats_the_most_frequent_author(spark, sf001):
    got = post_jobs.post_author_attribution(spark, sf001).cache()
    n, train = got.count(), got.where("sample = 'train'")
    assert train.count() == n * 4 // 5
    most = train.groupBy("name").count().orderBy(F.desc("count"), "name").first()["name"]
    test = got.where("sample = 'test'")
    right = test.agg(F.avg((F.col("name") == F.col("predicted_name")).cast("int")), F.avg((F.col("name") == most).cast("int"))).first()
    assert right[0] > right[1]
