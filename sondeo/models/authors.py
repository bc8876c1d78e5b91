"""Who wrote a post, judged by its words: a multinomial naive Bayes model with one class for each author."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import word_tokens
from ..session import cut_lineage

# The model holds one number for each author and group of words; rare words share a group.
WORD_GROUPS = 1 << 11
SMOOTHING = (1.0, 4.0, 16.0, 64.0)


def _with_words(posts: DataFrame) -> DataFrame:
    return posts.withColumn("_words", word_tokens(F.col("text")))


def fit_authors(posts: DataFrame, word_groups: int = WORD_GROUPS, smoothing: tuple[float, ...] = SMOOTHING) -> PipelineModel:
    """Learn how each ``name`` writes from ``text``.

    Of the ``smoothing`` values, the one is used that names most authors of a tenth of the posts rightly when
    learning from the others. An author's share of the posts counts too, so a post without
    words goes to the most frequent author.
    """
    names = StringIndexer(inputCol="name", outputCol="_author").fit(posts)
    hashing = HashingTF(inputCol="_words", outputCol="_counts", numFeatures=word_groups)
    rows = cut_lineage(hashing.transform(_with_words(names.transform(posts))).select("id", "_author", "_counts"))
    bayes = NaiveBayes(featuresCol="_counts", labelCol="_author", predictionCol="_guess", rawPredictionCol="", probabilityCol="_shares")
    tenth = F.pmod(F.xxhash64("id"), F.lit(10)) == 0
    others, kept_out = rows.where(~tenth), rows.where(tenth)

    def right(value: float) -> float:
        guessed = bayes.copy({bayes.smoothing: value}).fit(others).transform(kept_out)
        return guessed.agg(F.avg((F.col("_guess") == F.col("_author")).cast("double"))).first()[0] or 0.0

    best = smoothing[0] if len(smoothing) == 1 or others.isEmpty() else max(smoothing, key=right)
    return PipelineModel([names, hashing, bayes.copy({bayes.smoothing: best}).fit(rows)])


def likeliest_author(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Add ``predicted_name`` and its ``probability``, from ``text`` alone; ties go to the more frequent author."""
    names, hashing, bayes = model.stages
    scored = bayes.transform(hashing.transform(_with_words(posts))).withColumn("_shares", vector_to_array("_shares"))
    best = F.array_max("_shares")
    author = F.element_at(F.array(*map(F.lit, names.labels)), F.array_position("_shares", best).cast("int"))
    return scored.withColumns({"predicted_name": author, "probability": best}).drop("_words", "_counts", "_shares", "_guess")
