"""Streaming versions of household scoring and per-author word counts.

Both read the table folder as a file stream (new files are picked up as they land), keep
one row per id with streaming de-duplication (state keyed by id, spread over the shuffle
partitions), and commit progress to a checkpoint folder: a restart resumes from the last
committed batch and never emits a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import words
from ..session import work_folder
from ..sources.tables import SCHEMAS, read_table


def table_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the rows of ``<folder>/<name>*.parquet``, with the table's declared schema.

    Each may be one file or, as Spark writes tables, a folder of part files.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def score_household_stream(spark: SparkSession, stream: DataFrame, models, output_folder: str):
    """Start appending (id, classification_model, regression_model) of each new id to a Parquet table."""
    scored = models.score(stream.dropDuplicates(["id"]))
    return (scored.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", f"{output_folder}/_checkpoint")
            .option("path", f"{output_folder}/scores")
            .trigger(availableNow=True).start())


def household_score_stream(spark: SparkSession, folder: str, output_folder: str | None = None) -> DataFrame:
    """Households scored as they arrive by models fitted before the stream starts; returns the table."""
    from ..plans.household_delivery import fit_delivery_models

    out = output_folder or work_folder(spark, "household_scores")
    models = fit_delivery_models(spark, folder)
    query = score_household_stream(spark, table_stream(spark, folder, "households_score"), models, out)
    query.awaitTermination()
    return spark.read.parquet(f"{out}/scores")


def word_count_stream(spark: SparkSession, posts: DataFrame, stopwords: DataFrame, output_folder: str):
    """Start updating running (name, word, n) counts; each micro-batch writes its changed counts.

    Counts only grow, so the current count of a key is the largest value written for it.
    Every attempt of a batch writes into a new ``batch=<id>/attempt=<uuid>`` folder and
    nothing is ever overwritten: a batch replayed after a failure writes the same counts
    again, which the maximum absorbs.
    """
    import uuid

    tokens = words.post_tokens(posts.dropDuplicates(["id"]), stopwords)
    counts = tokens.groupBy("name", "word").agg(F.count(F.lit(1)).alias("n"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{output_folder}/updates/batch={batch_id}/attempt={uuid.uuid4().hex}")

    return (counts.writeStream.outputMode("update").foreachBatch(write_batch)
            .option("checkpointLocation", f"{output_folder}/_checkpoint")
            .trigger(availableNow=True).start())


def current_word_counts(spark: SparkSession, output_folder: str) -> DataFrame:
    """The results table: latest count per (name, word)."""
    updates = spark.read.option("recursiveFileLookup", True).parquet(f"{output_folder}/updates")
    return updates.groupBy("name", "word").agg(F.max("n").cast("long").alias("n"))


def post_word_count_stream(spark: SparkSession, folder: str, output_folder: str | None = None) -> DataFrame:
    """Running word counts per author over posts read as a stream; returns the results table."""
    out = output_folder or work_folder(spark, "word_counts")
    query = word_count_stream(spark, table_stream(spark, folder, "posts"), read_table(spark, folder, "stopwords"), out)
    query.awaitTermination()
    return current_word_counts(spark, out)
