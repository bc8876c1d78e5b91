"""Ingest jobs: read raw tables with a declared schema, clean repeats and NaN, write typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .tables import HOUSEHOLD_SCHEMA, POST_SCHEMA, SCORE_SCHEMA, nan_to_null, read_csv_table


def clean_households(raw: DataFrame) -> DataFrame:
    """One row per household: exact repeats kept once and NaN in double columns made NULL.

    Rows that share an id are exact copies, so de-duplicating on the key is the same as
    de-duplicating whole rows, and it shuffles on the key alone. NaN is cleaned first so a
    copy with NaN and one with NULL cannot survive side by side.
    """
    return nan_to_null(raw).dropDuplicates(["id"])


def ingest_households(spark: SparkSession, source_path: str, output_path: str) -> DataFrame:
    """Read households with the declared schema, clean them and write the typed table.

    The output path must not exist yet (nothing is ever overwritten); a rerun into a new
    path gives the same rows. Returns the written table read back.
    """
    raw = spark.read.schema(HOUSEHOLD_SCHEMA).parquet(source_path)
    clean_households(raw).write.parquet(output_path)
    return spark.read.parquet(output_path)


def ingest_score_csv(spark: SparkSession, source_path: str, output_path: str) -> DataFrame:
    """Read the households to score from CSV, clean them like the labelled ones and write the typed table.

    Text may hold line breaks, so one task reads a whole file: deliver a large table in many files.
    """
    raw = read_csv_table(spark, source_path, SCORE_SCHEMA, multiline_text=True)
    clean_households(raw).write.parquet(output_path)
    return spark.read.schema(SCORE_SCHEMA).parquet(output_path)


def clean_posts(raw: DataFrame) -> DataFrame:
    """One row per post id; text is kept exactly as delivered (no trim, case or Unicode change)."""
    return raw.dropDuplicates(["id"])


def ingest_posts(spark: SparkSession, source_path: str, output_path: str, fmt: str = "parquet") -> DataFrame:
    """Read posts with the declared schema and write them as a typed table without repeats.

    ``fmt='csv'`` reads a CSV whose quoted text may hold line breaks and tabs; they stay in
    their row (multi-line parsing).
    """
    if fmt == "csv":
        raw = (spark.read.schema(POST_SCHEMA).option("header", True).option("multiLine", True)
               .option("escape", '"').csv(source_path))
    else:
        raw = spark.read.schema(POST_SCHEMA).parquet(source_path)
    clean_posts(raw).write.parquet(output_path)
    return spark.read.parquet(output_path)
