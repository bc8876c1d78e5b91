"""Intermediate tables of the text operators: written once to shared storage, then read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import work_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and return the table read from it.

    The written table survives lost executors, cuts the lineage, is computed once however
    often it is read, and gives the planner real sizes to choose joins from.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def added(a: tuple, b: tuple) -> tuple:
    """Element-wise sums of two pairs, for adding up the workers' arrays in a tree."""
    return a[0] + b[0], a[1] + b[1]
