"""From raw documents to packed training sequences.

``run`` applies the stages in order to the table ``documents`` of a folder. Every stage works on
all that the one before it kept, which is written to shared storage in between, so a lost
executor costs at most the current stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeo.llm import languages, mixing, packing, pii, set_join
from sondeo.llm.encoding import default_tokenizer
from sondeo.llm.stores import read_table, stored
from sondeo.operators.lookup import checked_broadcast


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in some language; a missing ``lang`` is filled in with the predicted one."""
    found = languages.with_language(docs, languages.trained(docs)).where("lang_pred <> 'und'")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near-copies the document with the smallest id; repeated rows stay once."""
    groups = set_join.document_groups(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    ids = groups.groupBy(F.col("doc_id").alias("kept_id")).agg(F.count("*").alias("times"))
    ids = stored(ids, "kept_documents")

    def rows(which: DataFrame) -> DataFrame:
        which, _ = checked_broadcast(which)
        return docs.join(which, docs["doc_id"].eqNullSafe(which["kept_id"]), "left_semi")

    repeated = ids.where("times > 1")
    if repeated.isEmpty():
        return rows(ids)
    return rows(ids.where("times = 1")).unionByName(rows(repeated).dropDuplicates(["doc_id", "text"]))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return pii.masked(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources at their target weights: one row for each time a document is taken."""
    return mixing.drawn_documents(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of at most 2048."""
    return packing.pack(packing.token_pieces(docs, default_tokenizer(), with_ids=True))


STAGES = [
    ("language", known_language),
    ("near-copies", one_of_each_group),
    ("personal data", without_personal_data),
    ("mix", mixed),
    ("pack", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
