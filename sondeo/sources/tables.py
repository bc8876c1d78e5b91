"""Declared schemas and readers for the survey and post tables.

Every reader takes the folder that holds ``<table>.parquet`` (or CSV) files and returns a
lazily planned DataFrame, so Catalyst can push filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT, _DBL, _STR = T.IntegerType(), T.DoubleType(), T.StringType()

# Column names and types of the labelled household table, in stored order.
HOUSEHOLD_COLUMNS: list[tuple[str, T.DataType]] = [
    ("id", _STR), ("pobre", _INT), ("ingtotugarr", _DBL), ("clase", _INT), ("dominio", _STR),
    ("depto", _INT), ("p5000", _DBL), ("p5010", _DBL), ("p5090", _INT), ("p5100", _DBL),
    ("valor_arriendo", _DBL), ("npersug", _INT), ("lp", _DBL), ("num_mujeres", _DBL),
    ("prop_mujeres_total", _DBL), ("p6040", _DBL), ("age2", _DBL), ("p6090", _INT),
    ("jefe_mujer", _INT), ("jefe_cotiza", _INT), ("relab_jefe", _INT), ("relab1", _INT),
    ("relab2", _INT), ("relab3", _INT), ("max_edu_lev_h", _INT), ("max_empl", _INT),
    ("educ1", _INT), ("educ2", _INT), ("educ3", _INT), ("hijos", _INT), ("pareja", _INT),
    ("nietos", _INT), ("otros_parientes", _INT), ("no_parientes", _INT), ("emp_pen", _INT),
    ("recibe_arriendos", _INT), ("prop_ocupados_pet", _DBL), ("prop_desocupados_pet", _DBL),
    ("prop_cotiza", _DBL), ("prop_ninis", _DBL), ("horas_hogar", _DBL), ("horas_reales", _DBL),
    ("num_ocu_hogar", _DBL), ("num_des_hogar", _DBL), ("ppc", _DBL), ("anos_educ_promedio", _DBL),
    ("ninis", _DBL), ("cant_cotiza_recibe", _DBL),
]

HOUSEHOLD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in HOUSEHOLD_COLUMNS])
# The households to score carry neither the label nor the income.
SCORE_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in HOUSEHOLD_COLUMNS if n not in ("pobre", "ingtotugarr")]
)
TEMPLATE_SCHEMA = T.StructType(
    [T.StructField("id", _STR), T.StructField("classification_model", _INT), T.StructField("regression_model", _INT)]
)
POST_SCHEMA = T.StructType([T.StructField("id", _STR), T.StructField("name", _STR), T.StructField("text", _STR)])
LEXICON_SCHEMA = T.StructType([T.StructField("word", _STR), T.StructField("lemma", _STR)])
STOPWORD_SCHEMA = T.StructType([T.StructField("word", _STR), T.StructField("lang", _STR)])

SCHEMAS: dict[str, T.StructType] = {
    "households": HOUSEHOLD_SCHEMA,
    "households_score": SCORE_SCHEMA,
    "submission_template": TEMPLATE_SCHEMA,
    "posts": POST_SCHEMA,
    "lemma_lexicon": LEXICON_SCHEMA,
    "stopwords": STOPWORD_SCHEMA,
}


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema when one is known."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with the schema stored in its files (column names exactly as stored)."""
    return spark.read.parquet(table_path(folder, name))


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   multiline_text: bool = False) -> DataFrame:
    """Read a CSV with a header; ``NA`` is missing and quoted text may span lines.

    With a schema the types are declared and the header says which column is which, in any
    order; a value of another type is an error. Without one the types are inferred, which
    costs an extra pass and should stay out of production jobs.
    """
    reader = (spark.read.option("header", True).option("nullValue", "NA")
              .option("escape", '"').option("multiLine", multiline_text))
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    names = reader.csv(path).columns
    if sorted(names) != sorted(schema.names):
        raise ValueError(f"columns differ from the schema: {sorted(set(names) ^ set(schema.names))}")
    declared = T.StructType([schema[n] for n in names])
    reader = reader.option("enforceSchema", False).option("mode", "FAILFAST")
    return reader.schema(declared).csv(path).select(*schema.names)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a CSV with a header, ``NA`` for missing values and quoted text, blanks at its edges included."""
    (df.write.option("header", True).option("nullValue", "NA").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every double column (Spark orders NaN above every number)."""
    exprs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            exprs.append(F.when(F.isnan(f.name), F.lit(None)).otherwise(F.col(f.name)).alias(f.name))
        else:
            exprs.append(F.col(f.name))
    return df.select(*exprs)
