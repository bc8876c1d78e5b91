"""Preparation of the labelled household table for modelling, and its column sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.ingest import clean_households

# Ratio columns that are NULL (or NaN) when their denominator is empty; they are filled with 0.
RATIO_COLUMNS = ["prop_ocupados_pet", "prop_desocupados_pet", "prop_cotiza", "prop_ninis"]

# Numeric predictors standardized with training statistics.
SCALED_COLUMNS = [
    "prop_ocupados_pet", "prop_desocupados_pet", "prop_cotiza", "prop_ninis", "p5000", "p5010",
    "num_mujeres", "p6040", "age2", "horas_hogar", "horas_reales", "num_ocu_hogar", "num_des_hogar",
    "prop_mujeres_total", "ppc", "valor_arriendo", "anos_educ_promedio", "ninis",
]

# Categorical columns, in encoding order; the first keeps an indicator for every level.
CATEGORICAL_COLUMNS = [
    "pobre", "clase", "dominio", "p5090", "depto", "jefe_mujer", "p6090", "jefe_cotiza", "relab_jefe",
    "max_edu_lev_h", "max_empl", "relab1", "relab2", "relab3", "educ1", "educ2", "educ3", "hijos",
    "pareja", "nietos", "otros_parientes", "no_parientes", "emp_pen", "recibe_arriendos",
]
# The label is listed first among the categoricals, but clase is the first predictor factor
# and so the one that keeps all of its levels.
FULL_LEVEL_COLUMN = "clase"

# The 37-term predictor set: (term name, source column, level or None for a numeric column).
TERMS_37: list[tuple[str, str, int | None]] = (
    [("p6040", "p6040", None), ("age2", "age2", None), ("jefe_mujer1", "jefe_mujer", 1)]
    + [(f"relab1{k}", "relab1", k) for k in range(2, 13)]
    + [("recibe_arriendos1", "recibe_arriendos", 1)]
    + [(f"p5090{k}", "p5090", k) for k in range(2, 7)]
    + [("clase2", "clase", 2)]
    + [(f"relab2{k}", "relab2", k) for k in range(2, 14)]
    + [("prop_cotiza", "prop_cotiza", None), ("prop_desocupados_pet", "prop_desocupados_pet", None),
       ("horas_hogar", "horas_hogar", None), ("anos_educ_promedio", "anos_educ_promedio", None)]
)
TERM_NAMES_37 = [t for t, _, _ in TERMS_37]

# Products of the female-head indicator with age, age squared and the job-type dummies.
SELECTED_INTERACTIONS: list[tuple[str, str, str]] = (
    [("p6040:jefe_mujer1", "p6040", "jefe_mujer1"), ("age2:jefe_mujer1", "age2", "jefe_mujer1")]
    + [(f"jefe_mujer1:relab1{k}", "jefe_mujer1", f"relab1{k}") for k in range(2, 13)]
)

def _levels(column: str, first: int, last: int) -> list[tuple[str, str, int]]:
    return [(f"{column}{k}", column, k) for k in range(first, last + 1)]


def _numbers(*columns: str) -> list[tuple[str, str, None]]:
    return [(c, c, None) for c in columns]


# Four predictor sets for income models: who heads the household and how it works, then its education and
# employers, or its home and secondary jobs, or both.
_HEAD = (_numbers("p6040", "age2") + _levels("jefe_mujer", 1, 1) + _levels("relab1", 2, 12)
         + _numbers("prop_cotiza", "prop_desocupados_pet", "horas_hogar"))
_EDUCATION = _levels("max_edu_lev_h", 2, 6) + _levels("max_empl", 1, 9)
_HOME = _levels("recibe_arriendos", 1, 1) + _levels("p5090", 2, 6) + _levels("clase", 2, 2) + _levels("relab2", 2, 13)
PREDICTOR_SETS = [
    _HEAD + _EDUCATION + _HOME,
    _HEAD + _EDUCATION,
    _HEAD + _EDUCATION + _numbers("prop_ninis"),
    _HEAD + _HOME + _numbers("anos_educ_promedio"),
]

CAPITAL = "BOGOTA"


def prepare_households(households: DataFrame, excluded_domain: str = CAPITAL) -> DataFrame:
    """Prepared households: repeats once, the capital removed, ratios filled, log income added.

    Only the exact ``dominio`` value is removed (a NULL area is kept). NaN and NULL in the
    four ratio columns become 0; ``log_ingtot = ln(ingtotugarr + 1)``, so zero income gives 0.
    """
    # Rows that share an id are exact copies, so the area filter can run before the
    # de-duplication shuffle (and reach the scan) without changing the result.
    kept = clean_households(households.where(~F.col("dominio").eqNullSafe(F.lit(excluded_domain))))
    filled = kept.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in RATIO_COLUMNS})
    return filled.withColumn("log_ingtot", F.log1p("ingtotugarr"))


def term_column(source: str, level: int | None):
    """Value of one design term: the numeric column itself, or a 0/1 indicator for a level.

    A NULL source gives NULL, so rows with missing values can be dropped explicitly.
    """
    if level is None:
        return F.col(source).cast("double")
    return (F.col(source) == F.lit(level)).cast("double")


def with_terms(df: DataFrame, terms=TERMS_37, interactions=()) -> DataFrame:
    """Add the named design terms (and optional product terms) as double columns."""
    out = df.withColumns({name: term_column(src, lvl) for name, src, lvl in terms})
    if interactions:
        out = out.withColumns({name: F.col(a) * F.col(b) for name, a, b in interactions})
    return out
