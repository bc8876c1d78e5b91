"""Feature designs fitted on training data and applied to any household table.

A design is a list of named terms: numeric columns taken as they are, and 0/1 indicators
for categorical levels. Levels are fitted once (one aggregate over the training table,
bounded by the level cap) and then applied as plain column expressions, so scoring a new
table never refits anything and an unseen code simply gives all-zero indicators.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.encoding import factor_levels
from ..operators.households import CATEGORICAL_COLUMNS, FULL_LEVEL_COLUMN, SCALED_COLUMNS, TERMS_37

# Most levels a categorical column may have before one-hot encoding is refused; keeps the
# level list collected to the driver model-sized.
LEVEL_CAP = 10_000

# Categorical predictors: every categorical column except the label.
PREDICTOR_CATEGORICALS = [c for c in CATEGORICAL_COLUMNS if c != "pobre"]


@dataclass
class Design:
    """Named terms: (term, source column, level or None for numeric)."""

    terms: list[tuple[str, str, object]]

    @property
    def names(self) -> list[str]:
        return [t for t, _, _ in self.terms]

    @property
    def sources(self) -> list[str]:
        return sorted({s for _, s, _ in self.terms})

    def term(self, source: str, level) -> Column:
        if level is None:
            return F.col(source).cast("double")
        return (F.col(source) == F.lit(level)).cast("double")

    def columns(self) -> list[Column]:
        return [self.term(s, lvl).alias(t) for t, s, lvl in self.terms]

    def complete(self) -> Column:
        """True when every source column holds a usable value (not NULL, not NaN)."""
        numeric = {s for _, s, lvl in self.terms if lvl is None}
        cond = F.lit(True)
        for s in self.sources:
            cond = cond & F.col(s).isNotNull()
            if s in numeric:
                cond = cond & ~F.isnan(F.col(s).cast("double"))
        return cond

    def vector(self) -> Column:
        """Dense MLlib feature vector of the terms (use on complete rows)."""
        from pyspark.ml.functions import array_to_vector

        return array_to_vector(F.array(*[self.term(s, lvl) for _, s, lvl in self.terms]))

    def with_features(self, df: DataFrame, keep: list[str], name: str = "features") -> DataFrame:
        """Complete rows with the listed columns kept and the feature vector added."""
        return df.where(self.complete()).select(*keep, self.vector().alias(name))


def fit_tree_design(prepared: DataFrame, numeric: list[str] = SCALED_COLUMNS,
                    categorical: list[str] = PREDICTOR_CATEGORICALS) -> Design:
    """Scaled numeric columns plus indicators of every categorical level but the first.

    ``clase`` keeps all of its levels, as in the linear designs.
    """
    counts = factor_levels(prepared, categorical).groupBy("column_name").count().collect()
    too_many = [r["column_name"] for r in counts if r["count"] > LEVEL_CAP]
    if too_many:
        raise ValueError(f"columns with more than {LEVEL_CAP} levels cannot be one-hot encoded: {too_many}")
    levels = factor_levels(prepared, categorical).select("column_name", "level", "level_index").collect()
    types = {f.name: f.dataType.simpleString() for f in prepared.schema.fields}
    by_col: dict[str, list[tuple[int, str]]] = {}
    for r in levels:
        by_col.setdefault(r["column_name"], []).append((r["level_index"], r["level"]))
    terms: list[tuple[str, str, object]] = [(c, c, None) for c in numeric]
    for c in categorical:
        ordered = [lvl for _, lvl in sorted(by_col.get(c, []))]
        keep = ordered if c == FULL_LEVEL_COLUMN else ordered[1:]
        for lvl in keep:
            value = int(lvl) if types[c] in ("int", "bigint") else lvl
            terms.append((f"{c}{lvl}", c, value))
    return Design(terms)


LINEAR_DESIGN = Design(list(TERMS_37))
