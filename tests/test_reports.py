"""Reports around household models, CSV ingest and word models by posting activity."""

import math

import numpy as np
import pytest

from sondeo.operators import metrics
from sondeo.plans import household_reports as R
from sondeo.sources.ingest import ingest_score_csv
from sondeo.sources.tables import SCORE_SCHEMA, read_table, write_csv_table


def test_guessing_tests(spark):
    rows = spark.createDataFrame([("a", 3, 4, 12, 1), ("b", 0, 0, 0, 0), ("c", 5, 2, 5, 2), ("d", 4, 0, 0, 0)],
                                 "sample string, tp long, fp long, tn long, fn long")
    got = {r["sample"]: tuple(r)[5:] for r in metrics.guessing_tests(rows, ["sample"]).collect()}
    assert got["a"] == pytest.approx((0.75, 0.8, 0.804208, 0.371093, 0.2, 0.15, 0.35), abs=1e-6)
    assert got["b"] == (None,) * 7
    assert got["c"][3] == 1.0
    assert got["d"][2:4] == (1.0, None)


def test_csv_keeps_every_value(spark, scratch):
    # Made-up households with awkward text, ids that look like numbers and missing values.
    def row(id_, dominio, lp, clase):
        return tuple({"id": id_, "dominio": dominio, "lp": lp, "clase": clase}.get(n) for n in SCORE_SCHEMA.names)

    rows = [row("007", " a, \"b\"\nc\r\nd ", 0.1 + 0.2, 1), row("12e4", "", float("nan"), None), row("x", None, 1e-300, 99),
            row("y", "\ttab\\", None, 2), row("y", "\ttab\\", None, 2)]
    table = spark.createDataFrame(rows, SCORE_SCHEMA)
    write_csv_table(table.select(*reversed(SCORE_SCHEMA.names)).coalesce(1), f"{scratch}/in.csv")
    got = ingest_score_csv(spark, f"{scratch}/in.csv", f"{scratch}/out.parquet")
    assert got.schema == SCORE_SCHEMA
    want = {r[0]: tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows}
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == [want[k] for k in sorted(want)]


def test_score_audit(spark, sf0001):
    rows = {r["column_name"]: r for r in R.household_score_audit(spark, sf0001).collect()}
    score = read_table(spark, sf0001, "households_score").toPandas()
    known = read_table(spark, sf0001, "households").where("dominio is null or dominio <> 'BOGOTA'").toPandas()
    assert len(rows) == 41 and {r["n"] for r in rows.values()} == {len(score)}
    for c in ("dominio", "relab1"):
        present = score[c].dropna()
        assert (rows[c]["n_missing"], rows[c]["n_unseen"]) == (score[c].isna().sum(), (~present.isin(known[c].dropna())).sum())
    for c in ("p6040", "valor_arriendo"):
        assert rows[c]["n_missing"] == score[c].isna().sum()
        assert rows[c]["n_unseen"] == ((score[c] < known[c].min()) | (score[c] > known[c].max())).sum()
