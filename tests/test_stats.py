"""Correlation matrix and chi-square test."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from ledgerlens.operators.encoding import fit_encoding
from ledgerlens.operators.stats import chi2_survival, chi_square_test, correlation_matrix


def _corr(matrix, a, b):
    return {(r["row_feature"], r["col_feature"]): r["correlation"] for r in matrix.collect()}[(a, b)]


def test_pairwise_complete_correlation(spark):
    rows = [(1.0, 1.0, 5.0), (2.0, 5.0, 5.0), (None, 9.0, 5.0), (4.0, 3.0, 5.0), (7.0, None, 5.0)]
    df = spark.createDataFrame(rows, "x double, y double, k double")
    m = correlation_matrix(df, fit_encoding(df, ["x", "y", "k"], []))
    assert round(_corr(m, "x", "y"), 6) == 0.327327
    assert _corr(m, "x", "k") is None


def _pearson(a, b):
    pairs = [(x, y) for x, y in zip(a, b) if x is not None and y is not None]
    if len(pairs) < 2:
        return None
    xs, ys = np.array([p[0] for p in pairs], float), np.array([p[1] for p in pairs], float)
    if xs.std() == 0 or ys.std() == 0:
        return None
    return float(np.corrcoef(xs, ys)[0, 1])


def test_correlation_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(300):
        x = rng.gauss(0, 1) if rng.random() > 0.1 else None
        y = (x or 0) * 0.5 + rng.gauss(0, 1) if rng.random() > 0.1 else None
        c = rng.choice(["a", "b", "c", None])
        d = rng.choice(["p", "q"])
        rows.append((x, y, c, d))
    df = spark.createDataFrame(rows, "x double, y double, c string, d string")
    found = correlation_matrix(df, fit_encoding(df, ["x", "y"], ["c", "d"])).collect()
    m = {(r["row_feature"], r["col_feature"]): r["correlation"] for r in found}
    assert {(r["row_pos"], r["row_feature"]) for r in found} == set(enumerate(["x", "y", "c_b", "c_c", "d_q"], 1))
    cols = {"x": [r[0] for r in rows], "y": [r[1] for r in rows]}
    for place, c, v in ((2, "c", "b"), (2, "c", "c"), (3, "d", "q")):
        cols[f"{c}_{v}"] = [float(r[place] == v) for r in rows]
    assert len(m) == len(cols) ** 2
    for a in cols:
        for b in cols:
            want, got = _pearson(cols[a], cols[b]), m[(a, b)]
            if want is None:
                assert got is None, (a, b)
            else:
                assert got == pytest.approx(want, abs=1e-9), (a, b)


def test_chi_square_with_yates(spark):
    rows = [("r1", 0)] * 10 + [("r1", 1)] * 20 + [("r2", 0)] * 30 + [("r2", 1)] * 40
    out = chi_square_test(spark.createDataFrame(rows, "p string, m int"), "p", "m").collect()
    expected = {(r["p"], r["m"]): r["expected"] for r in out}
    assert expected == {("r1", 0): 12.0, ("r1", 1): 18.0, ("r2", 0): 28.0, ("r2", 1): 42.0}
    assert out[0]["dof"] == 1
    assert round(out[0]["chi2"], 6) == 0.446429
    assert round(out[0]["p_value"], 6) == 0.504036


def test_chi_square_single_label(spark):
    out = chi_square_test(spark.createDataFrame([("a", 1), ("b", 1)], "p string, m int"), "p", "m").collect()
    assert all(r["dof"] == 0 and r["chi2"] == 0 and r["p_value"] == 1.0 for r in out)


@pytest.mark.parametrize("dof,critical", [(1, 3.841459), (2, 5.991465), (3, 7.814728), (4, 9.487729), (5, 11.070498), (17, 27.587112)])
def test_chi2_survival_at_critical_values(dof, critical):
    assert chi2_survival(critical, dof) == pytest.approx(0.05, abs=1e-6)
    assert chi2_survival(0.0, dof) == 1.0
    assert math.isclose(chi2_survival(1000.0, dof), 0.0, abs_tol=1e-12)


def test_customer_correlation_matches_pandas(spark, sf001):
    import pandas as pd

    from ledgerlens.plans import unified

    rollup = unified.client_level_frame(spark, sf001).toPandas()
    numeric = ["payments_count", "lifetime_months", "total_amount_paid", "monthly_payment"]
    frame = rollup[numeric].astype(float)
    for c in ["postcode_outward", "class_day", "class_time", "class_type"]:
        values = sorted(rollup[c].dropna().unique(), key=lambda s: s.encode("utf-8"))
        for v in values[1:]:
            frame[f"{c}_{v}"] = (rollup[c] == v).astype(float)
    want = frame.corr(method="pearson", min_periods=2)
    got = unified.unified_correlation_matrix(spark, sf001).collect()
    assert len(got) == want.size
    for r in got:
        w = want.loc[r["row_feature"], r["col_feature"]]
        if pd.isna(w):
            assert r["correlation"] is None
        else:
            assert r["correlation"] == pytest.approx(w, abs=1e-9)


def test_chi_square_of_a_large_table(spark):
    rows = spark.range(1_100).selectExpr("id as a", "id as b")
    out = chi_square_test(rows, "a", "b")
    first = out.first()
    # Every value pairs with itself only, so chi2 is n * (categories - 1).
    assert out.count() == 1_100**2 and first["dof"] == 1_099**2
    assert abs(first["chi2"] - 1_100 * 1_099) < 1e-3
