"""Category encoding: positions, unknown and missing values, and columns with very many categories."""

from __future__ import annotations

import dataclasses

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.encoding import assemble_features, feature_names, fit_encoding, long_features, one_hot_long
from ledgerlens.operators.models import fit_logistic
from ledgerlens.operators.stats import correlation_matrix

SCHEMA = "k string, x double, c string, d string, y int"
ROWS = [("r1", 1.0, "Monday", "p", 0), ("r2", 2.0, "Friday", "p", 1), ("r3", 0.0, "friday", None, 0), ("r4", 4.0, None, "p", 1)]


@pytest.fixture(scope="module")
def encoding(spark):
    return fit_encoding(spark.createDataFrame(ROWS, SCHEMA), ["x", "absent"], ["c", "d", "missing"])


def test_positions_follow_binary_order_without_the_first_value(encoding):
    assert feature_names(encoding) == ["x", "c_Monday", "c_friday"]
    assert encoding.sizes == (2, 0)


@pytest.mark.parametrize("small", [True, False])
def test_long_and_vector_forms_agree(spark, encoding, small):
    encoding = dataclasses.replace(encoding, small=small)
    df = spark.createDataFrame([*ROWS, ("r5", 5.0, "Sunday", "q", 1)], SCHEMA)
    want = {"r1": [1, 1, 0], "r2": [2, 0, 0], "r3": [0, 0, 1], "r4": [4, 0, 0], "r5": [5, 0, 0]}
    assert {r["k"]: r["features"].toArray().tolist() for r in assemble_features(df, encoding, "y").collect()} == want
    cells = {(r["k"], r["position"]): r["value"] for r in long_features(df, ["k"], encoding).collect()}
    assert cells == {(k, i): v for k, row in want.items() for i, v in enumerate(row, 1)}
    ones = {(r["k"], r["feature"]) for r in one_hot_long(df, ["k"], encoding).where("value = 1").collect()}
    assert ones == {("r1", "c_Monday"), ("r3", "c_friday")}


def test_twenty_thousand_categories(spark):
    """A column with 20,000 values trains a model and gives correlations."""
    rows = spark.range(40_000).select(
        F.col("id").alias("k"), F.format_string("v%05d", F.col("id") % 20_000).alias("c"), (F.col("id") % 20_000).cast("double").alias("x"), (F.col("id") % 2).cast("int").alias("y")
    )
    encoding = fit_encoding(rows, ["x"], ["c"])
    assert encoding.sizes == (19_999,)
    model = fit_logistic(assemble_features(rows.withColumn("x", F.col("x") / 20_000), encoding, "y"), max_iter=5)
    assert model.numFeatures == 20_000
    matrix = correlation_matrix(rows, encoding)
    found = {r["col_feature"]: r["correlation"] for r in matrix.where("row_feature = 'c_v00007' and col_feature in ('c_v00007', 'c_v00008', 'x')").collect()}
    assert found["c_v00007"] == pytest.approx(1.0)
    assert found["c_v00008"] == pytest.approx(-1 / 19_999)
    assert found["x"] < 0
