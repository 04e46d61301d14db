"""Model checks: exact split, logistic fit against Newton's method, forest sanity."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.operators.encoding import assemble_features, fit_encoding
from ledgerlens.operators.forest import Forest, grow_forest
from ledgerlens.operators.models import (
    classification_report,
    fit_forest,
    fit_logistic,
    forest_importances,
    split_quotas,
    stratified_split,
)


def test_split_quotas_largest_remainder():
    assert split_quotas({0: 6, 1: 4}, 0.25) == {0: 2, 1: 1}
    assert split_quotas({0: 5}, 0.25) == {0: 2}
    with pytest.raises(ValueError):
        split_quotas({0: 9, 1: 1}, 0.25)


def test_stratified_split_exact_and_seeded(spark):
    rows = [(f"c{i}", "SE23", 1 if i < 6 else 0) for i in range(10)]
    df = spark.createDataFrame(rows, "client_id string, postcode string, y int")
    a = stratified_split(df, "y", ["client_id", "postcode"]).collect()
    b = stratified_split(df, "y", ["client_id", "postcode"]).collect()
    test = [r for r in a if r["is_test"]]
    assert len(a) == 10 and len(test) == 3
    assert sorted(r["y"] for r in test) == [0, 1, 1]
    assert sorted((r["client_id"], r["is_test"]) for r in a) == sorted((r["client_id"], r["is_test"]) for r in b)


def test_stratified_split_large(spark):
    df = spark.range(5003).select(F.col("id").cast("string").alias("k"), (F.col("id") % 3 == 0).cast("int").alias("y"))
    out = stratified_split(df, "y", ["k"])
    counts = {r["y"]: r["n"] for r in out.where("is_test").groupBy("y").agg(F.count(F.lit(1)).alias("n")).collect()}
    n1 = 1668
    t = math.ceil(0.25 * 5003)
    assert sum(counts.values()) == t
    assert counts[1] in (n1 * t // 5003, n1 * t // 5003 + 1)
    assert out.count() == 5003


def _toy(spark, n=400, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        a, b = rng.gauss(0, 1), rng.gauss(2, 3)
        cat = rng.choice(["x", "y", "z"])
        logit = 1.5 * a - 0.4 * b + (1.0 if cat == "y" else 0.0)
        label = 1 if rng.random() < 1 / (1 + math.exp(-logit)) else 0
        rows.append((f"k{i}", a, b, cat, label))
    return spark.createDataFrame(rows, "k string, a double, b double, c string, missed int")


def test_logistic_matches_newton(spark):
    df = _toy(spark)
    data = assemble_features(df, fit_encoding(df, ["a", "b"], ["c"]), "missed")
    model = fit_logistic(data)
    pdf = data.select("features", "label").collect()
    x = np.array([r.features.toArray() for r in pdf])
    y = np.array([r.label for r in pdf])
    design = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(design.shape[1])
    penalty = np.ones_like(w)
    penalty[0] = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ w))
        grad = design.T @ (p - y) + penalty * w
        hess = design.T @ (design * (p * (1 - p))[:, None]) + np.diag(penalty)
        w -= np.linalg.solve(hess, grad)
    got = np.concatenate([[model.intercept], model.coefficients.toArray()])
    assert np.abs(got - w).max() < 1e-5


def test_forest_recovers_planted_signal(spark):
    rng = random.Random(11)
    rows = [(f"k{i}", float(i % 2), rng.random(), i % 2) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, signal double, noise double, missed int")
    data = assemble_features(df, fit_encoding(df, ["signal", "noise"], []), "missed")
    model = fit_forest(data, num_trees=20)
    imp = {r["feature"]: r["importance"] for r in forest_importances(model, ["signal", "noise"]).collect()}
    assert sum(imp.values()) == pytest.approx(1.0)
    assert imp["signal"] > imp["noise"]
    pred = model.transform(data).where("prediction = label").count()
    assert pred == 300


def test_forest_branches_are_split_over_tasks_and_saved(spark, scratch_dir):
    df = _toy(spark, n=1200).repartition(3, "k")
    data = assemble_features(df, fit_encoding(df, ["a", "b"], ["c"]), "missed")
    forest = grow_forest(data, trees=15, depth=30, max_bins=128, seed=42, branch_rows=200)
    assert all(len(splits) >= 5 for splits in forest.splits.values())
    assert forest.branches.count() == sum(len(splits) + 1 for splits in forest.splits.values())
    assert forest.importances().sum() == pytest.approx(1.0)
    predicted = {r["k"]: r["prediction"] for r in forest.transform(data).collect()}
    right = sum(predicted[r["k"]] == r["missed"] for r in df.collect())
    assert len(predicted) == 1200 and right > 0.9 * 1200
    forest.save(scratch_dir + "/forest")
    again = Forest.load(spark, scratch_dir + "/forest").transform(data).collect()
    assert {r["k"]: r["prediction"] for r in again} == predicted


def test_classification_report_zero_denominators(spark):
    scored = spark.createDataFrame([(1, 1), (1, 1), (0, 1)], "y int, p int")
    rows = {r["label"]: r for r in classification_report(scored, "y", {"m": "p"}).collect()}
    assert rows["0"]["precision"] == 0.0 and rows["0"]["recall"] == 0.0 and rows["0"]["support"] == 1
    assert rows["1"]["precision"] == pytest.approx(2 / 3) and rows["1"]["recall"] == 1.0
    assert rows["accuracy"]["f1"] == pytest.approx(2 / 3) and rows["accuracy"]["support"] == 3
    assert rows["weighted avg"]["recall"] == pytest.approx(2 / 3)



@settings(max_examples=300, deadline=None)
@given(st.integers(2, 10_000), st.integers(2, 10_000), st.sampled_from([0.1, 0.2, 0.25, 0.3, 0.5]))
def test_split_quotas_are_exact_and_proportional(n0, n1, share):
    quotas = split_quotas({0: n0, 1: n1}, share)
    n = n0 + n1
    t = math.ceil(share * n)
    assert sum(quotas.values()) == t
    for label, count in ((0, n0), (1, n1)):
        assert quotas[label] in (count * t // n, count * t // n + 1)
