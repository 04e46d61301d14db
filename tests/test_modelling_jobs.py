"""The modelling jobs over the small exports: sizes, layouts and consistency."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import modelling, retention


@pytest.fixture(scope="module")
def model_rows(spark, sf0001):
    return retention.build_model_dataset(spark, sf0001).collect()


def test_split_sizes_follow_class_shares(spark, sf0001, model_rows):
    split = modelling.stratified_test_split(spark, sf0001).collect()
    complete = [r for r in model_rows if all(r[c] is not None for c in ("payments_count", "lifetime_months", "monthly_payment"))]
    assert len(split) == len(complete)
    n = len(split)
    t = math.ceil(0.25 * n)
    assert sum(r["is_test"] for r in split) == t
    for label in (0, 1):
        n_c = sum(r["missed_payment"] == label for r in split)
        got = sum(r["is_test"] and r["missed_payment"] == label for r in split)
        assert got in (n_c * t // n, n_c * t // n + 1)
    again = modelling.stratified_test_split(spark, sf0001).collect()
    assert sorted(map(tuple, split)) == sorted(map(tuple, again))


def test_encoding_layout(spark, sf0001, model_rows):
    one_hot = modelling.one_hot_client_categories(spark, sf0001)
    features = sorted({r["feature"] for r in one_hot.select("feature").distinct().collect()})
    assert one_hot.count() == len(model_rows) * len(features)
    per_column = one_hot.withColumn("col", F.regexp_extract("feature", r"^(postcode|class_day|class_time|class_type)_", 1))
    worst = per_column.groupBy("client_id", "postcode", "col").agg(F.sum("value").alias("s")).agg(F.max("s")).first()[0]
    assert worst <= 1
    matrix = modelling.model_feature_matrix(spark, sf0001)
    positions = sorted({(r["position"], r["feature"]) for r in matrix.select("position", "feature").distinct().collect()})
    assert [p for p, _ in positions] == list(range(1, len(positions) + 1))
    assert [f for _, f in positions[:3]] == ["payments_count", "lifetime_months", "monthly_payment"]
    assert {f for _, f in positions[3:]} == set(features)


def test_logistic_report_layout(spark, sf0001):
    coefs = modelling.logistic_missed_payment(spark, sf0001).collect()
    assert "intercept" in {r["feature"] for r in coefs}
    ordered = sorted(coefs, key=lambda r: r["rank"])
    assert [r["rank"] for r in ordered] == list(range(1, len(coefs) + 1))
    assert all(a["coefficient"] >= b["coefficient"] for a, b in zip(ordered, ordered[1:]))
    assert all(r["odds_ratio"] == pytest.approx(math.exp(r["coefficient"])) for r in coefs)


def test_forest_outputs_agree(spark, sf0001):
    importance = {r["feature"]: r["importance"] for r in modelling.forest_feature_importance(spark, sf0001).collect()}
    assert sum(importance.values()) == pytest.approx(1.0)
    top = modelling.top10_forest_features(spark, sf0001).collect()
    assert [r["rank"] for r in top] == list(range(1, min(10, len(importance)) + 1))
    for r in top:
        assert r["importance"] == importance[r["feature"]]
    best = sorted(importance.items(), key=lambda kv: (-kv[1], kv[0]))[: len(top)]
    assert [r["feature"] for r in top] == [f for f, _ in best]


def test_scores_and_report_cover_test_rows(spark, sf0001):
    split = modelling.stratified_test_split(spark, sf0001)
    test_keys = {(r["client_id"], r["postcode"]) for r in split.where("is_test").collect()}
    scored = modelling.score_test_clients(spark, sf0001).collect()
    assert {(r["client_id"], r["postcode"]) for r in scored} == test_keys
    assert all(r["lr_prediction"] == int(r["lr_probability"] >= 0.5) for r in scored)
    report = modelling.missed_payment_classification_report(spark, sf0001).collect()
    for model in ("logistic", "random_forest"):
        rows = {r["label"]: r for r in report if r["model"] == model}
        assert rows["accuracy"]["support"] == len(test_keys)
        assert sum(rows[c]["support"] for c in rows if c in ("0", "1")) == len(test_keys)
