"""Saved results and models: the run can be read back, and saved models score without fitting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import modelling, refresh, retention, run, saved_models, unified
from ledgerlens.operators.models import fit_logistic

from test_reference_sql import normalise


def _rows(df):
    return sorted((tuple(normalise(x) for x in r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def counts(spark, sf0001):
    return {r["result"]: r["row_count"] for r in run.saved_run_results(spark, sf0001).collect()}


def test_every_result_can_be_read_back(spark, sf0001, counts):
    assert len(counts) == 14
    for name, n in counts.items():
        assert run.saved_result(spark, sf0001, name).count() == n > 0
    same = {
        "client_retention_summary": retention.client_retention_summary, "build_model_dataset": retention.build_model_dataset,
        "stratified_test_split": modelling.stratified_test_split, "client_level_unified": unified.client_level_unified,
        "postcode_missed_chi_square": retention.postcode_missed_chi_square, "transaction_quality_top10": unified.transaction_quality_top10,
        "load_unified_payments": unified.load_unified_payments, "unified_correlation_matrix": unified.unified_correlation_matrix,
    }
    for name, job in same.items():
        saved, fresh = run.saved_result(spark, sf0001, name), job(spark, sf0001)
        assert saved.columns == fresh.columns and _rows(saved) == _rows(fresh), name
    with pytest.raises(KeyError):
        run.saved_result(spark, sf0001, "nothing")


def test_saved_models_give_the_saved_scores(spark, sf0001, counts):
    dataset, split = (run.saved_result(spark, sf0001, name) for name in ("build_model_dataset", "stratified_test_split"))
    rows = dataset.join(split.where("is_test").select("client_id", "postcode"), ["client_id", "postcode"])
    again = run.saved_run_models(spark, sf0001).score(rows)
    assert _rows(again) == _rows(run.saved_result(spark, sf0001, "score_test_clients"))


def test_clients_are_scored_with_models_fitted_before_the_refresh(spark, sf0001, monkeypatch):
    scored = saved_models.score_refreshed_clients(spark, sf0001)
    first = _rows(scored)
    monkeypatch.setattr(saved_models, "fit_logistic", lambda rows: pytest.fail("fitted again"))
    assert _rows(saved_models.score_refreshed_clients(spark, sf0001)) == first
    summary = refresh.refreshed_client_summary(spark, sf0001)
    labels = {(r["client_id"], r["postcode"]): r["missed_payment"] for r in summary.where("lifetime_months is not null").collect()}
    assert {(r["client_id"], r["postcode"]): r["missed_payment"] for r in scored.collect()} == labels
    # The same probabilities from the coefficients of a fit on all rows before the refresh.
    inputs = modelling.model_inputs(spark, sf0001)
    weights = fit_logistic(modelling.training_rows(inputs.kept, inputs.encoding))
    row = scored.where(F.col("lr_probability").isNotNull()).first()
    data = modelling.assemble_features(saved_models.refreshed_model_rows(spark, sf0001), inputs.encoding, "missed_payment")
    features = data.where((F.col("client_id") == row["client_id"]) & (F.col("postcode") == row["postcode"])).first()["features"]
    assert weights.predictProbability(features)[1] == pytest.approx(row["lr_probability"], abs=1e-6)


def test_absent_features_are_skipped(spark):
    rows = [(f"c{i}", "SE23", i % 3 + 1, ["a", "b", "c"][i % 3], int(i % 3 == 0)) for i in range(60)]
    inputs = modelling.inputs_from_rows(spark.createDataFrame(rows, "client_id string, postcode string, payments_count long, class_day string, missed_payment int"))
    assert (inputs.encoding.numeric, inputs.encoding.sizes) == (("payments_count",), (0, 2))
    models = modelling.train_from_inputs(inputs, forest=False)
    assert models.logistic.numFeatures == 3


def test_reading_before_any_run_fails(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        run.saved_result(spark, scratch_dir, "client_retention_summary")
