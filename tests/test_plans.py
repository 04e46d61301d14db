"""Plan properties: no Python in the data path, pruned scans, partition invariance."""

from __future__ import annotations

import pytest

from ledgerlens.plans import exports, primary, retention, unified


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        retention.client_summary_frame,
        retention.model_dataset_frame,
        unified.client_level_frame,
        exports.link_payment_totals,
        exports.fill_checkout_summary_by_customer,
    ],
)
def test_no_python_udfs(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert marker not in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = _plan(retention.client_summary_one_session(spark, sf0001))
    scan = [line for line in plan.splitlines() if "payments.parquet" in line and "ReadSchema" in line]
    assert scan
    read_schema = scan[0].split("ReadSchema:")[1]
    assert "seller_message" not in read_schema and "card_fingerprint" not in read_schema
    assert "amount" in read_schema and "card_address_zip" in read_schema


def test_same_result_after_repartition(spark, sf0001):
    from ledgerlens.operators.retention import build_client_summary

    payments, checkout, links = primary.load_clean_tables(spark, sf0001)
    base = build_client_summary(primary.build_transactions(payments, checkout, links))
    shuffled = build_client_summary(primary.build_transactions(payments.repartition(7), checkout.repartition(3), links))
    assert sorted(map(tuple, base.collect())) == sorted(map(tuple, shuffled.collect()))


def test_job_registry_names_every_job():
    from ledgerlens.jobs import JOBS

    assert len(JOBS) >= 61
    assert all(callable(f) for f in JOBS.values())


def test_command_line_runs_a_job(spark, sf0001, scratch_dir, capsys):
    import os

    from ledgerlens.__main__ import main

    assert main(["churn_by_postcode", sf0001, "--show", "2"]) == 0
    assert "postcode" in capsys.readouterr().out
    out = os.path.join(scratch_dir, "churn")
    assert main(["churn_by_postcode", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_export_order_survives_repartition(spark, sf0001):
    from ledgerlens.operators.retention import build_customer_rollup
    from ledgerlens.plans.unified import build_unified_payments
    from ledgerlens.sources.exports import read_export

    raw = read_export(spark, sf0001, "payments", with_position=True)
    base = build_customer_rollup(build_unified_payments(raw))
    shuffled = build_customer_rollup(build_unified_payments(raw.repartition(5, "amount").sortWithinPartitions("id")))
    assert sorted(map(tuple, base.collect()), key=repr) == sorted(map(tuple, shuffled.collect()), key=repr)
