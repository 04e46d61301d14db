"""Jobs fail with the dataset named when an export is empty or lacks columns."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from ledgerlens.plans import exports, modelling, retention


def _folder(sf0001, scratch_dir, *, drop=None, empty=None):
    """A copy of the small exports with one column removed or one table emptied."""
    out = os.path.join(scratch_dir, "exports")
    os.makedirs(out)
    for name in ("payments", "checkout_sessions", "payment_links", "payment_refresh"):
        src = os.path.join(sf0001, f"{name}.parquet")
        dst = os.path.join(out, f"{name}.parquet")
        if drop and drop[0] == name or empty == name:
            table = pq.read_table(src)
            if drop and drop[0] == name:
                table = table.drop_columns([drop[1]])
            if empty == name:
                table = table.slice(0, 0)
            pq.write_table(table, dst)
        else:
            shutil.copy(src, dst)
    return out


def test_summary_without_refund_column(spark, sf0001, scratch_dir):
    folder = _folder(sf0001, scratch_dir, drop=("payments", "amount_refunded"))
    rows = retention.client_summary_frame(spark, folder).collect()
    assert rows and all(r["refunded_amount"] == 0.0 for r in rows)
    assert {r["outcome"] for r in rows} <= {"Active", "Cancelled"}


def test_typed_export_nulls_tokens_and_dates(spark, sf0001, scratch_dir):
    # Made-up payment rows with null tokens and bad dates for the test.
    table = pq.read_table(os.path.join(sf0001, "payments.parquet")).slice(0, 4)
    cols = table.to_pydict()
    cols["customer_id"] = ["NA", " nan", "#N/A", "cus_x"]
    cols["created_date_utc"] = ["2024-02-30 10:00:00", "2024-01-02T03:04:05", "TBC", "2024-01-02 03:04:05.5"]
    folder = os.path.join(scratch_dir, "typed")
    os.makedirs(folder)
    pq.write_table(pa.table(cols, schema=table.schema), os.path.join(folder, "payments.parquet"))
    for name in ("checkout_sessions", "payment_links"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    rows = exports.typed_payments_export(spark, folder).collect()
    assert [r["customer_id"] for r in rows] == [None, " nan", None, "cus_x"]
    assert [r["created_date_utc"] is None for r in rows] == [True, False, True, False]


def test_split_fails_for_single_row_label(spark):
    from ledgerlens.operators.models import stratified_split

    df = spark.createDataFrame([("a", 1), ("b", 1), ("c", 0)], "k string, y int")
    with pytest.raises(ValueError, match="single row"):
        stratified_split(df, "y", ["k"])
    assert modelling.KEYS == ["client_id", "postcode"]


def test_payments_only_jobs_need_only_payments(spark, sf0001, scratch_dir):
    folder = os.path.join(scratch_dir, "payments-only")
    os.makedirs(folder)
    shutil.copy(os.path.join(sf0001, "payments.parquet"), os.path.join(folder, "payments.parquet"))
    assert retention.client_summary_one_session(spark, folder).count() > 0
    assert exports.client_identity(spark, folder).count() > 0
    from ledgerlens.plans import unified

    assert unified.client_level_unified(spark, folder).count() > 0
