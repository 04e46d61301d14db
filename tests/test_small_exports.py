"""Every main job over one tiny set of exports, with results worked out by hand.

Ann pays twice on a link where she opened two checkout sessions, Ben's only
payment is partly refunded, and a guest leaves no usable details.  All are made up.
"""

from __future__ import annotations

import datetime
import os
from decimal import Decimal

import pytest

from ledgerlens.operators.cleaning import drop_listed_columns
from ledgerlens.operators.reports import lower_triangle
from ledgerlens.plans import exports, modelling, primary, retention, run, unified
from ledgerlens.sources.exports import CHECKOUT_SESSIONS_SCHEMA, PAYMENT_LINKS_SCHEMA, PAYMENTS_SCHEMA

PAYMENTS = [
    {"id": "p1", "created_date_utc": "2024-01-05 10:00:00", "amount": Decimal(10), "customer_id": "cus_1", "customer_email": "ann@x.test", "customer_name": "Ann",
     "card_address_zip": "SE23 1AB", "payment_link_id": "l1", "line_item_summary": "ASC Monday 6pm", "utm_source": "mail"},
    {"id": "p2", "created_date_utc": "2024-02-04 10:00:00", "amount": Decimal(20), "customer_id": " cus_1", "customer_email": " ANN@x.test ", "customer_name": None,
     "card_address_zip": "se23 1ab", "payment_link_id": "l1", "line_item_summary": "Tuesday 4pm", "checkout_line_item_summary": "ASC Tuesday 4pm"},
    {"id": "p3", "created_date_utc": "2024-03-01 10:00:00", "amount": Decimal(30), "amount_refunded": Decimal(5), "customer_id": "cus_2", "customer_email": "ben@x.test",
     "card_address_zip": "SE22 8AA", "payment_link_id": "l9", "line_item_summary": "Holiday camp"},
    {"id": "p4", "created_date_utc": "TBC", "amount": Decimal(1), "customer_email": "nan", "card_address_zip": "n/a"},
]
SESSIONS = [
    {"id": "s1", "created_utc": datetime.datetime(2024, 1, 5, 9, 55), "customer_email": "Ann@x.test", "payment_link_id": "l1"},
    {"id": "s2", "created_utc": datetime.datetime(2024, 2, 4, 9, 58), "customer_email": "ann@x.test", "payment_link_id": "l1"},
    {"id": "s2", "created_utc": datetime.datetime(2024, 2, 4, 9, 58), "customer_email": "ann@x.test", "payment_link_id": "l1"},
]
LINKS = [{"id": "l1", "name": "Monday class", "active": True}]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("small"))
    tables = {"payments": (PAYMENTS, PAYMENTS_SCHEMA), "checkout_sessions": (SESSIONS, CHECKOUT_SESSIONS_SCHEMA), "payment_links": (LINKS, PAYMENT_LINKS_SCHEMA)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema).coalesce(1).write.parquet(os.path.join(path, f"{name}.parquet"))
    return path


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_cleaned_payments(spark, folder):
    found = rows(primary.load_primary_exports(spark, folder), "id", "client_id", "customer_email", "created_date_utc")
    assert found == [
        ("p1", "ann@x.test", "ann@x.test", datetime.datetime(2024, 1, 5, 10)), ("p2", "ann@x.test", "ann@x.test", datetime.datetime(2024, 2, 4, 10)),
        ("p3", "ben@x.test", "ben@x.test", datetime.datetime(2024, 3, 1, 10)), ("p4", None, None, None),
    ]


def test_links_are_attached_to_payments(spark, folder):
    assert rows(exports.join_payment_links(spark, folder), "id", "link_name") == [("p1", "Monday class"), ("p2", "Monday class"), ("p3", None), ("p4", None)]


def test_transactions_repeat_per_session(spark, folder):
    found = rows(primary.build_transaction_dataset(spark, folder), "id", "postcode", "class_day")
    assert found == [("p1", "SE23", "Monday")] * 2 + [("p2", "SE23", "Tuesday")] * 2 + [("p3", "SE22", None), ("p4", None, None)]


def test_model_rows(spark, folder):
    columns = ["client_id", "payments_count", "total_amount_paid", "refunded_amount", "lifetime_months", "outcome", "missed_payment", "monthly_payment", "class_day", "class_type"]
    assert rows(retention.build_model_dataset(spark, folder), *columns) == [
        ("ann@x.test", 4, 60.0, 0.0, 1.0, "Cancelled", 0, 15.0, "Monday", "ASC"), ("ben@x.test", 1, 30.0, 5.0, 0.0, "Refunded", 1, 30.0, None, "ACD"),
    ]


def test_unified_payments_and_rollup(spark, folder):
    payments = rows(unified.load_unified_payments(spark, folder), "id", "customer_id", "checkout_line_item_summary", "class_day")
    assert payments == [("p1", "cus_1", "ASC Tuesday 4pm", "Tuesday"), ("p2", "cus_1", "ASC Tuesday 4pm", "Tuesday"), ("p3", "cus_2", None, None), ("p4", None, None, None)]
    rollup = rows(unified.client_level_unified(spark, folder), "customer_id", "payments_count", "monthly_payment", "postcode_outward", "class_day", "lifetime_months")
    assert rollup == [("cus_1", 2, 15.0, "SE23", "Tuesday", 1.0), ("cus_2", 1, 30.0, "SE22", None, 0.0), (None, 1, 1.0, None, None, None)]


def test_reports(spark, folder):
    assert rows(retention.churn_by_postcode(spark, folder), "postcode", "active", "cancelled", "refunded") == [("SE22", 0, 0, 1), ("SE23", 0, 1, 0)]
    assert rows(retention.repeat_customer_geography(spark, folder), "rank", "postcode", "mean_payments_count") == [(1, "SE23", 4.0), (2, "SE22", 1.0)]
    assert rows(retention.lifetime_vs_spend(spark, folder), "client_id", "lifetime_months", "total_amount_paid") == [("ann@x.test", 1.0, 60.0)]


def test_lower_triangle_keeps_each_pair_once(spark):
    cells = [(a, b, i + j / 10, i, j) for i, a in enumerate("xyz", 1) for j, b in enumerate("xyz", 1)]
    matrix = spark.createDataFrame(cells, "row_feature string, col_feature string, correlation double, row_pos int, col_pos int")
    assert rows(lower_triangle(matrix), "row_feature", "col_feature") == [("y", "x"), ("z", "x"), ("z", "y")]


def test_correlation_lower_triangle_job(spark, sf0001):
    pairs = {tuple(p) for p in rows(unified.correlation_lower_triangle(spark, sf0001), "row_feature", "col_feature")}
    full = {tuple(p) for p in rows(unified.unified_correlation_matrix(spark, sf0001), "row_feature", "col_feature")}
    assert len(pairs) == (len(full) - len({a for a, _ in full})) // 2 and all((b, a) not in pairs for a, b in pairs)


def test_unwanted_columns_go(spark, folder):
    table = spark.createDataFrame([(1, 2, 3)], "a int, `b.c` int, d int")
    assert drop_listed_columns(table, ["b.c", "d", "absent"]).columns == ["a"]
    left = {r["column"]: r["position"] for r in exports.drop_removable_columns(spark, folder).collect()}
    assert left["id"] == 1 and not {"utm_source", "payment_link_id", "disputed_amount"} & set(left)


def test_header_report(spark, folder):
    report = rows(exports.trim_column_names(spark, folder), *exports.trim_column_names(spark, folder).columns)
    assert len(report) == len(PAYMENTS_SCHEMA) + len(CHECKOUT_SESSIONS_SCHEMA) + len(PAYMENT_LINKS_SCHEMA)


def test_quality_ranks_emptiest_columns_first(spark, folder):
    top = unified.transaction_quality_top10(spark, folder).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    assert (top[0]["column"], top[0]["null_count"], top[0]["null_pct"], top[0]["unique_values"]) == ("amount_refunded", 5, 5 / 6, 1)


def test_training_report_and_run_list(spark, sf0001):
    models = {r["model"]: r for r in modelling.train_missed_payment_models(spark, sf0001).collect()}
    assert set(models) == {"logistic", "random_forest"}
    for r in models.values():
        assert r["train_rows"] > 2 * r["test_rows"] > 0 and 0 < r["accuracy"] <= 1
    stages = run.analytics_run(spark, sf0001).collect()
    assert [r["stage"] for r in stages] == list(range(1, 15))
