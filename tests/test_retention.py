"""Client summary, joins and class features on small built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.operators.joins import distinct_sessions, match_sessions
from ledgerlens.operators.retention import build_client_summary, client_class_features

TX_SCHEMA = "client_id string, postcode string, created_at timestamp_ntz, amount bigint, amount_refunded bigint, id string"


def _summary(spark, rows, schema=TX_SCHEMA):
    out = build_client_summary(spark.createDataFrame(rows, schema))
    return {(r["client_id"], r["postcode"]): r for r in out.collect()}


def test_outcomes_of_three_kinds_of_clients(spark):
    # Clients and payments made up for the test.
    rows = [
        ("nell@mail.test", "BR1", dt.datetime(2023, 2, 10, 9, 30), 35, 0, "n1"),
        ("nell@mail.test", "BR1", dt.datetime(2023, 3, 27, 9, 29), 40, 0, "n2"),
        ("nell@mail.test", "BR1", dt.datetime(2023, 2, 24, 18, 0), 35, None, "n3"),
        ("omar", "SW2", dt.datetime(2023, 6, 5), 48, 12, "o1"),
        ("pia", "SE6", dt.datetime(2023, 9, 1), 20, 20, "p1"),
        ("pia", "SE6", dt.datetime(2023, 9, 16), 20, 0, "p2"),
    ]
    fields = ("payments_count", "total_amount_paid", "refunded_amount", "lifetime_months", "outcome", "missed_payment")
    got = {client: tuple(row[f] for f in fields) for (client, _), row in _summary(spark, rows).items()}
    assert got == {
        "nell@mail.test": (3, 110.0, 0.0, 1.47, "Cancelled", 0),  # 44 whole days
        "omar": (1, 48.0, 12.0, 0.0, "Refunded", 1),
        "pia": (2, 40.0, 20.0, 0.5, "Active", 1),
    }


def test_summary_edge_cases(spark):
    rows = [
        ("c", "SE4", dt.datetime(2024, 1, 1), 10, None, "1"),
        ("c", "SE4", dt.datetime(2024, 1, 5), 10, None, "2"),
        ("d", "SE4", dt.datetime(2024, 1, 1), 10, 0, "3"),
        ("e", "SE4", dt.datetime(2024, 1, 1), 10, 5, "4"),
        ("e", "SE4", None, 10, 0, "5"),
        ("f", None, dt.datetime(2024, 1, 1), 10, 0, "6"),
        (None, "SE4", dt.datetime(2024, 1, 1), 10, 0, "7"),
        ("g", "SE6", None, 10, 0, "8"),
    ]
    got = _summary(spark, rows)
    assert set(got) == {("c", "SE4"), ("d", "SE4"), ("e", "SE4"), ("g", "SE6")}
    assert got[("c", "SE4")]["refunded_amount"] == 0.0 and got[("c", "SE4")]["outcome"] == "Cancelled"
    assert got[("d", "SE4")]["outcome"] == "Active" and got[("d", "SE4")]["missed_payment"] == 1
    assert got[("e", "SE4")]["outcome"] == "Active" and got[("e", "SE4")]["missed_payment"] == 1
    assert got[("g", "SE6")]["lifetime_months"] is None


def test_missing_refund_column_counts_as_zero(spark):
    df = spark.createDataFrame(
        [("c", "SE4", dt.datetime(2024, 1, 1), 10), ("c", "SE4", dt.datetime(2024, 1, 2), 10)],
        "client_id string, postcode string, created_at timestamp_ntz, amount int",
    )
    row = build_client_summary(df).first()
    assert row["refunded_amount"] == 0.0 and row["outcome"] == "Cancelled"


def test_session_match_repeats_and_nulls_match(spark):
    payments = spark.createDataFrame(
        [("p1", "L1", "c1"), ("p2", None, "c2"), ("p3", "L9", "c3")],
        "id string, payment_link_id string, client_id string",
    )
    checkout = spark.createDataFrame(
        [
            ("L1", "c1", dt.datetime(2024, 1, 1)),
            ("L1", "c1", dt.datetime(2024, 1, 1)),
            ("L1", "c1", dt.datetime(2024, 1, 2)),
            (None, "c2", dt.datetime(2024, 1, 3)),
        ],
        "payment_link_id string, client_id string, created_utc timestamp_ntz",
    )
    out = match_sessions(payments, distinct_sessions(checkout))
    counts = {r["id"]: r["n"] for r in out.groupBy("id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {"p1": 2, "p2": 1, "p3": 1}
    assert out.where("id = 'p2'").first()["session_created"] == dt.datetime(2024, 1, 3)
    assert out.where("id = 'p3'").first()["session_created"] is None


def test_class_features_first_in_order_and_median(spark):
    rows = [
        ("k", 1, None, None, None, 1),
        ("k", 2, "Monday", None, "ACD", 2),
        ("k", 3, "Friday", "6 pm", None, 3),
        ("k", 10, None, "7 pm", "ASC", 4),
        (None, 4, "Sunday", None, None, 5),
    ]
    df = spark.createDataFrame(
        rows, "client_id string, amount int, class_day string, class_time string, class_type string, pos long"
    ).withColumn("_row_pos", F.struct(F.lit("f").alias("file"), F.col("pos").alias("row")))
    got = {r["client_id"]: r for r in client_class_features(df).collect()}
    k = got["k"]
    assert (k["monthly_payment"], k["class_day"], k["class_time"], k["class_type"]) == (2.5, "Monday", "6 pm", "ACD")
    assert got[None]["class_day"] == "Sunday" and got[None]["monthly_payment"] == 4.0


def test_weighted_rows_match_materialised_pairs(spark):
    from ledgerlens.operators.retention import client_class_features
    from ledgerlens.plans.primary import build_transactions, build_weighted_transactions

    # Made-up payments: client c1 has three sessions on L1 (two at the same
    # time), c2 pays without a link, a nameless payment matches a nameless session.
    payments = spark.createDataFrame(
        [
            ("p1", "L1", "c1@x.test", "C1", "SE23 1AB", "Mon 6pm", dt.datetime(2024, 1, 1), 10, 0, 1),
            ("p2", "L1", "c1@x.test", "C1", "SE23 1AB", None, dt.datetime(2024, 2, 1), 30, 5, 2),
            ("p3", None, "c2@x.test", "C2", "SE24", "ASC Tue 5pm", dt.datetime(2024, 1, 5), 20, None, 3),
            ("p4", "L2", None, None, "SE24", "Fri", dt.datetime(2024, 1, 6), 40, 0, 4),
        ],
        "id string, payment_link_id string, customer_email string, customer_name string, card_address_zip string, "
        "line_item_summary string, created_date_utc timestamp_ntz, amount int, amount_refunded int, pos long",
    ).withColumn("client_id", F.col("customer_email")).withColumn(
        "_row_pos", F.struct(F.lit("f").alias("file"), F.col("pos").alias("row"))
    )
    checkout = spark.createDataFrame(
        [
            ("L1", "c1@x.test", dt.datetime(2024, 1, 1)),
            ("L1", "c1@x.test", dt.datetime(2024, 1, 1)),
            ("L1", "c1@x.test", dt.datetime(2024, 1, 8)),
            ("L1", "c1@x.test", dt.datetime(2024, 1, 15)),
            ("L2", None, dt.datetime(2024, 1, 6)),
            ("L2", None, dt.datetime(2024, 1, 7)),
        ],
        "payment_link_id string, client_id string, created_utc timestamp_ntz",
    )
    links = spark.createDataFrame([("L1", "Class"), ("L2", "Camp")], "id string, name string")
    pairs = build_transactions(payments, checkout, links)
    weighted = build_weighted_transactions(payments, checkout, links)
    assert pairs.count() == 3 + 3 + 1 + 2 and weighted.count() == 4

    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)

    assert rows(build_client_summary(pairs)) == rows(build_client_summary(weighted))
    assert rows(client_class_features(pairs)) == rows(client_class_features(weighted))
