"""Cleaning, validation, grouping and CSV reading operators."""

from __future__ import annotations

import os

import pytest

from ledgerlens.operators.cleaning import (
    build_client_id,
    drop_empty_and_zero_columns,
    normalize_blank_strings,
    strip_columns,
)
from ledgerlens.operators.grouping import first_per_key, median_of, propagate_first_non_null_by_group
from ledgerlens.sources.exports import read_csv_export
from pyspark.sql import functions as F


def test_strip_columns(spark):
    df = spark.createDataFrame([(1, 2)], "` a ` int, `b\t` int")
    assert strip_columns(df).columns == ["a", "b"]


def test_strip_columns_rejects_clash(spark):
    df = spark.createDataFrame([(1, 2)], "` a` int, `A ` int")
    with pytest.raises(ValueError):
        strip_columns(df)


def test_drop_empty_and_zero_columns(spark):
    df = spark.createDataFrame(
        [(None, 0, False, "0", -1), (None, None, False, "0", 1)],
        "a string, b int, c boolean, d string, e int",
    )
    kept, decisions = drop_empty_and_zero_columns(df)
    assert kept.columns == ["d", "e"]
    assert [k for _, _, k in decisions] == [False, False, False, True, True]
    protected, _ = drop_empty_and_zero_columns(df, protect=["b"])
    assert protected.columns == ["b", "d", "e"]


def test_normalize_blank_strings(spark):
    df = spark.createDataFrame([("\t",), ("nan",), ("None",), ("none",)], "s string")
    assert [r[0] for r in normalize_blank_strings(df, ["s", "absent"]).collect()] == [None, None, None, "none"]


def test_build_client_id_with_absent_column(spark):
    df = spark.createDataFrame([("x@y.z",)], "customer_email string")
    assert build_client_id(df).first()["client_id"] == "x@y.z"


def test_group_fill_is_not_forward_fill(spark):
    rows = [("g", None, 1), ("g", "x", 2), ("g", "y", 3), ("g", None, 4), (None, "z", 5), (None, None, 6)]
    df = spark.createDataFrame(rows, "k string, v string, pos long").withColumn("_row_pos", F.col("pos"))
    filled = propagate_first_non_null_by_group(df, "k", "v").orderBy("pos")
    assert [r["v"] for r in filled.collect()] == ["x", "x", "y", "x", "z", None]
    first = first_per_key(df, "k", "v").collect()
    assert [(r["k"], r["v"]) for r in first] == [("g", "x")]


def test_exact_median_even_and_null_group(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), (None, 5.0), (None, None), ("b", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r["m"] for r in df.groupBy("k").agg(median_of(F.col("v")).alias("m")).collect()}
    assert got == {"a": 2.5, None: 5.0, "b": None}


NULL_TOKENS_CSV = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def test_csv_quoting_and_null_tokens(spark, scratch_dir):
    path = os.path.join(scratch_dir, "export.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(" id ,note,amount\n")
        fh.write('1,"comma, ""quote"" and\nnewline",12.50\n')
        for i, token in enumerate(NULL_TOKENS_CSV):
            fh.write(f"{i + 2},{token},{token}\n")
        fh.write("99, nan,bad\n")
    df = read_csv_export(spark, path, schema=None)
    assert df.columns == ["id", "note", "amount"]
    rows = {r["id"]: r for r in df.collect()}
    assert rows["1"]["note"] == 'comma, "quote" and\nnewline'
    assert all(rows[str(i + 2)]["note"] is None for i in range(len(NULL_TOKENS_CSV)))
    assert rows["99"]["note"] == " nan"
    from pyspark.sql import types as T

    typed = read_csv_export(spark, path, schema=T.StructType([T.StructField("amount", T.DecimalType(18, 2))]))
    amounts = {r["id"]: r["amount"] for r in typed.collect()}
    assert float(amounts["1"]) == 12.5 and amounts["99"] is None


def test_export_column_decisions(spark, sf001):
    from ledgerlens.plans import exports

    dropped = [r["column"] for r in exports.drop_empty_zero_columns(spark, sf001).collect() if not r["kept"]]
    assert dropped == ["shipping_name", "application_fee"]


def test_approx_median_rank_rule(spark, sf001):
    import math
    from collections import defaultdict

    from ledgerlens.plans import unified

    got = {r[0]: (r[1], r[2]) for r in unified.approx_client_median_payment(spark, sf001).collect()}
    raw = spark.read.parquet(f"{sf001}/payments.parquet").select("customer_id", "amount").collect()
    groups = defaultdict(list)
    for cid, amount in raw:
        t = cid.strip() if cid is not None else None
        groups[None if t in (None, "", "nan", "None") else t].append(float(amount))
    assert set(groups) == set(got)
    for cid, values in groups.items():
        values.sort()
        n, mid = len(values), math.ceil(len(values) / 2)
        count, median = got[cid]
        ranks = [i + 1 for i, v in enumerate(values) if v == median]
        assert count == n
        assert any(abs(r - mid) <= max(1, 0.01 * n) for r in ranks)
