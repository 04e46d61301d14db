"""Timestamp parsing and lifetime arithmetic."""

from __future__ import annotations

import datetime as dt

from ledgerlens.functions.dates import lifetime_months, parse_iso_timestamp


def test_parse_iso_only(spark):
    values = [
        "2024-01-31 10:00:00", "2024-01-31T10:00:00", "2024-01-31 10:00:00.250",
        "not a date", "2024-02-30 10:00:00", "2024-13-01 00:00:00", "31/12/2023 09:15",
        " 2024-01-31 10:00:00", "2024-01-31", "TBC", "", None, "2024-01-31 10:00:00\n",
    ]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_iso_timestamp("s")).collect()]
    assert got[:3] == [
        dt.datetime(2024, 1, 31, 10), dt.datetime(2024, 1, 31, 10), dt.datetime(2024, 1, 31, 10, 0, 0, 250000)
    ]
    assert got[3:] == [None] * 10


def test_lifetime_counts_elapsed_days(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 31, 1)), (dt.datetime(2024, 1, 1), None)],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(lifetime_months("a", "b")).collect()] == [0.97, None]
