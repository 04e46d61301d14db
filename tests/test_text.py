"""Text extraction and standardisation expressions."""

from __future__ import annotations

import pytest

from ledgerlens.functions.text import (
    blank_to_null,
    class_day,
    class_time,
    class_type,
    client_id,
    outward_postcode,
    outward_postcode_inward_stripped,
    standardize_email,
    standardize_name,
    trim_space,
)


def _one(spark, expr, values, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


CLASS_CASES = [
    ("thurs 6:30 - 7:30PM", "Thursday", "6:30 - 7:30 pm", "ACD"),
    ("Tues 4-5pm asc", "Tuesday", "4-5 pm", "ASC"),
    ("Fri 6pm-7pm", "Friday", "6 pm", "ACD"),
    ("Mondays 18:00", None, None, "ACD"),
    ("Sat 6.30pm", "Saturday", "30 pm", "ACD"),
    ("Mascot club", None, None, "ACD"),
    ("ASC1 Monday6 7pm", None, "7 pm", "ACD"),
    ("", None, None, "ACD"),
    ("Term block (Monday 5pm) × 10", "Monday", "5 pm", "ACD"),
    ("Holiday camp – day pass", None, None, "ACD"),
    ("SUNDAY   10 AM asc", "Sunday", "10 am", "ASC"),
    ("éMon 6pm", None, "6 pm", "ACD"),
    (None, None, None, None),
]


@pytest.mark.parametrize("text,day,time,kind", CLASS_CASES)
def test_class_attributes(spark, text, day, time, kind):
    df = spark.createDataFrame([(text,)], "s string")
    row = df.select(class_day("s"), class_time("s"), class_type("s")).first()
    assert tuple(row) == (day, time, kind)


POSTCODE_CASES = [
    ("SE23 1AB", "SE23", "SE23"),
    ("se241aa", "SE24", "SE24"),
    ("BR1", "BR1", "BR1"),
    ("BR1 2AB", None, "BR1"),
    ("CR0 1AA", None, None),
    ("CRO", None, None),
    ("SE2 3", "SE23", "SE23"),
    ("N1 9GU", None, None),
    (" SE23 1AB ", "SE23", "SE23"),
    ("SE23\t1AB", "SE23", "SE23"),
    ("1012 AB", None, None),
    ("unknown", None, None),
    (None, None, None),
]


@pytest.mark.parametrize("zip_code,greedy,stripped", POSTCODE_CASES)
def test_postcodes(spark, zip_code, greedy, stripped):
    df = spark.createDataFrame([(zip_code,)], "s string")
    row = df.select(outward_postcode("s"), outward_postcode_inward_stripped("s")).first()
    assert tuple(row) == (greedy, stripped)


def test_trim_removes_unicode_space(spark):
    values = ["  a b ", "\tx ", " y　", "z"]
    assert _one(spark, trim_space("s"), values) == ["a b", "x", "y", "z"]


def test_blank_tokens(spark):
    values = ["\t", "nan", "None", "none", " NaN ", None, " v "]
    assert _one(spark, blank_to_null("s"), values) == [None, None, None, "none", "NaN", None, "v"]


def test_customer_fields(spark):
    # Made-up addresses and names for the test.
    emails = [" A@Example.COM\t", "NAN", "None", "", None]
    names = [" Ann Lee ", "nan", "Nan", " ", None]
    assert _one(spark, standardize_email("s"), emails) == ["a@example.com", None, "none", None, None]
    assert _one(spark, standardize_name("s"), names) == ["Ann Lee", None, "Nan", None, None]


def test_client_id_prefers_email(spark):
    df = spark.createDataFrame(
        [("A@x.com", "Ann"), (None, "Bob"), ("nan", " "), (" a@X.com ", "ann")], "e string, n string"
    )
    out = [r[0] for r in df.select(client_id(standardize_email("e"), standardize_name("n"))).collect()]
    assert out == ["a@x.com", "Bob", None, "a@x.com"]
