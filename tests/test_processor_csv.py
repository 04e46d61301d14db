"""CSV files with the processor's own headers; all people and payments in them are made up."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.dates import parse_formatted_timestamp
from ledgerlens.plans.retention import retention_summary_from_csv
from ledgerlens.sources.processor_csv import CsvLayout, column_name, read_processor_csv

HEADER = "id,Created date (UTC),Amount,Amount Refunded,Customer Email,Customer Name ,Card Address Zip,Payment Link ID,Line Item Summary,Card Brand"
DAY_FIRST = CsvLayout(date_format="dd/MM/yyyy HH:mm:ss[.SSSSSS]")


def write(folder, payments):
    files = {
        "payments": [HEADER, *payments],
        "checkout_sessions": ["Payment Link ID,Created (UTC),Customer Email,Customer Name", "l1,2024-01-05 09:00:00,ann@x.test,"],
        "payment_links": ["id,Name", "l1,Monday class"],
    }
    for name, lines in files.items():
        with open(f"{folder}/{name}.csv", "w", newline="") as f:
            f.write("\n".join(lines) + "\n")


def test_values_survive(spark, scratch_dir):
    write(scratch_dir, [
        'p1,31/12/2023 23:59:59.5,1.50,,"",None,"SE23 1AB",l1,"a, ""b""\nc\r\nd\\e", Visa ',
        "p2,2023-12-31 10:00:00,x,2, a@x.test ,nan,,,,",
    ])
    first, second = read_processor_csv(spark, scratch_dir, "payments", DAY_FIRST).collect()
    assert first["created_date_utc"] == datetime.datetime(2023, 12, 31, 23, 59, 59, 500_000)
    assert (first["amount"], first["amount_refunded"], first["customer_email"], first["customer_name"]) == (Decimal("1.50"), None, "", "None")
    assert (first["line_item_summary"], first["card_brand"]) == ('a, "b"\nc\r\nd\\e', " Visa ")
    assert (second["created_date_utc"], second["amount"], second["customer_email"], second["customer_name"]) == (None, None, " a@x.test ", "nan")
    assert second["payment_link_id"] is None


def test_summary_from_files(spark, scratch_dir):
    write(scratch_dir, [
        "p1,05/01/2024 10:00:00,10,0,Ann@x.test,Ann,SE23 1AB,l1,ASC Monday 6pm,",
        "p2,04/02/2024 10:00:00,10,,ann@x.test ,Ann,SE23 1AB,l1,ASC Monday 6pm,",
    ])
    (row,) = retention_summary_from_csv(spark, scratch_dir, DAY_FIRST).collect()
    assert (row["client_id"], row["postcode"], row["payments_count"], row["lifetime_months"], row["outcome"]) == ("ann@x.test", "SE23", 2, 1.0, "Cancelled")


def test_missing_headers_are_named(spark, scratch_dir):
    write(scratch_dir, [])
    with open(f"{scratch_dir}/payments.csv", "w") as f:
        f.write("id,Amount\np1,3\n")
    with pytest.raises(ValueError, match=r"payments\.csv has no column 'Created date \(UTC\)', 'Amount Refunded'"):
        read_processor_csv(spark, scratch_dir, "payments")


def test_other_header_names(spark, scratch_dir):
    with open(f"{scratch_dir}/payment_links.csv", "w") as f:
        f.write("Link,Titel\nl1,Montag\n")
    layout = CsvLayout(headers={"payment_links": {"Link": "id", "Titel": "name"}})
    assert read_processor_csv(spark, scratch_dir, "payment_links", layout).first().asDict() == {"id": "l1", "name": "Montag"}


@pytest.mark.parametrize("header,column", [("Created date (UTC)", "created_date_utc"), ("Card Address Zip", "card_address_zip"), ("id", "id")])
def test_column_names(header, column):
    assert column_name(header) == column


def test_formatted_times_ignore_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        rows = spark.createDataFrame([("31/03/2024 01:30:00",), ("30/02/2024 10:00:00",), ("1/3/2024 10:00:00",), (None,)], "t string")
        found = [r[0] for r in rows.select(parse_formatted_timestamp(F.col("t"), "dd/MM/yyyy HH:mm:ss")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == [datetime.datetime(2024, 3, 31, 1, 30), None, None, None]
