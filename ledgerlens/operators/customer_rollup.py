"""The rollup per processor customer id, in one aggregation over raw payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import lifetime_months, parse_iso_timestamp
from ledgerlens.functions.text import blank_to_null, class_day, class_time, class_type, outward_postcode
from ledgerlens.operators.cleaning import strip_columns
from ledgerlens.operators.grouping import median_of

CLASS_ATTRIBUTES = {"class_day": class_day, "class_time": class_time, "class_type": class_type}


def _first(value: Column) -> Column:
    """Aggregate: (position, value) of the earliest row where ``value`` is not null."""
    return F.min(F.when(value.isNotNull(), F.struct(F.col("_pos").alias("pos"), value.alias("v"))))


def customer_aggregates(payments: DataFrame, position: Column) -> DataFrame:
    """Per-customer aggregates from which the rollup is read off; ``position`` orders the export's rows.

    The class attributes come from the checkout class text after filling it
    with the customer's first known text.  That fill depends on rows that
    may arrive later, so instead of filling rows the state keeps, per
    customer, the first known text, the position of the first row without
    text, and for each attribute the first row whose own text yields it.
    Those are all order-independent minimums, so they can be maintained as
    rows arrive in any order, or by one grouping of the whole export.
    """
    df = strip_columns(payments.withColumn("_pos", position))
    df = df.withColumns(
        {
            "customer_id": blank_to_null("customer_id"),
            "_summary": blank_to_null("checkout_line_item_summary"),
            "_created": parse_iso_timestamp("created_date_utc"),
            "_postcode": outward_postcode(F.col("card_address_zip")),
        }
    )
    return df.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments_count"),
        F.min("_created").alias("first_payment"),
        F.max("_created").alias("last_payment"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("total_amount_paid"),
        median_of(F.col("amount")).alias("monthly_payment"),
        _first(F.col("_postcode")).alias("_first_postcode"),
        _first(F.col("_summary")).alias("_first_summary"),
        F.min(F.when(F.col("_summary").isNull(), F.col("_pos"))).alias("_first_blank"),
        *[_first(fn(F.col("_summary"))).alias(f"_first_{name}") for name, fn in CLASS_ATTRIBUTES.items()],
    )


def finish_rollup(agg: DataFrame) -> DataFrame:
    """The rollup columns from the running aggregates."""
    filled_text = F.when(F.col("customer_id").isNotNull(), F.col("_first_summary.v"))
    cols = {}
    for name, fn in CLASS_ATTRIBUTES.items():
        own = F.col(f"_first_{name}")
        from_fill = fn(filled_text)
        fill_wins = (
            F.col("_first_blank").isNotNull()
            & from_fill.isNotNull()
            & (own.isNull() | (F.col("_first_blank") < own["pos"]))
        )
        cols[name] = F.when(fill_wins, from_fill).otherwise(own["v"])
    return agg.select(
        "customer_id", "payments_count", "first_payment", "last_payment", "total_amount_paid", "monthly_payment",
        F.col("_first_postcode.v").alias("postcode_outward"),
        *[cols[n].alias(n) for n in CLASS_ATTRIBUTES],
        lifetime_months("first_payment", "last_payment").alias("lifetime_months"),
    )
