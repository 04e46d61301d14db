"""Report tables over the client summary and the correlation matrix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OUTCOMES = ("Active", "Cancelled", "Refunded")


def counts_by_outcome(summary: DataFrame, outcomes: Sequence[str] = OUTCOMES) -> DataFrame:
    """Rows per postcode and outcome, one column per outcome, zero-filled."""
    return summary.groupBy("postcode").agg(
        *[F.count_if(F.col("outcome") == o).cast("bigint").alias(o.lower()) for o in outcomes]
    )


def ranked(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based ``rank`` by ``order``.

    Used only on small aggregated results (one row per postcode, column or
    feature), where a single ordered partition is cheap.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def mean_payments_by_postcode(summary: DataFrame) -> DataFrame:
    """Mean payments per client for each postcode, ranked highest first."""
    agg = summary.groupBy("postcode").agg(
        F.avg("payments_count").alias("mean_payments_count"),
        F.count(F.lit(1)).cast("bigint").alias("clients"),
    )
    return ranked(agg, [F.desc("mean_payments_count"), F.asc("postcode")])


def lifetime_vs_spend_rows(summary: DataFrame, hue: str = "postcode") -> DataFrame:
    """Clients with positive count, lifetime and spend, with the colouring column."""
    kept = summary.where(
        (F.col("payments_count") > 0) & (F.col("lifetime_months") > 0) & (F.col("total_amount_paid") > 0)
    )
    return kept.select("client_id", hue, "lifetime_months", "total_amount_paid")


def lower_triangle(matrix: DataFrame) -> DataFrame:
    """Each pair of a long-form correlation matrix once, without the diagonal."""
    return matrix.where(F.col("row_pos") > F.col("col_pos")).select(
        "row_feature", "col_feature", "correlation"
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based rank."""
    return ranked(df.orderBy(*order).limit(k), order, name)
