"""Client-level rollups and retention labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import lifetime_months
from ledgerlens.operators.cleaning import q
from ledgerlens.operators.grouping import first_non_null, median_of
from ledgerlens.operators.joins import WEIGHT
from ledgerlens.operators.validate import require_columns

SUMMARY_COLUMNS = [
    "client_id", "postcode", "payments_count", "first_payment", "last_payment",
    "refunded_amount", "total_amount_paid", "lifetime_months", "outcome", "missed_payment",
]


def outcome_label(payments_count: Column, refunded_amount: Column) -> Column:
    """``Refunded`` for one refunded payment, ``Cancelled`` for repeat payments
    without refunds, ``Active`` otherwise."""
    return (
        F.when((payments_count == 1) & (refunded_amount > 0), F.lit("Refunded"))
        .when((payments_count > 1) & (refunded_amount == 0), F.lit("Cancelled"))
        .otherwise(F.lit("Active"))
    )


def missed_payment_flag(payments_count: Column, refunded_amount: Column) -> Column:
    """1 when anything was refunded or there is a single payment, else 0."""
    return ((refunded_amount > 0) | (payments_count == 1)).cast("int")


def summary_aggregates(
    created: str = "created_at",
    amount: str = "amount",
    refunded: str = "amount_refunded",
    weight: str | None = None,
) -> list[Column]:
    """Aggregates of the client summary; all combine partially before the shuffle.

    With ``weight``, each row stands for that many transaction rows.
    """
    w = q(weight) if weight else None
    count = F.sum(w) if w is not None else F.count(F.lit(1))
    refunds = q(refunded) * w if w is not None else q(refunded)
    amounts = q(amount) * w if w is not None else q(amount)
    return [
        count.alias("payments_count"),
        F.min(q(created)).alias("first_payment"),
        F.max(q(created)).alias("last_payment"),
        F.coalesce(F.sum(refunds), F.lit(0)).alias("_refunded"),
        F.coalesce(F.sum(amounts), F.lit(0)).alias("_total"),
    ]


def finish_summary(grouped: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Lifetime, outcome and missed-payment flag from the summed columns."""
    refunded = F.col("_refunded")
    count = F.col("payments_count")
    return grouped.select(
        *[F.col(k) for k in keys],
        count.cast("bigint").alias("payments_count"),
        F.col("first_payment"),
        F.col("last_payment"),
        refunded.cast("double").alias("refunded_amount"),
        F.col("_total").cast("double").alias("total_amount_paid"),
        lifetime_months("first_payment", "last_payment").alias("lifetime_months"),
        outcome_label(count, refunded).alias("outcome"),
        missed_payment_flag(count, refunded).alias("missed_payment"),
    )


def build_client_summary(
    transactions: DataFrame,
    *,
    client_col: str = "client_id",
    postcode_col: str = "postcode",
    created_col: str = "created_at",
    amount_col: str = "amount",
    refunded_col: str = "amount_refunded",
    dataset_name: str = "transactions",
) -> DataFrame:
    """Per (client, postcode): count, first and last payment, refunds, spend, labels.

    Rows with a null client or postcode are dropped.  A missing refund column
    counts as all zero; an all-null refund sum is 0, so the labels see 0.
    Rows carrying a session weight (see
    :func:`ledgerlens.operators.joins.attach_session_weight`) count that many
    times.
    """
    require_columns(transactions, [client_col, postcode_col, created_col, amount_col], dataset_name)
    df = transactions
    if refunded_col not in df.columns:
        df = df.withColumn(refunded_col, F.lit(0).cast("decimal(18,2)"))
    df = df.where(q(client_col).isNotNull() & q(postcode_col).isNotNull())
    weight = WEIGHT if WEIGHT in df.columns else None
    grouped = df.groupBy(q(client_col).alias("client_id"), q(postcode_col).alias("postcode")).agg(
        *summary_aggregates(created_col, amount_col, refunded_col, weight)
    )
    return finish_summary(grouped, ["client_id", "postcode"])


def client_class_features(
    transactions: DataFrame,
    *,
    client_col: str = "client_id",
    amount_col: str = "amount",
    class_columns: Sequence[str] = ("class_day", "class_time", "class_type"),
) -> DataFrame:
    """Per client: exact median amount and the first non-null class attributes.

    Every transaction row counts, including rows with no postcode; rows with
    a null client form one group.  Each class attribute is chosen on its own,
    so day, time and type may come from different payments.  Rows carrying a
    session weight count that many times in the median.
    """
    present = [c for c in class_columns if c in transactions.columns]
    weight = q(WEIGHT) if WEIGHT in transactions.columns else None
    return transactions.groupBy(q(client_col).alias("client_id")).agg(
        median_of(q(amount_col), weight).alias("monthly_payment"),
        *[first_non_null(q(c)).alias(c) for c in present],
    )


def build_model_dataset(summary: DataFrame, features: DataFrame) -> DataFrame:
    """The client summary with each client's median payment and class attributes."""
    feats = features.withColumnRenamed("client_id", "_f_client")
    joined = summary.join(feats, F.col("client_id") == F.col("_f_client"), "left").drop("_f_client")
    return joined


def build_customer_rollup(
    unified: DataFrame,
    *,
    key: str = "customer_id",
    created_col: str = "created_date_utc",
    amount_col: str = "amount",
    first_columns: Sequence[str] = ("postcode_outward", "class_day", "class_time", "class_type"),
) -> DataFrame:
    """Per processor customer id (nulls as one group): counts, dates, spend, median, firsts."""
    present = [c for c in first_columns if c in unified.columns]
    grouped = unified.groupBy(q(key).alias(key)).agg(
        F.count(F.lit(1)).cast("bigint").alias("payments_count"),
        F.min(q(created_col)).alias("first_payment"),
        F.max(q(created_col)).alias("last_payment"),
        F.coalesce(F.sum(q(amount_col)), F.lit(0)).cast("double").alias("total_amount_paid"),
        median_of(q(amount_col)).alias("monthly_payment"),
        *[first_non_null(q(c)).alias(c) for c in present],
    )
    return grouped.select(
        key, "payments_count", "first_payment", "last_payment", "total_amount_paid",
        "monthly_payment", *present,
        lifetime_months("first_payment", "last_payment").alias("lifetime_months"),
    )
