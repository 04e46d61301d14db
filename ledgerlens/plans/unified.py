"""The unified payments branch: rollups on the processor customer id and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import (
    REMOVABLE_COLUMNS,
    UNIFIED_CATEGORICAL_FEATURES,
    UNIFIED_NUMERIC_FEATURES,
    VALID_POSTCODES,
)
from ledgerlens.functions.text import outward_postcode
from ledgerlens.operators.cleaning import (
    coerce_datetimes,
    drop_listed_columns,
    normalize_blank_strings,
    q,
    strip_columns,
)
from ledgerlens.operators.customer_rollup import customer_aggregates, finish_rollup
from ledgerlens.operators.encoding import fit_encoding
from ledgerlens.operators.grouping import propagate_first_non_null_by_group
from ledgerlens.operators.reports import lower_triangle
from ledgerlens.operators.stats import correlation_matrix
from ledgerlens.operators.validate import quality_profile, validate_non_empty
from ledgerlens.plans.primary import enrich_class_columns, transaction_columns, transaction_rows
from ledgerlens.plans.sql_text import BLANK_CLEANED_CTE, day_sql, postcode_sql, time_sql, timestamp_sql, type_sql
from ledgerlens.sources.exports import ROW_POS, read_export
from ledgerlens.sources.tables import materialize, write_table

UNIFIED_COLUMNS = [
    "id", "created_date_utc", "amount", "customer_id", "checkout_line_item_summary",
    "class_day", "class_time", "class_type", "postcode_outward",
]


def build_unified_payments(
    raw: DataFrame,
    *,
    summary_col: str = "checkout_line_item_summary",
    valid_postcodes=VALID_POSTCODES,
    removable=REMOVABLE_COLUMNS,
) -> DataFrame:
    """Payments cleaned on the processor customer id.

    Headers are trimmed and the created date parsed; the customer id and the
    checkout class text are trimmed with blank forms null; missing class text
    is filled with the customer's first known value; class and postcode
    columns are added and the removable columns dropped.  Keeps ``_row_pos``
    when the input has it.
    """
    df = strip_columns(raw)
    df = coerce_datetimes(df, ["created_date_utc"])
    df = normalize_blank_strings(df, ["customer_id", summary_col])
    df = propagate_first_non_null_by_group(df, "customer_id", summary_col)
    df = enrich_class_columns(df, summary_col)
    df = df.withColumn("postcode_outward", outward_postcode(q("card_address_zip"), valid_postcodes))
    return drop_listed_columns(df, removable)


def unified_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_unified_payments(read_export(spark, data_dir, "payments", with_position=True))


def load_unified_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments cleaned on the processor customer id with class text filled per
    customer, class and postcode columns added and listed columns dropped; written
    as ``unified_payments``."""
    df = unified_frame(spark, data_dir)
    validate_non_empty(df, "unified payments")
    written = write_table(df.drop(ROW_POS), "unified_payments", scope=data_dir)
    return written.select(*UNIFIED_COLUMNS)


def client_level_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer rollup in one pass over the payments; class text is filled within the aggregates."""
    payments = read_export(spark, data_dir, "payments", with_position=True)
    return finish_rollup(customer_aggregates(payments, F.col(ROW_POS)))


def client_level_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per processor customer id: payments, first and last payment, spend, median
    payment, first known postcode and class attributes, lifetime; written as
    ``client_level_unified``."""
    return write_table(client_level_frame(spark, data_dir), "client_level_unified", scope=data_dir)


def approx_client_median_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median payment per customer id from mergeable quantile sketches.

    Each group keeps a bounded sketch (relative rank error 1/10000), so a
    customer id holding a large share of the payments, such as the null id
    of guest checkouts, costs the same as any other.
    """
    p = normalize_blank_strings(strip_columns(read_export(spark, data_dir, "payments")), ["customer_id"])
    return p.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments_count"),
        F.percentile_approx("amount", 0.5, 10000).cast("double").alias("approx_median"),
    )


def correlation_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form customer-level correlation matrix with feature positions."""
    return correlation_from(materialize(client_level_frame(spark, data_dir)))


def correlation_from(rollup: DataFrame) -> DataFrame:
    """Correlation matrix of an already materialised customer-level rollup."""
    return correlation_matrix(rollup, fit_encoding(rollup, UNIFIED_NUMERIC_FEATURES, UNIFIED_CATEGORICAL_FEATURES))


def unified_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of customer-level numbers and one-hot
    indicators of postcode, class day, time and type; one row per ordered pair."""
    return correlation_frame(spark, data_dir).select("row_feature", "col_feature", "correlation")


def correlation_lower_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair of the customer-level correlation matrix once, without the diagonal."""
    return lower_triangle(correlation_frame(spark, data_dir))


def transaction_quality_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten transaction-dataset columns with the largest share of nulls."""
    rows = transaction_columns(transaction_rows(spark, data_dir))
    return quality_profile(rows).where(F.col("rank") <= 10)


_UNIFIED_CTE = f"""{BLANK_CLEANED_CTE},
unified AS (
  SELECT pos, id, {timestamp_sql('created_date_utc')} AS created_date_utc, amount, customer_id,
         filled_summary AS checkout_line_item_summary,
         {day_sql('filled_summary')} AS class_day, {time_sql('filled_summary')} AS class_time,
         {type_sql('filled_summary')} AS class_type, {postcode_sql('card_address_zip')} AS postcode_outward
  FROM filled)"""

LOAD_UNIFIED_PAYMENTS_SQL = f"""WITH {_UNIFIED_CTE}
SELECT id, created_date_utc, amount, customer_id, checkout_line_item_summary, class_day, class_time,
       class_type, postcode_outward
FROM unified"""

CLIENT_LEVEL_UNIFIED_SQL = f"""WITH {_UNIFIED_CTE}
SELECT customer_id, count(*)::BIGINT AS payments_count, min(created_date_utc) AS first_payment,
       max(created_date_utc) AS last_payment, coalesce(sum(amount), 0)::DOUBLE AS total_amount_paid,
       median(amount::DOUBLE) AS monthly_payment,
       arg_min(postcode_outward, pos) FILTER (WHERE postcode_outward IS NOT NULL) AS postcode_outward,
       arg_min(class_day, pos) FILTER (WHERE class_day IS NOT NULL) AS class_day,
       arg_min(class_time, pos) FILTER (WHERE class_time IS NOT NULL) AS class_time,
       arg_min(class_type, pos) FILTER (WHERE class_type IS NOT NULL) AS class_type,
       round(date_diff('second', min(created_date_utc), max(created_date_utc)) // 86400 / 30.0, 2) AS lifetime_months
FROM unified GROUP BY customer_id"""
