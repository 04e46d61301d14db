"""Client retention summary, its variants and the report tables built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import outward_postcode, outward_postcode_inward_stripped
from ledgerlens.operators.cleaning import q
from ledgerlens.operators.reports import (
    counts_by_outcome,
    lifetime_vs_spend_rows,
    mean_payments_by_postcode,
)
from ledgerlens.operators.retention import (
    build_client_summary,
    build_model_dataset as join_model_features,
    client_class_features as class_features,
)
from ledgerlens.operators.stats import chi_square_test, contingency_counts
from ledgerlens.plans.primary import (
    build_weighted_transactions,
    clean_checkout,
    clean_links,
    clean_payments,
    load_clean_tables,
    weighted_transaction_rows,
)
from ledgerlens.sources.exports import read_export
from ledgerlens.sources.processor_csv import CsvLayout, read_processor_csv
from ledgerlens.plans.sql_text import (
    CLEAN_PAYMENTS_CTE,
    SESSIONS_CTE,
    TRANSACTIONS_CTE,
    class_features_select,
    postcode_stripped_sql,
    summary_select,
)
from ledgerlens.sources.tables import write_table


def client_summary_frame(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """The client summary over the transaction rows, not written.

    The rows are the payments weighted by how many session-matched
    transaction rows each stands for, which gives the same summary as the
    materialised transaction rows without multiplying payments.
    """
    return build_client_summary(weighted_transaction_rows(spark, data_dir, **options))


def client_retention_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client and outward postcode: payments, first and last payment, refunds,
    spend, lifetime in months, outcome and missed-payment flag; written as ``client_summary``."""
    return write_table(client_summary_frame(spark, data_dir), "client_summary", scope=data_dir)


def retention_summary_from_csv(spark: SparkSession, folder: str, layout: CsvLayout = CsvLayout()) -> DataFrame:
    """The client summary straight from CSV files with the processor's own headers and date format."""
    payments, checkout, links = (read_processor_csv(spark, folder, name, layout) for name in ("payments", "checkout_sessions", "payment_links"))
    return build_client_summary(build_weighted_transactions(clean_payments(payments), clean_checkout(checkout), clean_links(links)))


def client_summary_inward_stripped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client summary with postcodes read after removing the inward code,
    so full postcodes of single-digit districts (``BR1 2AB``) are kept."""
    return client_summary_frame(spark, data_dir, postcode_extractor=outward_postcode_inward_stripped)


def client_summary_one_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client summary where each payment row counts once, without the
    checkout-session match that repeats payments of clients with several sessions."""
    payments = clean_payments(read_export(spark, data_dir, "payments"))
    rows = payments.select(
        "client_id",
        outward_postcode(q("card_address_zip")).alias("postcode"),
        F.col("created_date_utc").alias("created_at"),
        "amount",
        "amount_refunded",
    )
    return build_client_summary(rows)


def client_features_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_features(weighted_transaction_rows(spark, data_dir))


def client_class_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: exact median payment and first known class day, time and type
    over all of the client's transaction rows."""
    return client_features_frame(spark, data_dir)


def model_dataset_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client summary rows with the client's median payment and class attributes.

    The transaction rows are built once and feed both the summary and the
    client features.
    """
    payments, checkout, links = load_clean_tables(spark, data_dir)
    rows = build_weighted_transactions(payments, checkout, links)
    return join_model_features(build_client_summary(rows), class_features(rows))


def build_model_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach each client's median payment and first known class attributes to the summary."""
    return model_dataset_frame(spark, data_dir)


def churn_by_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client counts per outward postcode and retention outcome, zero-filled."""
    return counts_by_outcome(client_summary_frame(spark, data_dir))


def repeat_customer_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean payments per client for each outward postcode, highest first."""
    return mean_payments_by_postcode(client_summary_frame(spark, data_dir))


def lifetime_vs_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime and spend of clients with positive count, lifetime and spend."""
    return lifetime_vs_spend_rows(client_summary_frame(spark, data_dir))


def postcode_missed_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client summary rows counted by outward postcode and missed-payment flag."""
    counts = contingency_counts(client_summary_frame(spark, data_dir), "postcode", "missed_payment")
    return counts.groupBy("postcode").agg(
        F.sum(F.when(F.col("missed_payment") == 0, F.col("observed")).otherwise(0)).cast("bigint").alias("not_missed"),
        F.sum(F.when(F.col("missed_payment") == 1, F.col("observed")).otherwise(0)).cast("bigint").alias("missed"),
    )


def postcode_missed_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of independence of outward postcode and missed payment."""
    return chi_square_test(client_summary_frame(spark, data_dir), "postcode", "missed_payment")


# The client summary, stated in SQL.
CLIENT_RETENTION_SUMMARY_SQL = f"WITH {TRANSACTIONS_CTE}\n{summary_select('transactions')}"

CLIENT_SUMMARY_ONE_SESSION_SQL = f"WITH {CLEAN_PAYMENTS_CTE}\n{summary_select('clean_payments')}"

CLIENT_SUMMARY_INWARD_STRIPPED_SQL = f"""WITH {CLEAN_PAYMENTS_CTE},{SESSIONS_CTE},
restated AS (
  SELECT p.* REPLACE ({postcode_stripped_sql('card_address_zip')} AS postcode), s.session_created
  FROM clean_payments p
  LEFT JOIN sessions s ON p.payment_link_id IS NOT DISTINCT FROM s.payment_link_id
                      AND p.client_id IS NOT DISTINCT FROM s.client_id)
{summary_select('restated')}"""

CLIENT_CLASS_FEATURES_SQL = f"WITH {TRANSACTIONS_CTE}\n{class_features_select('transactions')}"

BUILD_MODEL_DATASET_SQL = f"""WITH {TRANSACTIONS_CTE},
summary AS ({summary_select('transactions')}),
features AS ({class_features_select('transactions')})
SELECT s.*, f.monthly_payment, f.class_day, f.class_time, f.class_type
FROM summary s LEFT JOIN features f ON s.client_id = f.client_id"""

_SUMMARY = f"WITH {TRANSACTIONS_CTE},\nsummary AS ({summary_select('transactions')})"

CHURN_BY_POSTCODE_SQL = f"""{_SUMMARY}
SELECT postcode, count(*) FILTER (WHERE outcome = 'Active')::BIGINT AS active,
       count(*) FILTER (WHERE outcome = 'Cancelled')::BIGINT AS cancelled,
       count(*) FILTER (WHERE outcome = 'Refunded')::BIGINT AS refunded
FROM summary GROUP BY postcode"""

REPEAT_CUSTOMER_GEOGRAPHY_SQL = f"""{_SUMMARY}
SELECT postcode, avg(payments_count) AS mean_payments_count, count(*)::BIGINT AS clients,
       row_number() OVER (ORDER BY avg(payments_count) DESC, postcode)::INTEGER AS rank
FROM summary GROUP BY postcode"""

LIFETIME_VS_SPEND_SQL = f"""{_SUMMARY}
SELECT client_id, postcode, lifetime_months, total_amount_paid FROM summary
WHERE payments_count > 0 AND lifetime_months > 0 AND total_amount_paid > 0"""

POSTCODE_MISSED_CONTINGENCY_SQL = f"""{_SUMMARY}
SELECT postcode, count(*) FILTER (WHERE missed_payment = 0)::BIGINT AS not_missed,
       count(*) FILTER (WHERE missed_payment = 1)::BIGINT AS missed
FROM summary GROUP BY postcode"""
