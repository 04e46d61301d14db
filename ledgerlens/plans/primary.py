"""Loading and cleaning the three primary exports, and the transaction dataset."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.config import PROTECTED_COLUMNS, TRANSACTION_REQUIRED_COLUMNS
from ledgerlens.functions.dates import parse_iso_timestamp
from ledgerlens.functions.text import (
    class_day,
    class_time,
    class_type,
    client_id,
    outward_postcode,
    standardize_email,
    standardize_name,
)
from ledgerlens.operators.cleaning import (
    build_client_id,
    drop_empty_and_zero_columns,
    q,
    strip_columns,
)
from ledgerlens.operators.joins import (
    attach_payment_links,
    attach_session_weight,
    distinct_sessions,
    match_sessions,
    session_counts,
)
from ledgerlens.operators.validate import require_columns, validate_non_empty
from ledgerlens.plans.sql_text import TRANSACTIONS_CTE
from ledgerlens.sources.exports import ROW_POS, read_export
from ledgerlens.sources.tables import write_table

PostcodeExtractor = Callable[[Column], Column]
ClassEnricher = Callable[[DataFrame, str], DataFrame]

TRANSACTION_COLUMNS = [
    "id", "client_id", "payment_link_id", "link_name", "session_created", "created_at",
    "amount", "amount_refunded", "customer_id", "postcode", "class_day", "class_time", "class_type",
]


def enrich_class_columns(
    df: DataFrame, source_col: str, class_type_col: str = "class_type"
) -> DataFrame:
    """Add ``class_day``, ``class_time`` and the class type derived from ``source_col``."""
    text = q(source_col)
    return df.withColumns(
        {"class_day": class_day(text), "class_time": class_time(text), class_type_col: class_type(text)}
    )


def _customer_columns(df: DataFrame, date_columns: tuple[str, ...]) -> dict[str, Column]:
    """Parsed date texts, standardised email and name, and ``client_id`` as one projection."""
    out: dict[str, Column] = {}
    for c in date_columns:
        if c in df.columns and isinstance(df.schema[c].dataType, T.StringType):
            out[c] = parse_iso_timestamp(q(c))
    email = standardize_email(q("customer_email")) if "customer_email" in df.columns else None
    name = standardize_name(q("customer_name")) if "customer_name" in df.columns else None
    if email is not None:
        out["customer_email"] = email
    if name is not None:
        out["customer_name"] = name
    out["client_id"] = client_id(email, name)
    return out


def clean_payments(raw: DataFrame) -> DataFrame:
    """Trim headers, parse the date texts, standardise email and name, add ``client_id``."""
    df = strip_columns(raw)
    return df.withColumns(_customer_columns(df, ("created_date_utc", "refunded_date_utc")))


def clean_checkout(raw: DataFrame) -> DataFrame:
    """The same header, email, name and ``client_id`` cleaning for checkout sessions."""
    df = strip_columns(raw)
    return df.withColumns(_customer_columns(df, ("created_utc",)))


def clean_links(raw: DataFrame) -> DataFrame:
    """Payment links only get their headers trimmed."""
    return strip_columns(raw)


def load_clean_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cleaned (payments, checkout_sessions, payment_links); payments carry ``_row_pos``."""
    payments = clean_payments(read_export(spark, data_dir, "payments", with_position=True))
    checkout = clean_checkout(read_export(spark, data_dir, "checkout_sessions"))
    links = clean_links(read_export(spark, data_dir, "payment_links"))
    return payments, checkout, links


def build_transactions(
    payments: DataFrame,
    checkout: DataFrame,
    links: DataFrame,
    *,
    postcode_extractor: PostcodeExtractor = outward_postcode,
    class_enricher: ClassEnricher = enrich_class_columns,
    class_source: str = "line_item_summary",
    sessions: DataFrame | None = None,
) -> DataFrame:
    """Transaction rows: payments with link names, matching sessions, postcode, class.

    Each payment row is paired with every distinct (link, client, created)
    checkout triple on its link and client, nulls matching nulls, so a
    client with several sessions on one link repeats its payments.  The
    postcode and class steps run only when their source column exists.
    ``sessions`` may pass the distinct triples already computed (for
    example materialised once for a stream); otherwise they are derived
    from ``checkout``.
    """
    require_columns(payments, TRANSACTION_REQUIRED_COLUMNS, "payments")
    require_columns(links, ["id"], "payment_links")
    require_columns(checkout, ["payment_link_id"], "checkout_sessions")
    if "client_id" not in checkout.columns:
        checkout = build_client_id(checkout)
    if "created_utc" not in checkout.columns:
        checkout = checkout.withColumn("created_utc", F.lit(None).cast("timestamp_ntz"))
    df = attach_payment_links(payments, links)
    df = match_sessions(df, sessions if sessions is not None else distinct_sessions(checkout))
    return _enrich(df, postcode_extractor, class_enricher, class_source)


def _enrich(
    df: DataFrame, postcode_extractor: PostcodeExtractor, class_enricher: ClassEnricher, class_source: str
) -> DataFrame:
    if "card_address_zip" in df.columns:
        df = df.withColumn("postcode", postcode_extractor(q("card_address_zip")))
    if class_source in df.columns:
        df = class_enricher(df, class_source)
    if "created_date_utc" in df.columns:
        df = df.withColumn("created_at", q("created_date_utc"))
    return df


def build_weighted_transactions(
    payments: DataFrame,
    checkout: DataFrame,
    links: DataFrame,
    *,
    postcode_extractor: PostcodeExtractor = outward_postcode,
    class_enricher: ClassEnricher = enrich_class_columns,
    class_source: str = "line_item_summary",
    sessions: DataFrame | None = None,
) -> DataFrame:
    """One row per payment with the number of transaction rows it stands for.

    Equivalent, for counting, summing, extremes and medians, to
    :func:`build_transactions`, whose session match repeats a payment once
    per matching session triple; here the payment carries that repeat count
    as a weight instead (see :func:`ledgerlens.operators.joins.attach_session_weight`).
    """
    require_columns(payments, TRANSACTION_REQUIRED_COLUMNS, "payments")
    require_columns(links, ["id"], "payment_links")
    require_columns(checkout, ["payment_link_id"], "checkout_sessions")
    if "client_id" not in checkout.columns:
        checkout = build_client_id(checkout)
    if "created_utc" not in checkout.columns:
        checkout = checkout.withColumn("created_utc", F.lit(None).cast("timestamp_ntz"))
    triples = sessions if sessions is not None else distinct_sessions(checkout)
    df = attach_payment_links(payments, links)
    df = attach_session_weight(df, session_counts(triples))
    return _enrich(df, postcode_extractor, class_enricher, class_source)


def weighted_transaction_rows(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Weighted transaction rows (one per payment) of the exports in ``data_dir``."""
    payments, checkout, links = load_clean_tables(spark, data_dir)
    return build_weighted_transactions(payments, checkout, links, **options)


def transaction_rows(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """The transaction rows of the exports in ``data_dir``, with ``_row_pos``."""
    payments, checkout, links = load_clean_tables(spark, data_dir)
    return build_transactions(payments, checkout, links, **options)


def transaction_columns(df: DataFrame) -> DataFrame:
    """The published columns of the transaction dataset."""
    return df.select(*[q(c) for c in TRANSACTION_COLUMNS if c in df.columns])


def build_transaction_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cleaned payments to link names and matching checkout sessions, add
    outward postcode and class day, time and type; write and return the table."""
    return write_table(transaction_columns(transaction_rows(spark, data_dir)), "transactions", scope=data_dir)


def load_primary_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the three exports, prune uninformative columns, check and write them.

    Columns that are all null, or numeric/boolean with only null, 0 or
    false, are dropped, except the ones later steps read.  Each cleaned table
    must have rows and columns.  Returns the cleaned payments.
    """
    payments, checkout, links = load_clean_tables(spark, data_dir)
    payments = payments.drop(ROW_POS)
    tables = {"payments": payments, "checkout_sessions": checkout, "payment_links": links}
    cleaned = {}
    for name, df in tables.items():
        pruned, _ = drop_empty_and_zero_columns(df, protect=PROTECTED_COLUMNS[name])
        validate_non_empty(pruned, name)
        cleaned[name] = pruned
    written = {name: write_table(df, f"clean_{name}", scope=data_dir) for name, df in cleaned.items()}
    out = written["payments"]
    wanted = [
        "id", "created_date_utc", "amount", "amount_refunded", "customer_email", "customer_name",
        "client_id", "customer_id", "card_address_zip", "payment_link_id", "line_item_summary",
    ]
    return out.select(*[q(c) for c in wanted if c in out.columns])


# The transaction dataset, stated in SQL.
BUILD_TRANSACTION_DATASET_SQL = f"""WITH {TRANSACTIONS_CTE}
SELECT id, client_id, payment_link_id, link_name, session_created, created_at, amount, amount_refunded,
       customer_id, postcode, class_day, class_time, class_type
FROM transactions"""
