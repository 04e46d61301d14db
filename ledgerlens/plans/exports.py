"""Jobs over single exports: cleaning steps, text extraction, checks and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import REMOVABLE_COLUMNS, REQUIRED_COLUMNS
from ledgerlens.functions.dates import parse_iso_timestamp
from ledgerlens.functions.text import (
    blank_to_null,
    class_day,
    class_time,
    class_type,
    outward_postcode as outward_postcode_expr,
    outward_postcode_inward_stripped as outward_stripped_expr,
    standardize_email,
    standardize_name,
)
from ledgerlens.operators.cleaning import (
    build_client_id,
    drop_empty_and_zero_columns,
    q,
    standardize_customer_fields as standardize_fields,
    strip_columns,
    trimmed_header,
)
from ledgerlens.operators.grouping import first_per_key, propagate_first_non_null_by_group
from ledgerlens.operators.joins import attach_payment_links, distinct_sessions, match_sessions
from ledgerlens.operators.validate import (
    duplicate_key_surplus as surplus_of,
    quality_profile,
    raise_on_empty,
    require_columns,
    required_columns_report,
    table_shape_report,
)
from ledgerlens.plans.primary import clean_checkout, clean_payments
from ledgerlens.plans.sql_text import (
    BLANK_CLEANED_CTE,
    CLEAN_PAYMENTS_CTE,
    SESSIONS_CTE,
    blank_sql,
    day_sql,
    email_sql,
    name_sql,
    postcode_sql,
    postcode_stripped_sql,
    time_sql,
    timestamp_sql,
    type_sql,
)
from ledgerlens.sources.exports import EXPORT_SCHEMAS, read_export, typed_export
from ledgerlens.sources.tables import write_table

PRIMARY_EXPORTS = ("payments", "checkout_sessions", "payment_links")


def _payments(spark: SparkSession, data_dir: str, *, with_position: bool = False) -> DataFrame:
    return strip_columns(read_export(spark, data_dir, "payments", with_position=with_position))


def trim_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export column's header before and after trimming surrounding white space."""
    rows = []
    for name in PRIMARY_EXPORTS:
        for i, c in enumerate(read_export(spark, data_dir, name).columns):
            t = trimmed_header(c)
            rows.append((name, i + 1, c, t, t != c))
    return spark.createDataFrame(
        rows, "dataset string, position int, original_name string, trimmed_name string, changed boolean"
    )


def parse_export_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment and refund date texts parsed to timestamps; bad or impossible dates give null."""
    p = _payments(spark, data_dir)
    return p.select(
        "id",
        F.col("created_date_utc").alias("created_text"),
        parse_iso_timestamp("created_date_utc").alias("created_at"),
        parse_iso_timestamp("refunded_date_utc").alias("refunded_at"),
    )


def blank_strings_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer id and checkout class text trimmed, with blank-like values null."""
    p = _payments(spark, data_dir)
    return p.select(
        "id",
        blank_to_null("customer_id").alias("customer_id"),
        blank_to_null("checkout_line_item_summary").alias("checkout_summary"),
    )


def standardize_customer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkout session emails lower-cased and trimmed, names trimmed, blank forms null."""
    s = strip_columns(read_export(spark, data_dir, "checkout_sessions"))
    return s.select(
        "id",
        standardize_email("customer_email").alias("email"),
        standardize_name("customer_name").alias("name"),
    )


def client_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment's client identity: standardised email, else standardised name."""
    p = build_client_id(standardize_fields(_payments(spark, data_dir)))
    return p.select("id", "client_id")


def extract_class_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekday named in each payment's class text, as a full name."""
    p = _payments(spark, data_dir)
    return p.select("id", F.col("line_item_summary").alias("text"), class_day("line_item_summary").alias("class_day"))


def extract_class_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first am/pm class time or range of each payment's class text, normalised."""
    p = _payments(spark, data_dir)
    return p.select("id", F.col("line_item_summary").alias("text"), class_time("line_item_summary").alias("class_time"))


def extract_class_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class type of each payment: ASC when the word asc appears, else ACD."""
    p = _payments(spark, data_dir)
    return p.select("id", F.col("line_item_summary").alias("text"), class_type("line_item_summary").alias("class_type"))


def class_schedule_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day, time and type for each distinct class text, with how many payments carry it.

    The texts are grouped first, so each distinct text is parsed once.
    """
    p = _payments(spark, data_dir)
    texts = (
        p.where(F.col("line_item_summary").isNotNull())
        .groupBy(F.col("line_item_summary").alias("text"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("payments"))
    )
    return texts.select(
        "text", class_day("text").alias("class_day"), class_time("text").alias("class_time"),
        class_type("text").alias("class_type"), "payments",
    )


def outward_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow-listed outward postcode of each payment's card postcode (greedy match)."""
    p = _payments(spark, data_dir)
    return p.select("id", F.col("card_address_zip").alias("zip"), outward_postcode_expr(q("card_address_zip")).alias("postcode"))


def outward_postcode_inward_stripped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow-listed outward postcode after removing the inward code."""
    p = _payments(spark, data_dir)
    return p.select("id", F.col("card_address_zip").alias("zip"), outward_stripped_expr(q("card_address_zip")).alias("postcode"))


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with both a client identity and an allow-listed outward postcode."""
    p = build_client_id(standardize_fields(_payments(spark, data_dir)))
    keyed = p.select("id", "client_id", outward_postcode_expr(q("card_address_zip")).alias("postcode"))
    return keyed.dropna(subset=["client_id", "postcode"])


def drop_removable_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payments columns left after removing the listed removable columns."""
    cols = _payments(spark, data_dir).columns
    drop = set(REMOVABLE_COLUMNS)
    rows = [(c, i + 1) for i, c in enumerate(cols) if c not in drop]
    return spark.createDataFrame(rows, "column string, position int")


def drop_empty_zero_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which payments columns carry information (kept) and which are dropped."""
    _, decisions = drop_empty_and_zero_columns(_payments(spark, data_dir))
    return spark.createDataFrame(decisions, "column string, position int, kept boolean")


def missing_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each export has each column the jobs require; fails when any is missing."""
    tables = {n: read_export(spark, data_dir, n) for n in PRIMARY_EXPORTS}
    for name, df in tables.items():
        require_columns(strip_columns(df), REQUIRED_COLUMNS[name], name)
    return required_columns_report(spark, tables, REQUIRED_COLUMNS)


def empty_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each export; fails naming any empty export."""
    tables = {n: read_export(spark, data_dir, n) for n in PRIMARY_EXPORTS}
    rows = table_shape_report(tables).collect()
    raise_on_empty(rows)
    return spark.createDataFrame(rows, "dataset string, rows bigint, columns int, empty boolean")


TYPED_REQUIRED = ("id", "created_date_utc", "amount", "payment_link_id", "customer_email", "customer_name")


def typed_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Export ``name`` with headers trimmed and its declared schema applied."""
    df = strip_columns(read_export(spark, data_dir, name))
    if name in ("payments", "payment_refresh"):
        require_columns(df, TYPED_REQUIRED, name)
        return typed_export(df, EXPORT_SCHEMAS[name])
    return typed_export(df, EXPORT_SCHEMAS[name], date_columns=())


def typed_payments_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with the declared schema, null tokens nulled and dates parsed; the
    checkout sessions and payment links are typed the same way.  All three are written."""
    typed = {n: typed_table(spark, data_dir, n) for n in PRIMARY_EXPORTS}
    written = {n: write_table(df, f"typed_{n}", scope=data_dir) for n, df in typed.items()}
    return written["payments"]


def dedupe_payments(df: DataFrame) -> DataFrame:
    """One row per payment id; repeated export lines are identical, so any copy serves."""
    return df.dropDuplicates(["id"])


def dedupe_payment_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payments export with repeated lines removed, written as ``payments_deduplicated``."""
    deduped = dedupe_payments(read_export(spark, data_dir, "payments"))
    return write_table(deduped, "payments_deduplicated", scope=data_dir)


SURPLUS_CHECKS = (
    ("payments", ("id",)),
    ("payment_refresh", ("id",)),
    ("checkout_sessions", ("id",)),
    ("payment_links", ("id",)),
    ("checkout_sessions", ("payment_link_id", "customer_email", "customer_name", "created_utc")),
)


def duplicate_key_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus rows and repeated key values per export key."""
    out = None
    for name, keys in SURPLUS_CHECKS:
        df = strip_columns(read_export(spark, data_dir, name))
        part = surplus_of(df, keys).select(
            F.lit(name).alias("dataset"), F.lit(", ".join(keys)).alias("key_columns"), "surplus", "duplicated_keys"
        )
        out = part if out is None else out.unionByName(part)
    return out


def export_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payments column: type, null count, null share and exact distinct count."""
    return quality_profile(read_export(spark, data_dir, "payments"))


def approx_export_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payments column profile with sketched distinct counts for wide or large exports."""
    return quality_profile(read_export(spark, data_dir, "payments"), approx=True)


def _blank_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _payments(spark, data_dir, with_position=True)
    return p.withColumns(
        {
            "customer_id": blank_to_null("customer_id"),
            "checkout_line_item_summary": blank_to_null("checkout_line_item_summary"),
        }
    )


def first_summary_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer id's first non-blank checkout class text in export order."""
    firsts = first_per_key(_blank_cleaned(spark, data_dir), "customer_id", "checkout_line_item_summary")
    return firsts.select("customer_id", F.col("checkout_line_item_summary").alias("checkout_summary"))


def fill_checkout_summary_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing checkout class text filled with the customer's first known value."""
    filled = propagate_first_non_null_by_group(
        _blank_cleaned(spark, data_dir), "customer_id", "checkout_line_item_summary"
    )
    return filled.select("id", "customer_id", F.col("checkout_line_item_summary").alias("checkout_summary"))


def join_payment_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment with its link's name and active flag."""
    p = _payments(spark, data_dir)
    links = strip_columns(read_export(spark, data_dir, "payment_links"))
    joined = attach_payment_links(
        p.select("id", "payment_link_id"), links, columns={"name": "link_name", "active": "link_active"}
    )
    return joined.select("id", "payment_link_id", "link_name", "link_active")


def distinct_checkout_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (link, client identity, creation time) among checkout sessions."""
    return distinct_sessions(clean_checkout(read_export(spark, data_dir, "checkout_sessions")))


def match_checkout_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment paired with every distinct session of its client on its link."""
    payments = clean_payments(read_export(spark, data_dir, "payments")).select("id", "client_id", "payment_link_id")
    sessions = distinct_sessions(clean_checkout(read_export(spark, data_dir, "checkout_sessions")))
    return match_sessions(payments, sessions).select("id", "client_id", "payment_link_id", "session_created")


def link_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment link: name, distinct payments, amounts, refunds and distinct clients.

    Payments are deduplicated by id first; the per-link sums then combine
    partially on the map side, so the busiest link is no bottleneck.  The
    link names join the small aggregated result.
    """
    cleaned = clean_payments(read_export(spark, data_dir, "payments"))
    p = dedupe_payments(cleaned.select("id", "payment_link_id", "amount", "amount_refunded", "client_id"))
    totals = p.groupBy("payment_link_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("gross_amount"),
        F.coalesce(F.sum(F.coalesce("amount_refunded", F.lit(0))), F.lit(0)).cast("double").alias("refunded_amount"),
        F.count_distinct("client_id").cast("bigint").alias("clients"),
    )
    links = strip_columns(read_export(spark, data_dir, "payment_links"))
    named = attach_payment_links(totals, links)
    return named.select("payment_link_id", "link_name", "payments", "gross_amount", "refunded_amount", "clients")


# ---- Reference SQL (DuckDB) of the jobs above ----

PARSE_EXPORT_TIMESTAMPS_SQL = f"""
SELECT id, created_date_utc AS created_text, {timestamp_sql('created_date_utc')} AS created_at,
       {timestamp_sql('refunded_date_utc')} AS refunded_at
FROM payments"""

BLANK_STRINGS_TO_NULL_SQL = f"""
SELECT id, {blank_sql('customer_id')} AS customer_id,
       {blank_sql('checkout_line_item_summary')} AS checkout_summary
FROM payments"""

STANDARDIZE_CUSTOMER_FIELDS_SQL = f"""
SELECT id, {email_sql('customer_email')} AS email, {name_sql('customer_name')} AS name
FROM checkout_sessions"""

CLIENT_IDENTITY_SQL = f"""
SELECT id, coalesce({email_sql('customer_email')}, {name_sql('customer_name')}) AS client_id
FROM payments"""

EXTRACT_CLASS_DAY_SQL = f"SELECT id, line_item_summary AS text, {day_sql('line_item_summary')} AS class_day FROM payments"

EXTRACT_CLASS_TIME_SQL = f"SELECT id, line_item_summary AS text, {time_sql('line_item_summary')} AS class_time FROM payments"

EXTRACT_CLASS_TYPE_SQL = f"SELECT id, line_item_summary AS text, {type_sql('line_item_summary')} AS class_type FROM payments"

CLASS_SCHEDULE_ATTRIBUTES_SQL = f"""
SELECT text, {day_sql('text')} AS class_day, {time_sql('text')} AS class_time,
       {type_sql('text')} AS class_type, payments
FROM (SELECT line_item_summary AS text, count(*)::BIGINT AS payments
      FROM payments WHERE line_item_summary IS NOT NULL GROUP BY line_item_summary)"""

OUTWARD_POSTCODE_SQL = f"SELECT id, card_address_zip AS zip, {postcode_sql('card_address_zip')} AS postcode FROM payments"

OUTWARD_POSTCODE_INWARD_STRIPPED_SQL = (
    f"SELECT id, card_address_zip AS zip, {postcode_stripped_sql('card_address_zip')} AS postcode FROM payments"
)

DROP_NULL_KEYS_SQL = f"""
SELECT * FROM (
  SELECT id, coalesce({email_sql('customer_email')}, {name_sql('customer_name')}) AS client_id,
         {postcode_sql('card_address_zip')} AS postcode
  FROM payments)
WHERE client_id IS NOT NULL AND postcode IS NOT NULL"""

DEDUPE_PAYMENT_EXPORT_SQL = "SELECT DISTINCT * FROM payments"

DUPLICATE_KEY_SURPLUS_SQL = """
WITH checks AS (
  SELECT 'payments' AS dataset, 'id' AS key_columns, count(*) AS n FROM payments GROUP BY id
  UNION ALL SELECT 'payment_refresh', 'id', count(*) FROM payment_refresh GROUP BY id
  UNION ALL SELECT 'checkout_sessions', 'id', count(*) FROM checkout_sessions GROUP BY id
  UNION ALL SELECT 'payment_links', 'id', count(*) FROM payment_links GROUP BY id
  UNION ALL SELECT 'checkout_sessions', 'payment_link_id, customer_email, customer_name, created_utc', count(*)
    FROM checkout_sessions GROUP BY payment_link_id, customer_email, customer_name, created_utc)
SELECT dataset, key_columns, sum(n - 1)::BIGINT AS surplus, count(*) FILTER (WHERE n > 1)::BIGINT AS duplicated_keys
FROM checks GROUP BY dataset, key_columns"""

EMPTY_TABLE_CHECK_SQL = """
SELECT 'payments' AS dataset, count(*)::BIGINT AS rows, 34 AS columns, count(*) = 0 AS empty FROM payments
UNION ALL SELECT 'checkout_sessions', count(*)::BIGINT, 11, count(*) = 0 FROM checkout_sessions
UNION ALL SELECT 'payment_links', count(*)::BIGINT, 7, count(*) = 0 FROM payment_links"""

FIRST_SUMMARY_PER_CUSTOMER_SQL = f"WITH {BLANK_CLEANED_CTE}\nSELECT customer_id, first_summary AS checkout_summary FROM first_summary"

FILL_CHECKOUT_SUMMARY_BY_CUSTOMER_SQL = (
    f"WITH {BLANK_CLEANED_CTE}\nSELECT id, customer_id, filled_summary AS checkout_summary FROM filled"
)

JOIN_PAYMENT_LINKS_SQL = """
SELECT p.id, p.payment_link_id, l.name AS link_name, l.active AS link_active
FROM payments p LEFT JOIN payment_links l ON p.payment_link_id = l.id"""

DISTINCT_CHECKOUT_SESSIONS_SQL = f"WITH {SESSIONS_CTE}\nSELECT * FROM sessions"

MATCH_CHECKOUT_SESSIONS_SQL = f"""WITH {CLEAN_PAYMENTS_CTE},{SESSIONS_CTE}
SELECT p.id, p.client_id, p.payment_link_id, s.session_created
FROM clean_payments p
LEFT JOIN sessions s ON p.payment_link_id IS NOT DISTINCT FROM s.payment_link_id
                    AND p.client_id IS NOT DISTINCT FROM s.client_id"""

LINK_PAYMENT_TOTALS_SQL = f"""WITH dedup AS (SELECT DISTINCT * FROM payments),
cleaned AS (
  SELECT id, payment_link_id, amount, amount_refunded,
         coalesce({email_sql('customer_email')}, {name_sql('customer_name')}) AS client_id
  FROM dedup)
SELECT c.payment_link_id, any_value(l.name) AS link_name, count(*)::BIGINT AS payments,
       coalesce(sum(c.amount), 0)::DOUBLE AS gross_amount,
       coalesce(sum(coalesce(c.amount_refunded, 0)), 0)::DOUBLE AS refunded_amount,
       count(DISTINCT c.client_id)::BIGINT AS clients
FROM cleaned c LEFT JOIN payment_links l ON c.payment_link_id = l.id
GROUP BY c.payment_link_id"""

