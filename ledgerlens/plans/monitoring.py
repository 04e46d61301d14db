"""Business monitoring over the exports: refunds, checkout conversion, cohorts and abandoned checkouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import strip_columns
from ledgerlens.plans.exports import dedupe_payments
from ledgerlens.plans.primary import clean_checkout, clean_payments
from ledgerlens.plans.sql_text import email_sql, name_sql, timestamp_sql
from ledgerlens.sources.exports import read_export


def _clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_payments(read_export(spark, data_dir, "payments"))


def refund_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross and refunded amounts per month of payment, and the refunded share.

    A refund belongs to the month of its payment.  Payments without a valid
    date form one row with a null month.
    """
    payments = dedupe_payments(_clean_payments(spark, data_dir).select("id", "created_date_utc", "amount", "amount_refunded"))
    totals = payments.groupBy(F.trunc("created_date_utc", "month").alias("month")).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("gross_amount"),
        F.coalesce(F.sum("amount_refunded"), F.lit(0)).cast("double").alias("refunded_amount"),
    )
    return totals.withColumn("refund_rate", F.try_divide("refunded_amount", "gross_amount"))


def client_session_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment link: checkout sessions, how many completed, and how many a payment names."""
    sessions = strip_columns(read_export(spark, data_dir, "checkout_sessions")).select("id", "payment_link_id", "status")
    payments = strip_columns(read_export(spark, data_dir, "payments"))
    paid = payments.where(F.col("checkout_session_id").isNotNull()).select(F.col("checkout_session_id").alias("id")).distinct()
    marked = sessions.dropDuplicates(["id"]).join(paid.withColumn("paid", F.lit(True)), "id", "left")
    counts = marked.groupBy("payment_link_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("status") == "complete").alias("completed_sessions"),
        F.count("paid").alias("sessions_with_payment"),
    )
    return counts.select(
        "payment_link_id", "sessions", "completed_sessions",
        (F.col("completed_sessions") / F.col("sessions")).alias("completed_share"),
        "sessions_with_payment",
        (F.col("sessions_with_payment") / F.col("sessions")).alias("payment_share"),
    )


def monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new clients who pay again in every later month.

    One shuffle brings together the distinct months of each client, which are
    few; all that follows works on one row per cohort.
    """
    months = _clean_payments(spark, data_dir).select("client_id", F.trunc("created_date_utc", "month").alias("month"))
    clients = months.where("client_id is not null and month is not null").groupBy("client_id").agg(F.collect_set("month").alias("months"))
    active = clients.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    cohorts = (
        active.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("cohort_month")
        .agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("active"), F.max("month").alias("last"))
        .withColumn("latest", F.max("last").over(Window.partitionBy(F.lit(0))))
    )
    every = cohorts.withColumn("month", F.explode(F.expr("sequence(cohort_month, latest, interval 1 month)")))
    cohort_clients = F.element_at("active", F.col("cohort_month"))
    active_clients = F.coalesce(F.try_element_at("active", F.col("month")), F.lit(0).cast("bigint"))
    return every.select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        cohort_clients.alias("cohort_clients"),
        active_clients.alias("active_clients"),
        (active_clients / cohort_clients).alias("retention"),
    )


def abandoned_checkout_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every expired checkout session, the client's next payment on the same link.

    Sessions and payments of a client and link are read once in descending time,
    carrying the latest payment seen, so busy clients don't multiply rows.
    Failed payments and those without a valid date don't count; sessions without
    a client or link have no next payment.
    """
    sessions = (
        clean_checkout(read_export(spark, data_dir, "checkout_sessions")).where("status = 'expired'").dropDuplicates(["id"])
        .select("client_id", "payment_link_id", F.col("created_utc").alias("at"), F.col("id").alias("session_id"))
    )
    known = F.col("client_id").isNotNull() & F.col("payment_link_id").isNotNull()
    payments = (
        _clean_payments(spark, data_dir)
        .where(known & F.col("created_date_utc").isNotNull() & ~F.col("status").eqNullSafe("Failed"))
        .select("client_id", "payment_link_id", F.col("created_date_utc").alias("at"), F.struct("id", F.col("created_date_utc").alias("at")).alias("payment"))
    )
    # At equal times payments come before sessions, and the least payment id comes last.
    latest_first = Window.partitionBy("client_id", "payment_link_id").orderBy(F.desc("at"), F.desc_nulls_last("payment.id"))
    both = sessions.where(known).unionByName(payments, allowMissingColumns=True)
    following = both.withColumn("next", F.last("payment", ignorenulls=True).over(latest_first.rowsBetween(Window.unboundedPreceding, 0)))
    found = following.where("session_id is not null").drop("payment").unionByName(sessions.where(~known), allowMissingColumns=True)
    return found.select(
        "session_id", "client_id", "payment_link_id", F.col("at").alias("session_created"),
        F.col("next.id").alias("next_payment_id"), F.col("next.at").alias("next_payment_at"),
    )


# ---- Reference SQL (DuckDB) of the jobs above ----

_CLIENT = f"coalesce({email_sql('customer_email')}, {name_sql('customer_name')})"

REFUND_RATE_BY_MONTH_SQL = f"""WITH dedup AS (SELECT DISTINCT * FROM payments)
SELECT date_trunc('month', {timestamp_sql('created_date_utc')})::DATE AS month,
       coalesce(sum(amount), 0)::DOUBLE AS gross_amount,
       coalesce(sum(amount_refunded), 0)::DOUBLE AS refunded_amount,
       coalesce(sum(amount_refunded), 0)::DOUBLE / nullif(sum(amount)::DOUBLE, 0) AS refund_rate
FROM dedup GROUP BY 1"""

CLIENT_SESSION_CONVERSION_SQL = """WITH sessions AS (SELECT DISTINCT * FROM checkout_sessions)
SELECT payment_link_id, count(*) AS sessions,
       count(*) FILTER (WHERE status = 'complete') AS completed_sessions,
       count(*) FILTER (WHERE status = 'complete') / count(*) AS completed_share,
       count(*) FILTER (WHERE paid) AS sessions_with_payment,
       count(*) FILTER (WHERE paid) / count(*) AS payment_share
FROM (SELECT *, EXISTS (SELECT 1 FROM payments p WHERE p.checkout_session_id = s.id) AS paid FROM sessions s)
GROUP BY payment_link_id"""

MONTHLY_COHORT_RETENTION_SQL = f"""WITH activity AS (
  SELECT DISTINCT {_CLIENT} AS client_id, date_trunc('month', {timestamp_sql('created_date_utc')})::DATE AS month
  FROM payments),
known AS (SELECT * FROM activity WHERE client_id IS NOT NULL AND month IS NOT NULL),
firsts AS (SELECT client_id, min(month) AS cohort_month FROM known GROUP BY client_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_clients FROM firsts GROUP BY cohort_month),
calendar AS (
  SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM known),
active AS (
  SELECT cohort_month, month, count(*) AS n FROM known JOIN firsts USING (client_id) GROUP BY cohort_month, month)
SELECT s.cohort_month, date_diff('month', s.cohort_month, c.month)::INT AS months_since, cohort_clients,
       coalesce(n, 0) AS active_clients, coalesce(n, 0) / cohort_clients AS retention
FROM sizes s JOIN calendar c ON c.month >= s.cohort_month
LEFT JOIN active a ON a.cohort_month = s.cohort_month AND a.month = c.month"""

ABANDONED_CHECKOUT_RECOVERY_SQL = f"""WITH sessions AS (
  SELECT DISTINCT id AS session_id, {_CLIENT} AS client_id, payment_link_id, created_utc AS session_created
  FROM checkout_sessions WHERE status = 'expired'),
paid AS (
  SELECT DISTINCT id, {_CLIENT} AS client_id, payment_link_id, {timestamp_sql('created_date_utc')} AS created_at
  FROM payments WHERE status IS DISTINCT FROM 'Failed'),
ranked AS (
  SELECT s.*, p.id AS next_payment_id, p.created_at AS next_payment_at,
         row_number() OVER (PARTITION BY s.session_id ORDER BY p.created_at, p.id) AS place
  FROM sessions s LEFT JOIN paid p
    ON p.client_id = s.client_id AND p.payment_link_id = s.payment_link_id AND p.created_at >= s.session_created)
SELECT session_id, client_id, payment_link_id, session_created, next_payment_id, next_payment_at
FROM ranked WHERE place = 1"""
