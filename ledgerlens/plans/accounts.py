"""Clients and money for the accounts: one client per payment, and monthly cash statements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import trim_space
from ledgerlens.operators.cleaning import strip_columns
from ledgerlens.operators.links import linked_groups
from ledgerlens.plans.exports import dedupe_payments
from ledgerlens.plans.primary import clean_payments
from ledgerlens.plans.sql_text import timestamp_sql, trim_sql
from ledgerlens.sources.exports import read_export

MONEY = "decimal(28,2)"


def _identifier(kind: str, value: Column) -> Column:
    """The trimmed value marked with its kind; blank values, ``nan`` and ``none`` in any case are null."""
    trimmed = trim_space(value)
    return F.when(~F.lower(trimmed).isin("", "nan", "none"), F.concat(F.lit(kind), trimmed))


def resolve_clients(payments: DataFrame) -> DataFrame:
    """(id, resolved_client): payments that share an email or customer id, directly or by a chain, have one client.

    The client is named by its least payment id.  Names link only payments that
    have neither an email nor a customer id; payments without any of the three
    are clients of their own.
    """
    email, customer = _identifier("email:", F.lower("customer_email")), _identifier("customer:", F.col("customer_id"))
    known = dedupe_payments(payments.select("id", "customer_email", "customer_id", "customer_name")).select("id", email.alias("a"), customer.alias("b"), _identifier("name:", F.col("customer_name")).alias("name"))
    keyed = known.select("id", F.coalesce("a", "b", "name", F.concat(F.lit("payment:"), "id")).alias("value"))
    groups = linked_groups(known.select("a", "b").where("a is not null and b is not null"))
    # One row per identifier from here on, so that busy clients don't weigh on the joins between groups.
    firsts = keyed.groupBy("value").agg(F.min("id").alias("first")).join(groups, "value", "left").withColumn("group", F.coalesce("group", "value"))
    clients = firsts.groupBy("group").agg(F.min("first").alias("resolved_client"))
    return keyed.join(firsts.join(clients, "group").select("value", "resolved_client"), "value").select("id", "resolved_client")


def resolve_client_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client of every payment, whichever email or customer id it was made with."""
    return resolve_clients(strip_columns(read_export(spark, data_dir, "payments")))


def monthly_cash_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money received, fees, refunds and running balance per currency and month.

    Refunds count in the month they were paid back, or in the payment's month if
    that date is not valid.  Months without money between a currency's first and
    last have a row too; money without a valid month has a row with a null month
    and no balance.  Failed payments moved no money.
    """
    columns = ["id", "status", "currency", "created_date_utc", "refunded_date_utc", "amount", "fee", "amount_refunded"]
    payments = dedupe_payments(clean_payments(read_export(spark, data_dir, "payments")).select(columns)).where("status <> 'Failed'")
    none = F.lit(0).cast("decimal(18,2)")
    paid = F.struct(F.trunc("created_date_utc", "month").alias("month"), F.col("amount").alias("received"), F.col("fee").alias("fees"), none.alias("refunded"))
    back = F.struct(F.trunc(F.coalesce("refunded_date_utc", "created_date_utc"), "month").alias("month"), none.alias("received"), none.alias("fees"), F.col("amount_refunded").alias("refunded"))
    moved = payments.select("currency", F.explode(F.when(F.col("amount_refunded") > 0, F.array(paid, back)).otherwise(F.array(paid))).alias("m")).select("currency", "m.*")
    totals = moved.groupBy("currency", "month").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c) for c in ("received", "fees", "refunded")])
    by_month = Window.partitionBy("currency").orderBy(F.asc_nulls_last("month"))
    following = totals.withColumn("until", F.coalesce(F.add_months(F.lead("month").over(by_month), -1), "month"))
    every = following.select("*", F.posexplode_outer(F.expr("sequence(month, until, interval 1 month)")).alias("later", "each"))
    filled = every.select("currency", F.col("each").alias("month"), *[F.when(F.col("later") > 0, F.lit(0)).otherwise(F.col(c)).cast(MONEY).alias(c) for c in ("received", "fees", "refunded")])
    net = filled.withColumn("net", (F.col("received") - F.col("fees") - F.col("refunded")).cast(MONEY))
    balance = F.sum("net").over(by_month.rowsBetween(Window.unboundedPreceding, 0)).cast(MONEY)
    return net.withColumn("balance", F.when(F.col("month").isNotNull(), balance))


# ---- Reference SQL (DuckDB) of the jobs above ----


def _identifier_sql(kind: str, value: str) -> str:
    return f"CASE WHEN lower({trim_sql(value)}) NOT IN ('', 'nan', 'none') THEN '{kind}:' || {trim_sql(value)} END"


RESOLVE_CLIENT_IDENTITIES_SQL = f"""WITH RECURSIVE known AS (
  SELECT DISTINCT id, {_identifier_sql('email', 'lower(customer_email)')} AS email,
         {_identifier_sql('customer', 'customer_id')} AS customer, {_identifier_sql('name', 'customer_name')} AS name
  FROM payments),
links AS (
  SELECT email AS a, customer AS b FROM known WHERE email IS NOT NULL AND customer IS NOT NULL
  UNION SELECT customer, email FROM known WHERE email IS NOT NULL AND customer IS NOT NULL),
reached AS (SELECT a, a AS b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
groups AS (SELECT a, min(b) AS least FROM reached GROUP BY a)
SELECT id, min(id) OVER (PARTITION BY coalesce(least, email, customer, name, 'payment:' || id)) AS resolved_client
FROM known LEFT JOIN groups ON a = coalesce(email, customer)"""

MONTHLY_CASH_STATEMENT_SQL = f"""WITH paid AS (
  SELECT DISTINCT id, currency, amount, fee, amount_refunded, {timestamp_sql('created_date_utc')} AS created,
         {timestamp_sql('refunded_date_utc')} AS refunded_at
  FROM payments WHERE status <> 'Failed'),
moved AS (
  SELECT currency, date_trunc('month', created)::DATE AS month, amount AS received, fee AS fees, 0 AS refunded FROM paid
  UNION ALL
  SELECT currency, date_trunc('month', coalesce(refunded_at, created))::DATE, 0, 0, amount_refunded FROM paid WHERE amount_refunded > 0),
months AS (
  SELECT currency, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
  FROM moved WHERE month IS NOT NULL GROUP BY currency
  UNION ALL SELECT DISTINCT currency, NULL::DATE FROM moved WHERE month IS NULL),
totals AS (
  SELECT m.currency, m.month, coalesce(sum(received), 0) AS received, coalesce(sum(fees), 0) AS fees, coalesce(sum(refunded), 0) AS refunded
  FROM months m LEFT JOIN moved v ON v.currency IS NOT DISTINCT FROM m.currency AND v.month IS NOT DISTINCT FROM m.month GROUP BY ALL)
SELECT *, received - fees - refunded AS net,
       CASE WHEN month IS NOT NULL THEN sum(received - fees - refunded) OVER (PARTITION BY currency ORDER BY month NULLS LAST) END AS balance
FROM totals"""
