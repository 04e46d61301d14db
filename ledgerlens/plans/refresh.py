"""Merging a later payments export into the payments table, and keeping the
client summary in step with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import q, strip_columns
from ledgerlens.operators.retention import build_client_summary
from ledgerlens.plans.primary import build_weighted_transactions, clean_checkout, clean_links, clean_payments
from ledgerlens.plans.sql_text import TRANSACTIONS_CTE, summary_select
from ledgerlens.sources.exports import ROW_POS, read_export
from ledgerlens.sources.tables import write_table

MERGED_PAYMENTS = "payments_merged"


def merge_payment_refresh(base: DataFrame, refresh: DataFrame, key: str = "id") -> DataFrame:
    """Upsert ``refresh`` into ``base`` by ``key``: refresh rows win, new ids are added.

    Repeated lines collapse to one row per id.  Both sides are shuffled once
    on the id (the anti-join and the de-duplication share that
    partitioning); values are copied unchanged.  Merging the same refresh
    again gives the same table.
    """
    fresh = refresh.select(*base.columns).dropDuplicates([key])
    kept = base.join(fresh.select(F.col(key).alias("_rid")), F.col(key) == F.col("_rid"), "left_anti")
    return kept.dropDuplicates([key]).unionByName(fresh)


def merged_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The present payments export with the present refresh applied; nothing of earlier runs counts."""
    payments, refresh = (strip_columns(read_export(spark, data_dir, name)) for name in ("payments", "payment_refresh"))
    return merge_payment_refresh(payments, refresh)


def merged_payments_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged payments with ``_row_pos``: the refresh's rows first, then the remaining payments.

    Taking each id's first row in that order is the merge itself.
    """
    sides = []
    for source, name in enumerate(("payment_refresh", "payments")):
        rows = strip_columns(read_export(spark, data_dir, name, with_position=True))
        sides.append(rows.withColumn(ROW_POS, F.struct(F.lit(source).alias("source"), F.col(ROW_POS).alias("row"))))
    refresh, payments = sides
    columns = payments.columns
    first = payments.unionByName(refresh.select(*columns)).groupBy("id").agg(F.min_by(F.struct(*[q(c) for c in columns]), ROW_POS).alias("first"))
    return first.select("first.*")


def upsert_payment_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the later payments export into the payments table by payment id and
    write the merged table in place of the previous version."""
    return write_table(merged_payments(spark, data_dir), MERGED_PAYMENTS, scope=data_dir)


def _summary_for(payments_clean: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    checkout = clean_checkout(read_export(spark, data_dir, "checkout_sessions"))
    links = clean_links(read_export(spark, data_dir, "payment_links"))
    return build_client_summary(build_weighted_transactions(payments_clean, checkout, links))


def refreshed_client_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client summary over the merged payments, written as the new version of ``client_summary``.

    It is computed in full: exports, sessions and links may all have changed
    since the last summary was written.
    """
    summary = _summary_for(clean_payments(merged_payments(spark, data_dir)), spark, data_dir)
    return write_table(summary, "client_summary", scope=data_dir)


# The merge, stated in SQL: refresh rows win, repeated lines collapse.
UPSERT_PAYMENT_REFRESH_SQL = """
SELECT DISTINCT * FROM payment_refresh
UNION ALL
SELECT DISTINCT * FROM payments WHERE id NOT IN (SELECT id FROM payment_refresh)"""

# The client summary over the merged payments: the transaction SQL reads a
# relation named ``payments``, so the merged rows are bound to that name.
REFRESHED_CLIENT_SUMMARY_SQL = (
    "WITH payments AS (" + UPSERT_PAYMENT_REFRESH_SQL + "),\n"
    + TRANSACTIONS_CTE.lstrip()
    + "\n"
    + summary_select("transactions")
)
