"""Running per-link, per-day payment totals over the payments export as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import parse_iso_timestamp
from ledgerlens.sources.exports import PAYMENTS_SCHEMA
from ledgerlens.streaming.common import (
    checkpoint_location,
    read_export_stream,
    result_table,
    run_to_completion,
    upsert_sink,
    use_rocksdb_state,
)

TABLE = "link_daily_payments"
KEYS = ["payment_link_id", "day"]
SCHEMA = "payment_link_id string, day date, payments bigint, gross_amount double, refunded_amount double"


def link_daily_aggregates(payments: DataFrame) -> DataFrame:
    """Per (link, calendar day of the created time): distinct payments, amount, refunds.

    Repeated export lines are removed by payment id with exact (unbounded)
    streaming state: late rows may arrive long after newer ones, so no
    watermark can safely expire ids.  Rows without a parseable date are left
    out.
    """
    rows = payments.select(
        "id", "payment_link_id", "amount", "amount_refunded",
        parse_iso_timestamp("created_date_utc").alias("_created"),
    ).where(F.col("_created").isNotNull())
    # Only the needed columns reach the deduplication state, which keeps one
    # row per payment id for good.
    unique = rows.dropDuplicates(["id"])
    return unique.groupBy("payment_link_id", F.to_date("_created").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("gross_amount"),
        F.coalesce(F.sum(F.coalesce("amount_refunded", F.lit(0))), F.lit(0)).cast("double").alias("refunded_amount"),
    )


def stream_link_daily_payments(
    spark: SparkSession, data_dir: str, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-link, per-day payment counts and amounts maintained over the payments
    export read as a stream; returns the written result table."""
    use_rocksdb_state(spark)
    stream = read_export_stream(spark, data_dir, "payments", PAYMENTS_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    run_to_completion(
        link_daily_aggregates(stream), upsert_sink(data_dir, TABLE, KEYS), checkpoint_location(spark, data_dir, TABLE)
    )
    return result_table(spark, data_dir, TABLE, SCHEMA).select(*[c.split()[0] for c in SCHEMA.split(", ")])


def link_daily_aggregates_within(payments: DataFrame, lateness_days: int) -> DataFrame:
    """The same totals when no row may be more than ``lateness_days`` behind the latest day seen before.

    Later rows are left out, which lets ids and totals of older days leave the
    state.  A payment id counts once per day, with the values that came first.
    """
    day = F.to_date(parse_iso_timestamp("created_date_utc"))
    rows = payments.select("id", "payment_link_id", "amount", "amount_refunded", day.cast("timestamp").alias("_day")).where("_day is not null")
    # Days begin at midnight: half a day more keeps the last permitted day in and the one before it out.
    unique = rows.withWatermark("_day", f"{lateness_days} days 12 hours").dropDuplicates(["id", "_day"])
    return unique.groupBy("payment_link_id", "_day").agg(
        F.count("*").alias("payments"),
        F.sum("amount").cast("double").alias("gross_amount"),
        F.sum(F.coalesce("amount_refunded", F.lit(0))).cast("double").alias("refunded_amount"),
    )


def stream_link_daily_payments_within(
    spark: SparkSession, data_dir: str, *, lateness_days: int = 30, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-link, per-day totals over payments files as they arrive, forgetting ids older than
    the lateness limit; returns the written result table."""
    use_rocksdb_state(spark)
    stream = read_export_stream(spark, data_dir, "payments", PAYMENTS_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    totals = link_daily_aggregates_within(stream, lateness_days)
    table, columns = f"{TABLE}_within_{lateness_days}_days", [c.split()[0] for c in SCHEMA.split(", ")]

    def dated(batch: DataFrame) -> DataFrame:
        return batch.withColumn("day", F.to_date("_day")).select(*columns)

    run_to_completion(totals, upsert_sink(data_dir, table, KEYS, finish=dated), checkpoint_location(spark, data_dir, table))
    return result_table(spark, data_dir, table, SCHEMA).select(*columns)


# The totals, stated in SQL.
STREAM_LINK_DAILY_PAYMENTS_SQL = """
WITH dedup AS (SELECT DISTINCT * FROM payments),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(created_date_utc, '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?')
                 THEN try_cast(created_date_utc AS TIMESTAMP) END AS created_at
  FROM dedup)
SELECT payment_link_id, created_at::DATE AS day, count(*)::BIGINT AS payments,
       coalesce(sum(amount), 0)::DOUBLE AS gross_amount,
       coalesce(sum(coalesce(amount_refunded, 0)), 0)::DOUBLE AS refunded_amount
FROM dated WHERE created_at IS NOT NULL
GROUP BY payment_link_id, created_at::DATE"""
