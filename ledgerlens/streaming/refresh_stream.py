"""Applying later payment export rows, arriving as a stream, as upserts by payment id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.cleaning import strip_columns
from ledgerlens.plans.refresh import merge_payment_refresh
from ledgerlens.sources.exports import PAYMENTS_SCHEMA, read_export
from ledgerlens.sources.tables import latest_table, replace_table
from ledgerlens.streaming.common import checkpoint_location, read_export_stream, run_to_completion

TABLE = "payments_upserted_stream"
ARRIVED = "payment_refresh_arrived"


def stream_refresh_upsert(
    spark: SparkSession, data_dir: str, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the written payments table equal to the payments export with all arrived refresh rows applied.

    Each micro-batch goes into a table of arrived rows, one per payment id, and
    the payments table is written anew from it and the payments export as it is
    then; so payments added since the last run are there too, even when no
    refresh rows arrive.  Refresh values win, and replaying a batch gives the
    same tables.
    """
    stream = read_export_stream(
        spark, data_dir, "payment_refresh", PAYMENTS_SCHEMA, max_files_per_trigger=max_files_per_trigger
    )
    arrived_versions: list[str] = []
    table_versions: list[str] = []

    def publish() -> None:
        payments = strip_columns(read_export(spark, data_dir, "payments"))
        arrived = latest_table(spark, ARRIVED, scope=data_dir)
        if arrived is None:
            arrived = spark.createDataFrame([], PAYMENTS_SCHEMA)
        replace_table(merge_payment_refresh(payments, arrived), TABLE, table_versions, scope=data_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        arrived, fresh = latest_table(spark, ARRIVED, scope=data_dir), strip_columns(batch)
        fresh = fresh.dropDuplicates(["id"]) if arrived is None else merge_payment_refresh(arrived, fresh)
        replace_table(fresh, ARRIVED, arrived_versions, scope=data_dir)
        publish()

    run_to_completion(stream, merge, checkpoint_location(spark, data_dir, TABLE), output_mode="append")
    if not table_versions:
        publish()
    return latest_table(spark, TABLE, scope=data_dir).select(*PAYMENTS_SCHEMA.fieldNames())
