"""The customer-level rollup on the processor customer id, maintained over a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.customer_rollup import customer_aggregates, finish_rollup
from ledgerlens.sources.exports import PAYMENTS_SCHEMA, row_position
from ledgerlens.streaming.common import (
    checkpoint_location,
    read_export_stream,
    result_table,
    run_to_completion,
    upsert_sink,
    use_rocksdb_state,
)

TABLE = "client_level_unified_stream"
KEYS = ["customer_id"]
OUTPUT = [
    "customer_id", "payments_count", "first_payment", "last_payment", "total_amount_paid", "monthly_payment",
    "postcode_outward", "class_day", "class_time", "class_type", "lifetime_months",
]
SCHEMA = (
    "customer_id string, payments_count bigint, first_payment timestamp_ntz, last_payment timestamp_ntz, "
    "total_amount_paid double, monthly_payment double, postcode_outward string, class_day string, "
    "class_time string, class_type string, lifetime_months double"
)


def stream_unified_client_rollup(
    spark: SparkSession, data_dir: str, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Customer-level rollup over the payments export read as a stream; returns the
    written result table, equal to the batch rollup once all rows have arrived."""
    use_rocksdb_state(spark)
    stream = read_export_stream(spark, data_dir, "payments", PAYMENTS_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    sink = upsert_sink(data_dir, TABLE, KEYS, finish=finish_rollup)
    run_to_completion(customer_aggregates(stream, row_position()), sink, checkpoint_location(spark, data_dir, TABLE))
    return result_table(spark, data_dir, TABLE, SCHEMA).select(*OUTPUT)
