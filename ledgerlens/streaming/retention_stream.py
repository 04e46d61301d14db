"""The client retention summary maintained as payments arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.retention import SUMMARY_COLUMNS, finish_summary, summary_aggregates
from ledgerlens.operators.joins import WEIGHT
from ledgerlens.plans.primary import build_weighted_transactions, clean_checkout, clean_links, clean_payments
from ledgerlens.operators.joins import distinct_sessions
from ledgerlens.sources.exports import PAYMENTS_SCHEMA, export_state, read_export
from ledgerlens.sources.tables import materialize
from ledgerlens.streaming.common import (
    checkpoint_location,
    read_export_stream,
    result_table,
    run_to_completion,
    upsert_sink,
    use_rocksdb_state,
)

TABLE = "client_summary_stream"
KEYS = ["client_id", "postcode"]
SCHEMA = (
    "client_id string, postcode string, payments_count bigint, first_payment timestamp_ntz, "
    "last_payment timestamp_ntz, refunded_amount double, total_amount_paid double, lifetime_months double, "
    "outcome string, missed_payment int"
)


def stream_client_retention_summary(
    spark: SparkSession, data_dir: str, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Client summary over payments read as a stream, matched against the checkout
    sessions and payment links read whole; returns the written result table.

    The distinct session triples are computed once and checkpointed, so
    micro-batches do not repeat that work.  Each payment carries how many
    session-matched transaction rows it stands for, and the summary's counts, dates and
    sums are kept as running aggregates.  Lifetime and labels are derived
    from the current aggregates in every batch, so a client's outcome may
    change as payments arrive.

    Sums already made hold the sessions and links of their time.  Progress and
    result are therefore kept per state of those two exports: when one of them
    changes, the next run reads all payments again.
    """
    table = f"{TABLE}-{export_state(spark, data_dir, ('checkout_sessions', 'payment_links'))}"
    use_rocksdb_state(spark)
    payments = clean_payments(
        read_export_stream(spark, data_dir, "payments", PAYMENTS_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    )
    checkout = clean_checkout(read_export(spark, data_dir, "checkout_sessions"))
    links = clean_links(read_export(spark, data_dir, "payment_links"))
    sessions = materialize(distinct_sessions(checkout))
    rows = build_weighted_transactions(payments, checkout, links, sessions=sessions)
    grouped = (
        rows.where(F.col("client_id").isNotNull() & F.col("postcode").isNotNull())
        .groupBy("client_id", "postcode")
        .agg(*summary_aggregates(weight=WEIGHT))
    )
    sink = upsert_sink(data_dir, table, KEYS, finish=lambda b: finish_summary(b, KEYS))
    run_to_completion(grouped, sink, checkpoint_location(spark, data_dir, table))
    return result_table(spark, data_dir, table, SCHEMA).select(*SUMMARY_COLUMNS)
