"""Jobs give the same results on CSV exports as on the same data in Parquet."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as pacsv
import pyarrow.parquet as pq

from ledgerlens.config import NULL_TOKENS
from ledgerlens.plans import exports, retention, unified

from test_reference_sql import normalise


def _without_null_tokens(table: pa.Table) -> pa.Table:
    """Text cells equal to a missing-value token become real nulls (CSV cannot tell them apart)."""
    cols = []
    for field, col in zip(table.schema, table.columns):
        if pa.types.is_string(field.type):
            col = pc.if_else(pc.is_in(col, value_set=pa.array(list(NULL_TOKENS))), pa.scalar(None, pa.string()), col)
        cols.append(col)
    return pa.table(cols, schema=table.schema)


def _rows(df):
    return sorted((tuple(normalise(x) for x in r) for r in df.collect()), key=repr)


def test_csv_and_parquet_exports_agree(spark, sf0001, scratch_dir):
    pq_dir = os.path.join(scratch_dir, "parquet")
    csv_dir = os.path.join(scratch_dir, "csv")
    os.makedirs(pq_dir)
    os.makedirs(csv_dir)
    for name in ("payments", "checkout_sessions", "payment_links", "payment_refresh"):
        table = _without_null_tokens(pq.read_table(os.path.join(sf0001, f"{name}.parquet")))
        pq.write_table(table, os.path.join(pq_dir, f"{name}.parquet"))
        pacsv.write_csv(table, os.path.join(csv_dir, f"{name}.csv"))
    for job in (
        retention.client_retention_summary,
        retention.client_class_features,
        unified.client_level_unified,
        exports.fill_checkout_summary_by_customer,
        exports.link_payment_totals,
    ):
        assert _rows(job(spark, csv_dir)) == _rows(job(spark, pq_dir)), job.__name__
