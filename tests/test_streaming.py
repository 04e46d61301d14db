"""Streaming jobs: incremental arrival, restart from saved progress, replay safety."""

from __future__ import annotations

import os
import shutil

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import refresh, retention, unified
from ledgerlens.sources.tables import latest_table, replace_table, table_dir, write_table
from ledgerlens.streaming import link_daily, refresh_stream, retention_stream, unified_stream
from ledgerlens.streaming.common import run_to_completion
from ledgerlens.streaming.link_daily import STREAM_LINK_DAILY_PAYMENTS_SQL

from test_reference_sql import normalise


def _split(src: str, dst_dir: str, parts: int) -> list[str]:
    """Write ``src`` as ``parts`` files (in row order) and return their paths."""
    table = pq.read_table(src)
    os.makedirs(dst_dir, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dst_dir, f"part-{i:05d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


@pytest.fixture()
def export_folder(sf0001, scratch_dir):
    """An export folder whose payments and refresh tables arrive as several files."""
    staged = os.path.join(scratch_dir, "staged")
    live = os.path.join(scratch_dir, "exports")
    os.makedirs(live)
    for name in ("checkout_sessions", "payment_links"):
        shutil.copyfile(os.path.join(sf0001, f"{name}.parquet"), os.path.join(live, f"{name}.parquet"))
    files = {
        "payments": _split(os.path.join(sf0001, "payments.parquet"), os.path.join(staged, "payments"), 4),
        "payment_refresh": _split(os.path.join(sf0001, "payment_refresh.parquet"), os.path.join(staged, "refresh"), 2),
    }

    def arrive(name: str, count: int) -> None:
        folder = os.path.join(live, f"{name}.parquet")
        os.makedirs(folder, exist_ok=True)
        for path in files[name][:count]:
            target = os.path.join(folder, os.path.basename(path))
            if not os.path.exists(target):
                shutil.copy(path, target)

    return live, arrive


def _rows(df):
    return sorted((tuple(normalise(x) for x in r) for r in df.collect()), key=repr)


def test_link_daily_restarts_without_double_counting(spark, export_folder):
    live, arrive = export_folder
    arrive("payments", 2)
    first = _rows(link_daily.stream_link_daily_payments(spark, live, max_files_per_trigger=1))
    assert first
    arrive("payments", 4)
    final = link_daily.stream_link_daily_payments(spark, live, max_files_per_trigger=1)
    cur = duckdb.connect().execute(
        STREAM_LINK_DAILY_PAYMENTS_SQL.replace("FROM payments", f"FROM read_parquet('{live}/payments.parquet/*.parquet')")
    )
    names = [c[0] for c in cur.description]
    want = sorted((tuple(normalise(r[names.index(c)]) for c in final.columns) for r in cur.fetchall()), key=repr)
    assert _rows(final) == want
    again = link_daily.stream_link_daily_payments(spark, live, max_files_per_trigger=1)
    assert _rows(again) == want


def test_retention_stream_equals_batch(spark, export_folder):
    live, arrive = export_folder
    arrive("payments", 1)
    retention_stream.stream_client_retention_summary(spark, live, max_files_per_trigger=1)
    arrive("payments", 4)
    streamed = retention_stream.stream_client_retention_summary(spark, live, max_files_per_trigger=1)
    assert _rows(streamed) == _rows(retention.client_summary_frame(spark, live))


def test_unified_stream_equals_batch_in_file_order(spark, export_folder):
    live, arrive = export_folder
    arrive("payments", 3)
    unified_stream.stream_unified_client_rollup(spark, live, max_files_per_trigger=2)
    arrive("payments", 4)
    streamed = unified_stream.stream_unified_client_rollup(spark, live, max_files_per_trigger=1)
    batch = unified.client_level_frame(spark, live).select(*streamed.columns)
    assert _rows(streamed) == _rows(batch)


def test_refresh_stream_upserts_and_replays_safely(spark, export_folder):
    live, arrive = export_folder
    arrive("payments", 4)
    arrive("payment_refresh", 1)
    refresh_stream.stream_refresh_upsert(spark, live, max_files_per_trigger=1)
    arrive("payment_refresh", 2)
    merged = refresh_stream.stream_refresh_upsert(spark, live, max_files_per_trigger=1)
    from ledgerlens.operators.cleaning import strip_columns
    from ledgerlens.sources.exports import read_export

    expected = refresh.merge_payment_refresh(
        strip_columns(read_export(spark, live, "payments")), strip_columns(read_export(spark, live, "payment_refresh"))
    )
    assert _rows(merged) == _rows(expected.select(*merged.columns))
    assert merged.select("id").distinct().count() == merged.count()
    assert _rows(refresh_stream.stream_refresh_upsert(spark, live)) == _rows(merged)


def test_refresh_stream_sees_payments_added_later(spark, export_folder):
    live, arrive = export_folder
    arrive("payments", 2)
    arrive("payment_refresh", 2)
    refresh_stream.stream_refresh_upsert(spark, live)
    arrive("payments", 4)
    merged = refresh_stream.stream_refresh_upsert(spark, live)
    assert _rows(merged) == _rows(refresh.merged_payments(spark, live).select(*merged.columns))


def test_a_run_keeps_only_its_newest_versions(spark, scratch_dir):
    written, earlier = [], write_table(spark.range(1), "numbers", scope=scratch_dir)
    for n in range(2, 6):
        replace_table(spark.range(n), "numbers", written, scope=scratch_dir)
    assert latest_table(spark, "numbers", scope=scratch_dir).count() == 5
    folders = [f for f in os.listdir(table_dir(spark, "numbers", scratch_dir)) if f.startswith("v")]
    assert len(folders) == 3 and earlier.count() == 1


def test_each_batch_is_evaluated_once(spark, scratch_dir):
    spark.range(10).write.parquet(f"{scratch_dir}/in")
    seen = spark.sparkContext.accumulator(0)

    def count(rows):
        for batch in rows:
            seen.add(batch.num_rows)
            yield batch

    def read_twice(batch, batch_id):
        assert batch.count() == batch.distinct().count() == 10

    stream = spark.readStream.schema("id long").parquet(f"{scratch_dir}/in").mapInArrow(count, "id long")
    run_to_completion(stream, read_twice, f"{scratch_dir}/progress", output_mode="append")
    assert seen.value == 10


def test_late_rows_are_left_out_after_a_restart(spark, sf0001, scratch_dir):
    # Made-up payments: the second arrival holds one row in time, one just too late, a repeat and one without a date.
    schema = spark.read.parquet(f"{sf0001}/payments.parquet").schema
    names = ["id", "payment_link_id", "created_date_utc", "amount", "amount_refunded"]

    def arrive(rows):
        table = spark.createDataFrame(rows, "id string, payment_link_id string, created_date_utc string, amount double, amount_refunded double")
        cells = [table[f.name].cast(f.dataType).alias(f.name) if f.name in names else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
        table.select(*cells).write.mode("append").parquet(f"{scratch_dir}/payments.parquet")
        return {(r["payment_link_id"], str(r["day"])): (r["payments"], r["gross_amount"], r["refunded_amount"]) for r in link_daily.stream_link_daily_payments_within(spark, scratch_dir).collect()}

    first = arrive([("a", "l", "2024-03-31 23:00:00", 5.0, None), ("a", "l", "2024-03-31 23:00:00", 5.0, None), ("b", None, "2024-01-01 00:00:00", 1.0, 1.0)])
    assert first == {("l", "2024-03-31"): (1, 5.0, 0.0), (None, "2024-01-01"): (1, 1.0, 1.0)}
    second = arrive([
        ("c", "l", "2024-03-01 12:00:00", 2.0, 0.5), ("d", "l", "2024-02-29 23:59:59", 9.0, None),
        ("a", "l", "2024-03-31 23:00:00", 7.0, None), ("e", "l", "not a date", 9.0, None),
    ])
    assert second == first | {("l", "2024-03-01"): (1, 2.0, 0.5)}
    assert {(r["payment_link_id"], str(r["day"])) for r in link_daily.stream_link_daily_payments_within(spark, scratch_dir).collect()} == set(second)


def test_changed_sessions_restate_the_summary(spark, export_folder):
    live, arrive = export_folder
    arrive("payments", 4)
    retention_stream.stream_client_retention_summary(spark, live)
    sessions = spark.read.parquet(f"{live}/checkout_sessions.parquet").limit(10).toPandas()
    sessions.to_parquet(f"{live}/checkout_sessions.parquet", coerce_timestamps="us")
    streamed = retention_stream.stream_client_retention_summary(spark, live)
    assert _rows(streamed) == _rows(retention.client_summary_frame(spark, live))
