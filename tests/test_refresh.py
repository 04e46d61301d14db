"""Merging a later export and keeping the written client summary in step."""

from __future__ import annotations

from ledgerlens.plans import refresh, retention

from test_reference_sql import normalise


def _rows(df):
    return sorted((tuple(normalise(x) for x in r) for r in df.collect()), key=repr)


def test_upsert_is_idempotent(spark, sf001):
    first = refresh.upsert_payment_refresh(spark, sf001)
    second = refresh.upsert_payment_refresh(spark, sf001)
    assert first.count() == first.select("id").distinct().count()
    assert _rows(first) == _rows(second)


def test_refreshed_summary_covers_the_merged_payments(spark, odd, scratch_dir):
    retention.client_retention_summary(spark, odd)
    merged = refresh.upsert_payment_refresh(spark, odd)
    merged.write.parquet(f"{scratch_dir}/payments.parquet")
    for name in ("checkout_sessions", "payment_links"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    refreshed = refresh.refreshed_client_summary(spark, odd)
    assert _rows(refreshed) == _rows(retention.client_retention_summary(spark, scratch_dir))
    assert _rows(refresh.refreshed_client_summary(spark, odd)) == _rows(refreshed)


def test_merged_payments_keep_export_order(spark, odd):
    ordered = refresh.merged_payments_in_order(spark, odd)
    merged = refresh.merged_payments(spark, odd)
    assert _rows(ordered.select(*merged.columns)) == _rows(merged)
    later = {r["id"] for r in spark.read.parquet(f"{odd}/payment_refresh.parquet").select("id").collect()}
    places = ordered.selectExpr("id", "_row_pos.source as source").collect()
    assert all((r["source"] == 0) == (r["id"] in later) for r in places)


def test_refresh_moving_payment_to_no_client(spark, sf0001, scratch_dir):
    import os
    import shutil

    import pyarrow as pa
    import pyarrow.parquet as pq

    # Made-up customers: client a pays twice, one payment is later exported
    # without any email or name; client b has a repeated export line.
    base = pq.read_table(os.path.join(sf0001, "payments.parquet")).slice(0, 4).to_pylist()
    for row in base:
        row.update(card_address_zip="SE23 1AB", created_date_utc="2024-01-01 10:00:00", amount_refunded=None)
    base[0].update(id="p1", customer_email="a@x.test", customer_name="A")
    base[1].update(id="p2", customer_email="a@x.test", customer_name="A", created_date_utc="2024-03-01 10:00:00")
    base[2].update(id="p3", customer_email="b@x.test", customer_name="B")
    base[3] = dict(base[2])
    moved = dict(base[0], customer_email=None, customer_name=None)
    folder = os.path.join(scratch_dir, "exports")
    os.makedirs(folder)
    schema = pq.read_schema(os.path.join(sf0001, "payments.parquet"))
    pq.write_table(pa.Table.from_pylist(base, schema=schema), os.path.join(folder, "payments.parquet"))
    pq.write_table(pa.Table.from_pylist([moved], schema=schema), os.path.join(folder, "payment_refresh.parquet"))
    for name in ("checkout_sessions", "payment_links"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))

    before = {r["client_id"]: r["payments_count"] for r in retention.client_retention_summary(spark, folder).collect()}
    assert before == {"a@x.test": 2, "b@x.test": 2}
    after = {r["client_id"]: r for r in refresh.refreshed_client_summary(spark, folder).collect()}
    assert after["a@x.test"]["payments_count"] == 1 and after["b@x.test"]["payments_count"] == 1


def test_only_the_present_exports_count(spark, sf0001, scratch_dir):
    payments = spark.read.parquet(f"{sf0001}/payments.parquet")
    later = spark.read.parquet(f"{sf0001}/payment_refresh.parquet")
    half = "crc32(id) % 2 = 0"
    for name in ("checkout_sessions", "payment_links"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    payments.where(half).write.parquet(f"{scratch_dir}/payments.parquet")
    later.where(half).write.parquet(f"{scratch_dir}/payment_refresh.parquet")
    refresh.upsert_payment_refresh(spark, scratch_dir)
    payments.write.mode("overwrite").parquet(f"{scratch_dir}/payments.parquet")
    later.where(f"not {half}").write.mode("overwrite").parquet(f"{scratch_dir}/payment_refresh.parquet")
    merged = refresh.upsert_payment_refresh(spark, scratch_dir)
    # Payments that only the first refresh held have the export's values again.
    expected = refresh.merge_payment_refresh(payments, later.where(f"not {half}"))
    assert merged.count() == expected.count() and merged.exceptAll(expected).count() == 0
    twice = refresh.upsert_payment_refresh(spark, scratch_dir)
    assert twice.exceptAll(merged).count() == 0
