"""Each job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb
import pytest

from ledgerlens.plans import exports, monitoring, primary, refresh, retention, unified
from ledgerlens.streaming import link_daily, refresh_stream, retention_stream, unified_stream

CASES = [
    (retention.client_retention_summary, retention.CLIENT_RETENTION_SUMMARY_SQL),
    (primary.build_transaction_dataset, primary.BUILD_TRANSACTION_DATASET_SQL),
    (retention.client_class_features, retention.CLIENT_CLASS_FEATURES_SQL),
    (retention.build_model_dataset, retention.BUILD_MODEL_DATASET_SQL),
    (retention.client_summary_one_session, retention.CLIENT_SUMMARY_ONE_SESSION_SQL),
    (retention.client_summary_inward_stripped, retention.CLIENT_SUMMARY_INWARD_STRIPPED_SQL),
    (retention.churn_by_postcode, retention.CHURN_BY_POSTCODE_SQL),
    (retention.repeat_customer_geography, retention.REPEAT_CUSTOMER_GEOGRAPHY_SQL),
    (retention.lifetime_vs_spend, retention.LIFETIME_VS_SPEND_SQL),
    (retention.postcode_missed_contingency, retention.POSTCODE_MISSED_CONTINGENCY_SQL),
    (exports.parse_export_timestamps, exports.PARSE_EXPORT_TIMESTAMPS_SQL),
    (exports.blank_strings_to_null, exports.BLANK_STRINGS_TO_NULL_SQL),
    (exports.standardize_customer_fields, exports.STANDARDIZE_CUSTOMER_FIELDS_SQL),
    (exports.client_identity, exports.CLIENT_IDENTITY_SQL),
    (exports.extract_class_day, exports.EXTRACT_CLASS_DAY_SQL),
    (exports.extract_class_time, exports.EXTRACT_CLASS_TIME_SQL),
    (exports.extract_class_type, exports.EXTRACT_CLASS_TYPE_SQL),
    (exports.class_schedule_attributes, exports.CLASS_SCHEDULE_ATTRIBUTES_SQL),
    (exports.outward_postcode, exports.OUTWARD_POSTCODE_SQL),
    (exports.outward_postcode_inward_stripped, exports.OUTWARD_POSTCODE_INWARD_STRIPPED_SQL),
    (exports.drop_null_keys, exports.DROP_NULL_KEYS_SQL),
    (exports.dedupe_payment_export, exports.DEDUPE_PAYMENT_EXPORT_SQL),
    (exports.duplicate_key_surplus, exports.DUPLICATE_KEY_SURPLUS_SQL),
    (exports.empty_table_check, exports.EMPTY_TABLE_CHECK_SQL),
    (exports.first_summary_per_customer, exports.FIRST_SUMMARY_PER_CUSTOMER_SQL),
    (exports.fill_checkout_summary_by_customer, exports.FILL_CHECKOUT_SUMMARY_BY_CUSTOMER_SQL),
    (exports.join_payment_links, exports.JOIN_PAYMENT_LINKS_SQL),
    (exports.distinct_checkout_sessions, exports.DISTINCT_CHECKOUT_SESSIONS_SQL),
    (exports.match_checkout_sessions, exports.MATCH_CHECKOUT_SESSIONS_SQL),
    (exports.link_payment_totals, exports.LINK_PAYMENT_TOTALS_SQL),
    (unified.load_unified_payments, unified.LOAD_UNIFIED_PAYMENTS_SQL),
    (unified.client_level_unified, unified.CLIENT_LEVEL_UNIFIED_SQL),
    (monitoring.refund_rate_by_month, monitoring.REFUND_RATE_BY_MONTH_SQL),
    (monitoring.client_session_conversion, monitoring.CLIENT_SESSION_CONVERSION_SQL),
    (monitoring.monthly_cohort_retention, monitoring.MONTHLY_COHORT_RETENTION_SQL),
    (monitoring.abandoned_checkout_recovery, monitoring.ABANDONED_CHECKOUT_RECOVERY_SQL),
    (refresh.upsert_payment_refresh, refresh.UPSERT_PAYMENT_REFRESH_SQL),
    (refresh.refreshed_client_summary, refresh.REFRESHED_CLIENT_SUMMARY_SQL),
    (link_daily.stream_link_daily_payments, link_daily.STREAM_LINK_DAILY_PAYMENTS_SQL),
    (retention_stream.stream_client_retention_summary, retention.CLIENT_RETENTION_SUMMARY_SQL),
    (unified_stream.stream_unified_client_rollup, unified.CLIENT_LEVEL_UNIFIED_SQL),
    (refresh_stream.stream_refresh_upsert, refresh.UPSERT_PAYMENT_REFRESH_SQL),
]


def normalise(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (bool, int)):
        return v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return str(v)


def duck(data_dir):
    con = duckdb.connect()
    for t in ("payments", "checkout_sessions", "payment_links", "payment_refresh"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def compare(spark, data_dir, job, sql):
    got_df = job(spark, data_dir)
    cols = got_df.columns
    got = Counter(tuple(normalise(x) for x in r) for r in got_df.collect())
    cur = duck(data_dir).execute(sql)
    names = [c[0] for c in cur.description]
    idx = [names.index(c) for c in cols]
    want = Counter(tuple(normalise(r[i]) for i in idx) for r in cur.fetchall())
    assert got == want, (job.__name__, list((got - want).elements())[:3], list((want - got).elements())[:3])


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    compare(spark, sf001, job, sql)


@pytest.mark.parametrize(
    "job,sql", CASES[:12] + CASES[20:38], ids=[c[0].__name__ for c in CASES[:12] + CASES[20:38]]
)
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    compare(spark, odd, job, sql)
