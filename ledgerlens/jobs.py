"""Registry of the jobs by name, for the command line and for callers that pick jobs by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import exports, modelling, monitoring, primary, refresh, retention, run, saved_models, unified
from ledgerlens.streaming import link_daily, refresh_stream, retention_stream, unified_stream

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "analytics_run": run.analytics_run,
    "saved_run_results": run.saved_run_results,
    "score_refreshed_clients": saved_models.score_refreshed_clients,
    "retention_summary_from_csv": retention.retention_summary_from_csv,
    "load_primary_exports": primary.load_primary_exports,
    "build_transaction_dataset": primary.build_transaction_dataset,
    "client_retention_summary": retention.client_retention_summary,
    "client_summary_one_session": retention.client_summary_one_session,
    "client_summary_inward_stripped": retention.client_summary_inward_stripped,
    "client_class_features": retention.client_class_features,
    "build_model_dataset": retention.build_model_dataset,
    "churn_by_postcode": retention.churn_by_postcode,
    "repeat_customer_geography": retention.repeat_customer_geography,
    "lifetime_vs_spend": retention.lifetime_vs_spend,
    "postcode_missed_contingency": retention.postcode_missed_contingency,
    "postcode_missed_chi_square": retention.postcode_missed_chi_square,
    "trim_column_names": exports.trim_column_names,
    "parse_export_timestamps": exports.parse_export_timestamps,
    "blank_strings_to_null": exports.blank_strings_to_null,
    "standardize_customer_fields": exports.standardize_customer_fields,
    "client_identity": exports.client_identity,
    "extract_class_day": exports.extract_class_day,
    "extract_class_time": exports.extract_class_time,
    "extract_class_type": exports.extract_class_type,
    "class_schedule_attributes": exports.class_schedule_attributes,
    "outward_postcode": exports.outward_postcode,
    "outward_postcode_inward_stripped": exports.outward_postcode_inward_stripped,
    "drop_null_keys": exports.drop_null_keys,
    "drop_removable_columns": exports.drop_removable_columns,
    "drop_empty_zero_columns": exports.drop_empty_zero_columns,
    "missing_required_columns": exports.missing_required_columns,
    "empty_table_check": exports.empty_table_check,
    "typed_payments_export": exports.typed_payments_export,
    "dedupe_payment_export": exports.dedupe_payment_export,
    "duplicate_key_surplus": exports.duplicate_key_surplus,
    "export_quality_profile": exports.export_quality_profile,
    "approx_export_quality_profile": exports.approx_export_quality_profile,
    "first_summary_per_customer": exports.first_summary_per_customer,
    "fill_checkout_summary_by_customer": exports.fill_checkout_summary_by_customer,
    "join_payment_links": exports.join_payment_links,
    "distinct_checkout_sessions": exports.distinct_checkout_sessions,
    "match_checkout_sessions": exports.match_checkout_sessions,
    "link_payment_totals": exports.link_payment_totals,
    "load_unified_payments": unified.load_unified_payments,
    "client_level_unified": unified.client_level_unified,
    "approx_client_median_payment": unified.approx_client_median_payment,
    "unified_correlation_matrix": unified.unified_correlation_matrix,
    "correlation_lower_triangle": unified.correlation_lower_triangle,
    "transaction_quality_top10": unified.transaction_quality_top10,
    "refund_rate_by_month": monitoring.refund_rate_by_month,
    "client_session_conversion": monitoring.client_session_conversion,
    "monthly_cohort_retention": monitoring.monthly_cohort_retention,
    "abandoned_checkout_recovery": monitoring.abandoned_checkout_recovery,
    "upsert_payment_refresh": refresh.upsert_payment_refresh,
    "refreshed_client_summary": refresh.refreshed_client_summary,
    "one_hot_client_categories": modelling.one_hot_client_categories,
    "model_feature_matrix": modelling.model_feature_matrix,
    "stratified_test_split": modelling.stratified_test_split,
    "logistic_missed_payment": modelling.logistic_missed_payment,
    "forest_feature_importance": modelling.forest_feature_importance,
    "top10_forest_features": modelling.top10_forest_features,
    "score_test_clients": modelling.score_test_clients,
    "missed_payment_classification_report": modelling.missed_payment_classification_report,
    "train_missed_payment_models": modelling.train_missed_payment_models,
    "stream_link_daily_payments": link_daily.stream_link_daily_payments,
    "stream_link_daily_payments_within": link_daily.stream_link_daily_payments_within,
    "stream_client_retention_summary": retention_stream.stream_client_retention_summary,
    "stream_unified_client_rollup": unified_stream.stream_unified_client_rollup,
    "stream_refresh_upsert": refresh_stream.stream_refresh_upsert,
}
