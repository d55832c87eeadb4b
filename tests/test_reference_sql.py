"""Every report with a reference query matches it on the sample tables,
including the small table with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from splitlens.plans import jobs, monitor_jobs, reference_sql, store_jobs, stream_jobs, suite
from tests.conftest import assert_same_rows, data_root, duckdb_over

PAIRS = {
    "scan_event_shards": reference_sql.SCAN_EVENT_SHARDS_SQL,
    "current_orders": reference_sql.CURRENT_ORDERS_SQL,
    "order_versions": reference_sql.ORDER_VERSIONS_SQL,
    "superseded_order_versions": reference_sql.SUPERSEDED_ORDER_VERSIONS_SQL,
    "orders_by_local_day": reference_sql.ORDERS_BY_LOCAL_DAY_SQL,
    "negative_margin_orders": reference_sql.NEGATIVE_MARGIN_ORDERS_SQL,
    "order_status_counts": reference_sql.ORDER_STATUS_COUNTS_SQL,
    "tracking_gap": reference_sql.TRACKING_GAP_SQL,
    "invalid_order_documents": reference_sql.INVALID_ORDER_DOCUMENTS_SQL,
    "assignments": reference_sql.ASSIGNMENTS_SQL,
    "first_sessions": reference_sql.FIRST_SESSIONS_SQL,
    "participant_purchases": reference_sql.PARTICIPANT_PURCHASES_SQL,
    "matched_transactions": reference_sql.MATCHED_TRANSACTIONS_SQL,
    "participant_facts": reference_sql.PARTICIPANT_FACTS_SQL,
    "user_behavior": reference_sql.USER_BEHAVIOR_SQL,
    "leaked_users": reference_sql.LEAKED_USERS_SQL,
    "leak_free_behavior": reference_sql.LEAK_FREE_BEHAVIOR_SQL,
    "exposed_users": reference_sql.EXPOSED_USERS_SQL,
    "missing_in_crm": reference_sql.MISSING_IN_CRM_SQL,
    "unit_economics": reference_sql.UNIT_ECONOMICS_SQL,
    "price_distribution": reference_sql.PRICE_DISTRIBUTION_SQL,
    "funnel_report": reference_sql.FUNNEL_REPORT_SQL,
    "revenue_metrics": reference_sql.REVENUE_METRICS_SQL,
    "conversion_summary": reference_sql.CONVERSION_SUMMARY_SQL,
    "itt_vs_exposed": reference_sql.ITT_VS_EXPOSED_SQL,
    "srm_check": reference_sql.SRM_CHECK_SQL,
    "conversion_ztest": reference_sql.CONVERSION_ZTEST_SQL,
    "conversion_lift": reference_sql.CONVERSION_LIFT_SQL,
    "experiment_verdict": reference_sql.EXPERIMENT_VERDICT_SQL,
    "normalized_participant_facts": reference_sql.NORMALIZED_PARTICIPANT_FACTS_SQL,
    "column_profile": reference_sql.COLUMN_PROFILE_SQL,
    "duplicate_transactions": reference_sql.DUPLICATE_TRANSACTIONS_SQL,
    "leak_free_facts": reference_sql.LEAK_FREE_FACTS_SQL,
    "duplicate_user_statuses": reference_sql.DUPLICATE_USER_STATUSES_SQL,
    "resolve_session_orders": reference_sql.RESOLVE_SESSION_ORDERS_SQL,
    "clean_transaction_rows": reference_sql.CLEAN_TRANSACTIONS_SQL,
    "duplicate_users": reference_sql.DUPLICATE_USERS_SQL,
    "duplicate_surplus": reference_sql.DUPLICATE_SURPLUS_SQL,
    "order_count_check": reference_sql.ORDER_COUNT_CHECK_SQL,
    "city_value_counts": reference_sql.CITY_VALUE_COUNTS_SQL,
    "revenue_reconciliation": reference_sql.REVENUE_RECONCILIATION_SQL,
    "revenue_ttest": reference_sql.REVENUE_TTEST_SQL,
    "late_events": reference_sql.LATE_EVENTS_SQL,
    "shard_lateness_profile": reference_sql.SHARD_LATENESS_PROFILE_SQL,
    "dedupe_event_shards": reference_sql.DEDUPE_EVENT_SHARDS_SQL,
    "stream_event_ingest": reference_sql.STREAM_EVENT_INGEST_SQL,
    "stream_daily_event_counts": reference_sql.STREAM_DAILY_EVENT_COUNTS_SQL,
    "heaviest_users": reference_sql.HEAVIEST_USERS_SQL,
    "top_landing_pages": reference_sql.TOP_LANDING_PAGES_SQL,
    "conflicting_group_events": reference_sql.CONFLICTING_GROUP_EVENTS_SQL,
    "group_property_coverage": reference_sql.GROUP_PROPERTY_COVERAGE_SQL,
    "purchase_event_anomalies": reference_sql.PURCHASE_EVENT_ANOMALIES_SQL,
    "daily_group_metrics": reference_sql.DAILY_GROUP_METRICS_SQL,
    "segment_conversion": reference_sql.SEGMENT_CONVERSION_SQL,
    "uplift_by_segment": reference_sql.UPLIFT_BY_SEGMENT_SQL,
    "revenue_per_visitor_daily": reference_sql.REVENUE_PER_VISITOR_DAILY_SQL,
    "identity_components": reference_sql.IDENTITY_COMPONENTS_SQL,
    "cross_device_leaks": reference_sql.CROSS_DEVICE_LEAKS_SQL,
    "cancellation_guardrail": reference_sql.CANCELLATION_GUARDRAIL_SQL,
    "profit_ttest": reference_sql.PROFIT_TTEST_SQL,
    "ratio_metric_delta_test": reference_sql.RATIO_METRIC_DELTA_TEST_SQL,
    "sequential_ztest": reference_sql.SEQUENTIAL_ZTEST_SQL,
    "sample_size_forecast": reference_sql.SAMPLE_SIZE_FORECAST_SQL,
    "daily_srm": reference_sql.DAILY_SRM_SQL,
    "mde_power": reference_sql.MDE_POWER_SQL,
    "cuped_revenue": reference_sql.CUPED_REVENUE_SQL,
    "sync_orders": reference_sql.SYNC_ORDERS_SQL,
    "stream_order_sync": reference_sql.SYNC_ORDERS_SQL,
    "order_snapshot": reference_sql.ORDER_SNAPSHOT_SQL,
    "order_status_history": reference_sql.ORDER_STATUS_HISTORY_SQL,
    "order_status_transitions": reference_sql.ORDER_STATUS_TRANSITIONS_SQL,
    "order_sync_audit": reference_sql.ORDER_SYNC_AUDIT_SQL,
    "delivery_service_performance": reference_sql.DELIVERY_SERVICE_PERFORMANCE_SQL,
    "customer_order_history": reference_sql.CUSTOMER_ORDER_HISTORY_SQL,
    "sessionize_by_inactivity": reference_sql.SESSIONIZE_BY_INACTIVITY_SQL,
    "experiment_overlap": reference_sql.EXPERIMENT_OVERLAP_SQL,
    "cumulative_ztest": reference_sql.CUMULATIVE_ZTEST_SQL,
}

FOLDERS = ["sf0.01", "odd"]

# A larger sample for the main reports.
LARGE = ["current_orders", "participant_facts", "unit_economics", "revenue_metrics", "experiment_verdict",
         "clean_transaction_rows", "invalid_order_documents"]


@pytest.mark.parametrize("name", LARGE)
def test_matches_reference_sf01(spark, name):
    test_matches_reference(spark, name, "sf0.1")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference(spark, name, folder):
    path = os.path.join(data_root(), folder)
    con = duckdb_over(path)
    expected = con.sql(PAIRS[name])
    job = next(getattr(m, name) for m in (jobs, monitor_jobs, store_jobs, stream_jobs, suite) if hasattr(m, name))
    actual = job(spark, path)
    assert_same_rows(actual, expected)
