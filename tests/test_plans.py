"""Physical plans: no Python UDFs in the reports, the window filter and
column pruning reach the Parquet scan."""

from __future__ import annotations

import pytest

from splitlens.plans import jobs, monitor_jobs, store_jobs
from tests.conftest import data_dir

REPORTS = [
    (jobs, "experiment_verdict"), (jobs, "unit_economics"), (jobs, "participant_facts"),
    (jobs, "resolve_session_orders"), (monitor_jobs, "sessionize_by_inactivity"),
    (store_jobs, "order_status_transitions"), (monitor_jobs, "segment_conversion"),
    (monitor_jobs, "uplift_by_segment"), (monitor_jobs, "revenue_per_visitor_daily"),
    (jobs, "cancellation_guardrail"), (jobs, "profit_ttest"),
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", REPORTS)
def test_no_python_udfs(spark, module, name):
    plan = plan_text(getattr(module, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_window_filter_and_pruning_reach_scan(spark):
    df = jobs.funnel_report(spark, data_dir("sf0.001"))
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    scans = [part for part in text.split("\n\n") if "Scan parquet" in part and "web_events" in part]
    assert scans
    for scan in scans:
        assert "GreaterThanOrEqual(event_date,2026-04-01)" in scan
        assert "LessThanOrEqual(event_date,2026-04-07)" in scan
        read_schema = [line for line in scan.split("\n") if line.startswith("ReadSchema")][0]
        assert "event_params" not in read_schema and "geo" not in read_schema


def test_daily_revenue_scans_only_what_it_needs(spark):
    df = monitor_jobs.revenue_per_visitor_daily(spark, data_dir("sf0.001"))
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    scans = [part for part in text.split("\n\n") if "Scan parquet" in part and "web_events" in part]
    assert scans
    for scan in scans:
        assert "GreaterThanOrEqual(event_date,2026-04-01)" in scan
        read_schema = [line for line in scan.split("\n") if line.startswith("ReadSchema")][0]
        for unused in ("geo", "device", "event_params", "session_traffic_source_last_click"):
            assert unused not in read_schema
