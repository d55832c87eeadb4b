"""Audits and approximate reports: ranks with ties, landing paths, repeated
group properties, purchase anomalies and the stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from splitlens.operators import audits, cohorts, stats
from splitlens.plans import jobs, monitor_jobs
from splitlens.plans.study import Study
from splitlens.sources.events import EVENT_SCHEMA, flatten
from tests.conftest import data_dir
from tests.shop_rows import PROPERTY, event


def flat_of(spark, rows):
    return flatten(spark.createDataFrame(rows, EVENT_SCHEMA), PROPERTY)


def test_heaviest_users_keep_ties_at_the_cut(spark):
    rows = []
    for u in range(25):
        n = 30 - u if u < 18 else 5  # users 18..24 tie at the cut
        rows += [event(f"u{u:02d}", "page_view", "2026-04-02 10:00", "A") for _ in range(n)]
    got = audits.heaviest_users(flat_of(spark, rows), top=20).collect()
    assert len(got) == 25
    assert {r.rank for r in got if r.events == 5} == {19}
    assert abs(sum(r.share for r in got) - 1.0) < 1e-9


def test_top_landing_pages_cut_query_and_fragment(spark):
    rows = [
        event("a", "session_start", "2026-04-02 10:00", "A", page="https://s/x?utm=1"),
        event("b", "session_start", "2026-04-02 10:00", "A", page="https://s/x#top"),
        event("b", "session_start", "2026-04-02 11:00", "A", page="https://s/y"),
        event("c", "session_start", "2026-04-02 11:00", "A"),
        event("d", "session_start", "2026-04-02 11:00", None, page="https://s/z"),
    ]
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    got = sorted(((r.page_path, r.sessions, r.users, r.rank) for r in audits.top_landing_pages(events, PROPERTY, top=2).collect()), key=repr)
    assert got == sorted([("https://s/x", 2, 2, 1), ("https://s/y", 1, 1, 2), (None, 1, 1, 2)], key=repr)


def test_conflicting_group_values(spark):
    extra = [(PROPERTY, ("B", None))]
    rows = [
        event("a", "page_view", "2026-04-02 10:00", "A", extra_props=extra),
        event("b", "page_view", "2026-04-02 10:00", "A", extra_props=[(PROPERTY, ("A", None))]),
        event("c", "page_view", "2026-04-02 10:00", "A", extra_props=[(PROPERTY, (None, None))]),
    ]
    got = audits.conflicting_group_events(spark.createDataFrame(rows, EVENT_SCHEMA), PROPERTY).collect()
    assert sorted((r.user_pseudo_id, tuple(r.group_values)) for r in got) == [("a", ("A", "B")), ("c", ("A", None))]


def test_purchase_anomaly_reasons(spark):
    rows = [
        event("a", "purchase", "2026-04-02 10:00", "A", None, 10.0),
        event("a", "purchase", "2026-04-02 10:00", "A", "  ", 10.0),
        event("b", "purchase", "2026-04-02 10:00", "A", "t1", None),
        event("c", "purchase", "2026-04-02 10:00", "A", "t2", 0.0),
        event("d", "purchase", "2026-04-02 10:00", "A", "t3", 100.0),
        event("d", "purchase", "2026-04-02 10:00", "A", "t3", 100.0),
        event("d", "purchase", "2026-04-02 10:01", "A", "t3", 120.0),
        event("e", "purchase", "2026-04-02 10:00", "A", "t4", 50.0),
    ]
    got = sorted((r.user_pseudo_id, r.reason) for r in audits.purchase_event_anomalies(flat_of(spark, rows)).collect())
    assert got == [("a", "missing_transaction"), ("a", "missing_transaction"), ("b", "missing_revenue"),
                   ("c", "zero_revenue"), ("d", "repeat_fire"), ("d", "repeat_fire")]


def test_approx_daily_users_within_five_percent(spark):
    d = data_dir("sf0.01")
    approx = monitor_jobs.approx_daily_users(spark, d)
    s = Study.open(spark, d)
    exact = audits.with_local_date(s.tables.events(), "Europe/Kyiv").groupBy("local_date", "event_name").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_pseudo_id").alias("u"))
    joined = approx.join(exact, ["local_date", "event_name"], "full_outer").collect()
    for r in joined:
        assert r.events == r.n
        assert abs(r.users_estimate - r.u) <= 0.05 * r.u


def test_revenue_quantiles_rank_error(spark):
    d = data_dir("sf0.01")
    s = Study.open(spark, d)
    got = {r.user_group: r for r in jobs.revenue_quantiles(spark, d).collect()}
    values = {}
    for r in cohorts.tagged_purchases(s.flat).where(F.col("purchase_revenue").isNotNull()).collect():
        values.setdefault(r.user_group, []).append(r.purchase_revenue)
    for group, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[group].purchases == n
        for q, v in ((0.5, got[group].p50), (0.9, got[group].p90), (0.99, got[group].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_bootstrap_interval_near_welch_interval(spark):
    d = data_dir("sf0.1")
    boot = monitor_jobs.bootstrap_arpu_ci(spark, d).first()
    again = monitor_jobs.bootstrap_arpu_ci(spark, d).first()
    welch = jobs.revenue_ttest(spark, d).first()
    assert boot.ci_low <= boot.ci_high
    assert (boot.ci_low, boot.ci_high) == (again.ci_low, again.ci_high)
    assert boot.observed_diff == welch.diff or abs(boot.observed_diff - welch.diff) < 1e-9
    if min(welch.control_users, welch.treatment_users) >= 500:
        assert abs(boot.ci_low - welch.ci_low) <= 0.3 * welch.se
        assert abs(boot.ci_high - welch.ci_high) <= 0.3 * welch.se


def test_cuped_theta_zero_without_pre_period(spark):
    rows = [("a", "A", 10.0, 0.0), ("b", "A", 0.0, 0.0), ("c", "B", 5.0, 0.0)]
    df = spark.createDataFrame(rows, "user_pseudo_id string, user_group string, user_revenue double, pre_revenue double")
    got = {r.user_group: r for r in stats.cuped_revenue(df, "A", "B").collect()}
    assert got["A"].theta == 0.0 and got["A"].mean_adjusted == 5.0
    assert got["B"].var_adjusted is None
    assert got["A"].diff_adjusted == 0.0
