"""A hand-worked end-to-end case: seven users, two groups, seven orders.

u1 buys twice (t1 received, t2 cancelled), u3 buys without a group and has
no CRM order, u4's purchase fires twice, u6 sits in both groups and buys
with no revenue, u8 buys outside the window; order 1 has a stale version,
order 6 is created outside the window in local time and order 7 inside it.
"""

from __future__ import annotations

import pytest

from splitlens.plans import jobs, monitor_jobs, suite
from tests.shop_rows import event, order_doc, version, write_shop

R, C, N = "ПОЛУЧЕН", "canceled", "new"


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    ev = [
        event("u1", "session_start", "2026-04-01 08:00", "A"),
        event("u1", "view_item", "2026-04-01 08:01", "A"),
        event("u1", "add_to_cart", "2026-04-01 08:02", "A"),
        event("u1", "purchase", "2026-04-01 08:03", "A", "t1", 500.0),
        event("u1", "purchase", "2026-04-01 08:04", "A", "t2", 800.0),
        event("u2", "view_item", "2026-04-02 08:00", "A"),
        event("u3", "page_view", "2026-04-02 08:00", "A"),
        event("u3", "purchase", "2026-04-02 08:05", None, "t3", 1200.0),
        event("u4", "session_start", "2026-04-03 08:00", "B"),
        event("u4", "view_item", "2026-04-03 08:01", "B"),
        event("u4", "purchase", "2026-04-03 08:02", "B", "t4", 2000.0),
        event("u4", "purchase", "2026-04-03 08:03", "B", "t4", 2000.0),
        event("u5", "view_item", "2026-04-04 08:00", "B"),
        event("u6", "view_item", "2026-04-05 08:00", "A"),
        event("u6", "purchase", "2026-04-05 08:05", "B", "t5", None),
        event("u7", "view_item", "2026-04-06 08:00"),
        event("u8", "purchase", "2026-04-08 08:00", "B", "t6", 100.0),
    ]
    orders = [
        version(order_doc(1, "t1", N, "2026-04-01T08:03:00Z", 500, 200, 10, "x"), "2026-04-02 00:10"),
        version(order_doc(1, "t1", R, "2026-04-01T08:03:00Z", 500, 200, 10, "x"), "2026-04-09 00:10"),
        version(order_doc(2, "t2", C, "2026-04-01T08:04:00Z", 800, 300, 0, "x"), "2026-04-09 00:10"),
        version(order_doc(4, "t4", R, "2026-04-03T08:02:00Z", 2000, 700, 50, "y"), "2026-04-09 00:10"),
        version(order_doc(5, "t5", R, "2026-04-05T08:05:00Z", 0, -40, 40), "2026-04-09 00:10"),
        version(order_doc(6, "t6", R, "2026-04-07T21:00:00Z", 100, 30, 5, "x"), "2026-04-09 00:10"),
        version(order_doc(7, "t7", R, "2026-03-31T21:00:00.000Z", 300, 100, 30, "x"), "2026-04-09 00:10"),
    ]
    return write_shop(spark, str(tmp_path_factory.mktemp("golden")), ev, orders)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_current_orders(spark, shop):
    got = rows(jobs.current_orders(spark, shop, "banner"), "site_order_id", "order_status", "logistics_ratio")
    assert got == sorted([("t1", R, 2.0), ("t2", C, 0.0), ("t4", R, 2.5), ("t5", R, None), ("t7", R, 10.0)], key=repr)


def test_order_versions_and_matches(spark, shop):
    assert jobs.order_versions(spark, shop, "banner").count() == 6
    assert rows(jobs.matched_transactions(spark, shop, "banner"), "transaction_id") == [("t1",), ("t2",), ("t4",), ("t5",)]


def test_unit_economics(spark, shop):
    got = rows(jobs.unit_economics(spark, shop, "banner"), *[
        "user_group", "delivery_service", "users", "orders", "real_revenue", "gross_margin",
        "total_shipping_costs", "net_profit", "profit_per_user"])
    assert got == sorted([
        ("A", "x", 1, 2, 1300.0, 500.0, 10.0, 490.0, 500.0),
        ("B", "y", 1, 1, 2000.0, 700.0, 50.0, 650.0, 700.0),
        ("B", None, 1, 1, 0.0, -40.0, 40.0, -80.0, -40.0),
    ], key=repr)


def test_price_distribution(spark, shop):
    got = rows(jobs.price_distribution(spark, shop, "banner"), "user_group", "price_bucket", "total_orders")
    assert got == sorted([("B", "1200-2000 грн", 2), ("A", "500-800 грн", 2), ("B", "> 2000 грн", 1)], key=repr)


def test_user_behavior(spark, shop):
    got = rows(jobs.user_behavior(spark, shop, "banner"), "user_group", "user_pseudo_id", "user_item_views",
               "user_carts", "user_orders", "user_revenue")
    assert got == sorted([
        ("A", "u1", 1, 1, 2, 1300.0), ("A", "u2", 1, 0, 0, 0.0), ("A", "u3", 0, 0, 1, 1200.0),
        ("B", "u4", 1, 0, 1, 4000.0), ("B", "u5", 1, 0, 0, 0.0), ("A", "u6", 1, 0, 1, 0.0), ("B", "u6", 1, 0, 1, 0.0),
    ], key=repr)


def test_funnel_and_revenue(spark, shop):
    funnel = rows(jobs.funnel_report(spark, shop, "banner"), "user_group", "total_users", "total_views",
                  "total_carts", "total_orders", "total_revenue", "view_to_cart_cr", "cart_to_purchase_cr",
                  "cr", "aov", "arpu")
    assert funnel == sorted([
        ("A", 4, 3, 1, 4, 2500.0, 33.33, 400.0, 100.0, 625.0, 625.0),
        ("B", 3, 3, 0, 2, 4000.0, 0.0, None, 66.67, 2000.0, 1333.33),
    ], key=repr)
    revenue = rows(jobs.revenue_metrics(spark, shop, "banner"), "user_group", "cr", "arpu", "total_users",
                   "total_orders", "total_revenue", "aov")
    assert revenue == sorted([("A", 100.0, 625.0, 4, 4, 2500.0, 625.0),
                              ("B", 66.67, 1333.33, 3, 2, 4000.0, 2000.0)], key=repr)


def test_facts_leaks_and_reconciliation(spark, shop):
    facts = jobs.participant_facts(spark, shop, "banner")
    assert facts.count() == 9
    assert rows(jobs.leaked_users(spark, shop, "banner"), "user_pseudo_id") == [("u6",)]
    dup = rows(jobs.duplicate_transactions(spark, shop, "banner"), "transaction_id")
    assert dup == [("t4",), ("t4",), ("t5",), ("t5",)]
    assert rows(jobs.missing_in_crm(spark, shop, "banner"), "transaction_id") == [("t3",)]
    gap = jobs.tracking_gap(spark, shop, "banner").first()
    assert (gap.crm_orders, gap.untracked, gap.untracked_pct) == (5, 1, 20.0)


def test_clean_transactions(spark, shop):
    got = rows(suite.clean_transactions(spark, shop, "banner"), "user_pseudo_id", "transaction_id")
    assert got == sorted([("u1", "t1"), ("u2", None), ("u3", "t3"), ("u4", "t4"), ("u4", "t4"), ("u5", None)], key=repr)


def test_itt_vs_exposed(spark, shop):
    got = rows(jobs.itt_vs_exposed(spark, shop, "banner"), "population", "user_group", "total_users",
               "total_item_views", "total_carts", "total_orders", "total_revenue", "converted_users")
    assert got == sorted([
        ("itt", "A", 3, 2, 1, 3, 2500.0, 2), ("itt", "B", 2, 2, 0, 1, 4000.0, 1),
        ("exposed", "A", 2, 2, 1, 2, 1300.0, 1), ("exposed", "B", 2, 2, 0, 1, 4000.0, 1),
    ], key=repr)


def test_srm_before_and_after(spark, shop):
    got = {r.stage: r for r in jobs.srm_check(spark, shop, "banner").collect()}
    assert (got["before"].control_users, got["before"].treatment_users) == (4, 3)
    assert got["before"].chi_square == pytest.approx(0.142857, abs=1e-6)
    assert got["before"].p_value == pytest.approx(0.705457, abs=1e-6)
    assert (got["after"].control_users, got["after"].treatment_users) == (3, 2)
    assert got["after"].chi_square == pytest.approx(0.2, abs=1e-9)
    assert got["after"].p_value == pytest.approx(0.654721, abs=1e-6)


def test_verdict_and_cumulative_agree(spark, shop):
    verdict = jobs.experiment_verdict(spark, shop, "banner").collect()
    assert [r.user_group for r in verdict] == ["A", "B"]
    last = jobs.cumulative_ztest(spark, shop, "banner").orderBy("as_of_date").collect()
    assert len(last) == 7
    z = jobs.conversion_ztest(spark, shop, "banner").first()
    assert (last[-1].control_users, last[-1].control_converted, last[-1].treatment_users,
            last[-1].treatment_converted) == (z.control_users, z.control_converted, z.treatment_users,
                                              z.treatment_converted)


def test_daily_group_metrics(spark, shop):
    got = rows(monitor_jobs.daily_group_metrics(spark, shop, "banner"), "local_date", "user_group", "active_users",
               "viewers", "buyers", "orders", "revenue")
    assert [g[1] for g in got].count("A") == 2
    assert sum(g[6] for g in got) == 2500.0 + 4000.0
