"""Test statistics on published and hand-computed counts."""

from __future__ import annotations

import pytest

from splitlens.operators import stats


def summary(spark, rows):
    ddl = "user_group string, total_users bigint, converted_users bigint"
    return spark.createDataFrame(rows, ddl)


def test_ztest_matches_published_result(spark):
    s = summary(spark, [("hidden", 3652, 252), ("visible", 3753, 241)])
    z = stats.conversion_ztest(s, "hidden", "visible", 0.05).first()
    assert z.z == pytest.approx(0.826314, abs=1e-6)
    assert z.p_value == pytest.approx(0.408626, abs=1e-6)
    assert z.significant is False
    lift = stats.conversion_lift(s, "hidden", "visible").first()
    assert lift.absolute_change == pytest.approx(-0.004788, abs=1e-6)
    assert lift.relative_change == pytest.approx(-0.069388, abs=1e-6)


def test_swapping_groups_negates_z(spark):
    s = summary(spark, [("hidden", 3652, 252), ("visible", 3753, 241)])
    a = stats.conversion_ztest(s, "hidden", "visible", 0.05).first().z
    b = stats.conversion_ztest(s, "visible", "hidden", 0.05).first().z
    assert a == pytest.approx(-b)


def test_ztest_null_rules(spark):
    for rows in ([("hidden", 10, 0), ("visible", 10, 0)], [("hidden", 10, 2)], []):
        z = stats.conversion_ztest(summary(spark, rows), "hidden", "visible", 0.05).first()
        assert z.z is None and z.p_value is None and z.significant is None


@pytest.mark.parametrize("c,t,chi,p", [(50, 50, 0.0, 1.0), (60, 40, 4.0, 0.045500), (4, 3, 0.142857, 0.705457),
                                       (3, 2, 0.2, 0.654721)])
def test_srm(spark, c, t, chi, p):
    rows = [(f"c{i}", "hidden") for i in range(c)] + [(f"t{i}", "visible") for i in range(t)]
    rows = [(*row, False) for row in rows]
    df = spark.createDataFrame(rows, "user_pseudo_id string, user_group string, leaked boolean")
    got = stats.srm_check_flagged(df, "hidden", "visible", 0.5, 0.05).first()
    assert got.chi_square == pytest.approx(chi, abs=1e-6)
    assert got.p_value == pytest.approx(p, abs=1e-6)
    assert got.mismatch is (p < 0.05)


def test_srm_without_users(spark):
    df = spark.createDataFrame([], "user_pseudo_id string, user_group string, leaked boolean")
    got = stats.srm_check_flagged(df, "hidden", "visible", 0.5, 0.05).first()
    assert (got.control_users, got.treatment_users, got.chi_square, got.p_value, got.mismatch) == (0, 0, None, None, None)


def test_welch_test_against_formula(spark):
    import math
    import statistics

    c = [0.0, 10.0, 0.0, 35.5, 0.0, 12.0]
    t = [5.0, 0.0, 40.0, 22.0, 0.0]
    rows = [(f"c{i}", "hidden", v) for i, v in enumerate(c)] + [(f"t{i}", "visible", v) for i, v in enumerate(t)]
    df = spark.createDataFrame(rows, "user_pseudo_id string, user_group string, user_revenue double")
    got = stats.revenue_ttest(df, "hidden", "visible", 0.05).first()
    se = math.sqrt(statistics.variance(c) / len(c) + statistics.variance(t) / len(t))
    diff = statistics.mean(t) - statistics.mean(c)
    assert got.se == pytest.approx(se)
    assert got.t_stat == pytest.approx(diff / se)
    assert got.p_value == pytest.approx(math.erfc(abs(diff / se) / math.sqrt(2)), abs=1e-7)
    assert got.ci_low == pytest.approx(diff - 1.959964 * se, abs=1e-5)


def _brute_revenue_per_visitor(rows, groups, offset_hours, alpha_q=1.959963984540054):
    """Per local day: daily and to-date figures recomputed from scratch."""
    import datetime as dt
    import statistics

    by_user_day = {}
    for _, t, name, user, _, _, eco, *_ in rows:
        if user not in groups:
            continue
        day = (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=t, hours=offset_hours)).date()
        rev = (eco[1] or 0.0) if name == "purchase" and eco is not None else 0.0
        by_user_day[(user, day)] = by_user_day.get((user, day), 0.0) + rev
    out = {}
    for d in sorted({day for _, day in by_user_day}):
        row = {}
        for g in ("A", "B"):
            active = [r for (u, day), r in by_user_day.items() if day == d and groups[u] == g]
            totals = {}
            for (u, day), r in by_user_day.items():
                if day <= d and groups[u] == g:
                    totals[u] = totals.get(u, 0.0) + r
            row[g] = (len(active), sum(active), list(totals.values()))
        (cn, crev, cvals), (tn, trev, tvals) = row["A"], row["B"]
        cm, tm = statistics.fmean(cvals), statistics.fmean(tvals)
        se = (statistics.variance(cvals) / len(cvals) + statistics.variance(tvals) / len(tvals)) ** 0.5
        out[d] = (cn, crev, tn, trev, len(cvals), len(tvals), cm, tm, tm - cm, se, tm - cm - alpha_q * se)
    return out


def test_revenue_per_visitor_daily_against_recomputation(spark):
    from splitlens.operators.segments import revenue_per_visitor_daily
    from splitlens.sources.events import EVENT_SCHEMA
    from tests.shop_rows import event

    rows = [
        event("u1", "session_start", "2026-04-01 08:00", group="A"),
        event("u1", "purchase", "2026-04-01 08:10", group="A", txn="t1", revenue=100.0),
        event("u1", "purchase", "2026-04-02 09:00", group="A", txn="t2", revenue=40.5),
        event("u2", "view_item", "2026-04-01 10:00", group="A"),
        # Late evening UTC: the next local day at UTC+3.
        event("u2", "purchase", "2026-04-01 22:30", group="A", txn="t3", revenue=12.25),
        event("u3", "view_item", "2026-04-03 07:00", group="A"),
        event("u4", "purchase", "2026-04-01 09:00", group="B", txn="t4", revenue=None),
        event("u4", "purchase", "2026-04-01 09:05", group="B", txn="t4", revenue=70.0),
        event("u5", "view_item", "2026-04-01 11:00", group="B"),
        event("u5", "purchase", "2026-04-03 12:00", group="B", txn="t5", revenue=310.0),
        event("u6", "view_item", "2026-04-02 15:00", group="B"),
        event("u6", "view_item", "2026-04-02 15:01", group="B"),
        # Not a participant of either group: ignored.
        event("u7", "purchase", "2026-04-01 12:00", txn="t7", revenue=999.0),
    ]
    groups = {"u1": "A", "u2": "A", "u3": "A", "u4": "B", "u5": "B", "u6": "B"}
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    users = spark.createDataFrame(sorted(groups.items()), "user_pseudo_id string, user_group string")
    got = revenue_per_visitor_daily(events, users, "Etc/GMT-3", "A", "B", 0.05).collect()
    want = _brute_revenue_per_visitor(rows, groups, 3)
    assert sorted(r.local_date for r in got) == sorted(want)
    for r in got:
        cn, crev, tn, trev, cu, tu, cm, tm, diff, se, low = want[r.local_date]
        assert (r.control_active_users, r.treatment_active_users) == (cn, tn)
        assert r.control_revenue == pytest.approx(crev) and r.treatment_revenue == pytest.approx(trev)
        assert (r.control_users_to_date, r.treatment_users_to_date) == (cu, tu)
        assert r.control_mean_to_date == pytest.approx(cm) and r.treatment_mean_to_date == pytest.approx(tm)
        assert r.diff == pytest.approx(diff)
        assert r.se == pytest.approx(se)
        assert r.ci_low == pytest.approx(low)


def test_uplift_by_segment_pairs_groups_per_segment(spark):
    from splitlens.operators.segments import uplift_by_segment

    rates = spark.createDataFrame(
        [
            ("category", "mobile", "A", 1000, 80),
            ("category", "mobile", "B", 1000, 100),
            # A segment seen in one group only: counts 0, no test.
            ("city", "Lviv", "B", 5, 1),
            # A NULL segment is a segment of its own.
            ("city", None, "A", 10, 0),
            ("city", None, "B", 10, 0),
        ],
        "dimension string, segment string, user_group string, users bigint, converted_users bigint",
    )
    got = {(r.dimension, r.segment): r for r in uplift_by_segment(rates, "A", "B", 0.05).collect()}
    mobile = got[("category", "mobile")]
    p1, p2, pooled = 0.08, 0.10, 0.09
    z = (p1 - p2) / (pooled * (1 - pooled) * (2 / 1000)) ** 0.5
    assert mobile.z == pytest.approx(z)
    assert mobile.absolute_change == pytest.approx(0.02)
    assert mobile.relative_change == pytest.approx(0.25)
    lviv = got[("city", "Lviv")]
    assert (lviv.control_users, lviv.treatment_users, lviv.treatment_converted) == (0, 5, 1)
    assert lviv.z is None and lviv.control_rate is None
    missing = got[("city", None)]
    assert missing.z is None and missing.absolute_change == 0.0


def test_cancellation_guardrail_counts_distinct_orders(spark):
    facts = spark.createDataFrame(
        [
            ("A", 1, "canceled"),
            ("A", 1, "canceled"),  # the same order on two fact rows counts once
            ("A", 2, "received"),
            ("A", None, None),  # a purchase without a CRM order is not an order
            ("A", 3, None),
            ("B", 4, "canceled"),
            ("B", 5, "canceled"),
            ("C", 6, "canceled"),  # a third group value is ignored
        ],
        "user_group string, crm_order_id bigint, order_status string",
    )
    r = stats.cancellation_guardrail(facts, "A", "B", 0.05, "canceled").collect()[0]
    assert (r.control_orders, r.control_cancelled, r.treatment_orders, r.treatment_cancelled) == (3, 1, 2, 2)
    assert r.control_rate == pytest.approx(1 / 3) and r.treatment_rate == 1.0
    pooled = 3 / 5
    z = (1 / 3 - 1.0) / (pooled * (1 - pooled) * (1 / 3 + 1 / 2)) ** 0.5
    assert r.z == pytest.approx(z)


def test_user_profit_counts_each_order_once(spark):
    exposed = spark.createDataFrame(
        [("u1", "A"), ("u2", "A"), ("u3", "B"), (None, "B")],
        "user_pseudo_id string, user_group string",
    )
    facts = spark.createDataFrame(
        [
            ("u1", "A", 10, 5.5),
            ("u1", "A", 10, 5.5),  # the same order on a second fact row
            ("u1", "A", 11, -2.0),
            ("u2", "A", None, None),  # a purchase without a CRM order
            ("u3", "B", 12, None),  # an order without a margin adds nothing
            ("u3", "A", 13, 100.0),  # another group of the same user is not this row's profit
        ],
        "user_pseudo_id string, user_group string, crm_order_id bigint, profit_margin double",
    )
    got = {(r.user_pseudo_id, r.user_group): r.user_profit for r in stats.user_profit(exposed, facts).collect()}
    assert got == {("u1", "A"): 3.5, ("u2", "A"): 0.0, ("u3", "B"): 0.0, (None, "B"): 0.0}


def test_sequential_p_is_running_minimum_of_mixture_ratio(spark):
    import datetime as dt
    import math

    rows = [
        (dt.date(2026, 4, 1), 0, 0, 0, 0),  # nobody yet: no test, p stays 1
        (dt.date(2026, 4, 2), 1000, 50, 1000, 90),
        (dt.date(2026, 4, 3), 2000, 100, 2000, 180),
        (dt.date(2026, 4, 4), 3000, 150, 3000, 151),  # the gap closes; p must not rise
    ]
    counts = spark.createDataFrame(
        rows,
        "as_of_date date, control_users bigint, control_converted bigint, "
        "treatment_users bigint, treatment_converted bigint",
    )
    got = {r.as_of_date: r for r in stats.sequential_test(counts, 0.05, mixture_sd=0.01).collect()}

    def day_p(n1, x1, n2, x2, tau2=0.0001):
        p1, p2 = x1 / n1, x2 / n2
        v = p1 * (1 - p1) / n1 + p2 * (1 - p2) / n2
        log_ratio = 0.5 * math.log(v / (v + tau2)) + tau2 * (p2 - p1) ** 2 / (2 * v * (v + tau2))
        return min(1.0, math.exp(-log_ratio))

    running, want = 1.0, {}
    for d, n1, x1, n2, x2 in rows:
        if n1 and n2:
            running = min(running, day_p(n1, x1, n2, x2))
        want[d] = running
    for d, p in want.items():
        assert got[d].always_valid_p == pytest.approx(p)
    assert got[dt.date(2026, 4, 1)].always_valid_p == 1.0
    assert got[dt.date(2026, 4, 3)].significant
    assert got[dt.date(2026, 4, 4)].always_valid_p <= got[dt.date(2026, 4, 3)].always_valid_p


def test_sample_size_forecast_against_formula(spark):
    import datetime as dt
    import math

    rows = [
        (dt.date(2026, 4, 1), 0, 0, 0, 0),  # nobody yet: nothing to forecast
        (dt.date(2026, 4, 2), 200, 0, 190, 3),  # no control buyer: rate 0, no forecast
        (dt.date(2026, 4, 3), 300, 30, 310, 33),
    ]
    counts = spark.createDataFrame(
        rows,
        "as_of_date date, control_users bigint, control_converted bigint, "
        "treatment_users bigint, treatment_converted bigint",
    )
    got = {r.as_of_date: r for r in stats.sample_size_forecast(
        counts, dt.date(2026, 4, 1), 0.05, power=0.8, relative_mde=0.1).collect()}
    assert got[dt.date(2026, 4, 1)].required_per_group is None
    assert got[dt.date(2026, 4, 2)].required_per_group is None
    r = got[dt.date(2026, 4, 3)]
    p, q = 0.1, 0.11
    need = math.ceil((1.959963984540054 + 0.8416212335729143) ** 2 * (p * (1 - p) + q * (1 - q)) / (q - p) ** 2)
    assert r.required_per_group == need
    assert (r.control_still_needed, r.treatment_still_needed) == (need - 300, need - 310)
    days = math.ceil(max((need - 300) / (300 / 3), (need - 310) / (310 / 3)))
    assert r.days_to_go == days
    assert r.forecast_end_date == dt.date(2026, 4, 3) + dt.timedelta(days=days)


def ratio_test(spark, hidden, visible):
    rows = [(g, float(y), n) for g, users in (("hidden", hidden), ("visible", visible)) for y, n in users]
    df = spark.createDataFrame(rows, "user_group string, user_revenue double, user_orders bigint")
    return stats.ratio_metric_delta_test(df, "hidden", "visible", 0.05).first()


def test_revenue_per_order_by_hand(spark):
    a, b = [(100, 1), (300, 2), (0, 0)], [(200, 1), (100, 1), (0, 0)]
    got = ratio_test(spark, a, b)
    assert (got.diff, got.se, got.p_value) == pytest.approx((16.666667, 47.385339, 0.725044), abs=1e-6)
    assert (got.control_orders, got.treatment_orders, got.significant) == (3, 2, False)
    assert ratio_test(spark, b, a).z == pytest.approx(-got.z)


def test_revenue_per_order_null_rules(spark):
    no_orders = ratio_test(spark, [(0, 0), (0, 0)], [(5, 1), (7, 1)])
    assert (no_orders.control_ratio, no_orders.treatment_ratio, no_orders.diff, no_orders.se) == (None, 6.0, None, None)
    one_user = ratio_test(spark, [(5, 1)], [(5, 1), (7, 1)])
    assert (one_user.diff, one_user.se, one_user.p_value) == (1.0, None, None)
    # Every order costs the same, so the ratio has no spread.
    same_price = ratio_test(spark, [(0.1, 1), (0.3, 3)], [(0.7, 7), (0.2, 2)])
    assert same_price.se < 1e-9 and same_price.z is None and same_price.ci_low is None
    assert ratio_test(spark, [], []).control_users == 0
