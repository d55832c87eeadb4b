"""Nightly run, product pairs, buyer history, micro-conversions and projections. All orders and users are made up."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import NormalDist, mean, variance

import pytest

from splitlens.operators import baskets, history, models
from splitlens.plans import jobs, nightly, store_jobs
from tests.conftest import normalize_rows
from tests.shop_rows import CONTROL, TREATMENT, UTC, event, experiment_row, order_doc, version, write_shop


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Two tests over the same week; an order changes its status in the fetch, another one is new."""
    events = [event(f"u{k}", name, f"2026-04-0{1 + k % 5} 10:0{k % 10}", group="AB"[k % 2], txn=f"s{k}" if name == "purchase" else None, revenue=10.0)
              for k in range(12) for name in ("view_item", "add_to_cart", "purchase")[: 1 + k % 3]]
    versions = [version(order_doc(k, f"s{k}", "new", "2026-04-02T10:00:00Z", 100, 10, 5), "2026-04-03 01:00") for k in range(12)]
    pull = [(dt.datetime(2026, 4, 9, 1, tzinfo=UTC), order_doc(k, f"s{k}", "sent", "2026-04-02T10:00:00Z", 100, 10, 5)) for k in (2, 50)]
    experiments = [experiment_row(), experiment_row(start="2026-04-03", key="a/b second")]
    return write_shop(spark, str(tmp_path_factory.mktemp("shop")), events, versions, pull, experiments)


def test_a_stopped_night_goes_on_where_it_stopped(spark, shop, tmp_path, monkeypatch):
    whole = sorted(map(tuple, nightly.refresh(spark, shop, str(tmp_path / "whole")).collect()))
    assert len(whole) == 32 and {key for key, *_ in whole} == {"banner", "a/b second"}
    # The fetch shows in the reports: one more order, and a new status.
    assert ("banner", "current_orders", 13) in whole
    orders = spark.read.parquet(f"{tmp_path}/whole/reports/banner/current_orders")
    assert {r.site_order_id: r.order_status for r in orders.collect()}["s2"] == "sent"

    write, written = nightly.write_once, []

    def stopping(spark, path, build, partition=None):
        if len(written) == limit:
            raise KeyboardInterrupt
        written.append(path)
        return write(spark, path, build, partition)

    monkeypatch.setattr(nightly, "write_once", stopping)
    for limit in (0, 1, 9, 18):
        written.clear()
        with pytest.raises(KeyboardInterrupt):
            nightly.refresh(spark, shop, str(tmp_path / "stopped"))
    monkeypatch.setattr(nightly, "write_once", write)
    assert sorted(map(tuple, nightly.refresh(spark, shop, str(tmp_path / "stopped")).collect())) == whole
    stores = [spark.read.parquet(f"{tmp_path}/{run}/order_store").collect() for run in ("whole", "stopped")]
    assert sorted(map(str, stores[0])) == sorted(map(str, stores[1]))
    assert len(stores[0]) == 14
    # A finished night writes nothing.
    monkeypatch.setattr(nightly, "suite_reports", None)
    assert sorted(map(tuple, nightly.refresh(spark, shop, str(tmp_path / "whole")).collect())) == whole


def test_product_pairs_equal_counts_over_all_orders(spark):
    pick = random.Random(4)
    skus = ["A", "a", " a", "Я", "z", 7, "{x"]
    carts = [pick.choices(skus, k=pick.randrange(6)) for _ in range(80)]
    docs = [{"id": k, "products": [{"sku": s, "quantity": 2} for s in cart] + [{"name": "x"}, {"sku": None}, {"sku": {"id": 1}}, {"sku": [1]}]} for k, cart in enumerate(carts)]
    raw = [json.dumps(d, ensure_ascii=False) for d in docs] + ['{"id": 1}', '{"id": 1, "products": []}', '{"id": 1, "products": null}', "{broken"]
    sets = [sorted({str(s) for s in cart}) for cart in carts if cart]
    single, both = Counter(s for c in sets for s in c), Counter(p for c in sets for p in combinations(c, 2))
    want = [(a, b, n, single[a], single[b], n / len(sets), n * len(sets) / (single[a] * single[b])) for (a, b), n in both.items()]
    found = baskets.products_bought_together(spark.createDataFrame([(r,) for r in raw], "raw_content string"))
    assert normalize_rows(map(tuple, found.collect())) == normalize_rows(want)
    assert baskets.products_bought_together(spark.createDataFrame([], "raw_content string")).count() == 0


def test_buyer_history_counts_earlier_received_orders(spark):
    pick = random.Random(6)
    orders = []
    for k in range(120):
        at = pick.choice([None, *(f"2026-04-0{pick.randint(1, 4)}T0{pick.randint(0, 3)}:00:00Z" for _ in range(5))])
        orders.append((k, pick.choice(["ПОЛУЧЕН", "new", None]), at, pick.choice([None, -5, 0, 20, 30, 40]), pick.choice(["1", " 1 ", "2", "3", "4", "", None])))
    made = [(order_doc(k, f"s{k}", status, at, 9, margin, 1, phone=phone), dt.datetime(2026, 4, 9, tzinfo=UTC)) for k, status, at, margin, phone in orders]
    known = [(k, status, at, margin, phone.strip()) for k, status, at, margin, phone in orders if phone and phone.strip()]
    losing = {phone for *_, margin, phone in known if (margin or 0) < 0}
    want = {
        k: (phone, margin is not None and margin < 0, sum(p == phone and s == "ПОЛУЧЕН" and bool(t) and bool(at) and t < at for _, s, t, _, p in known))
        for k, _, at, margin, phone in known if phone in losing
    }
    state = history.order_snapshot_state(spark.createDataFrame(made, "raw_content string, updated_at timestamp"))
    found = history.negative_margin_buyer_history(state).collect()
    assert {r.crm_order_id: (r.phone, r.negative_margin, r.earlier_received) for r in found} == want and len(found) == len(want)


def test_micro_conversions_follow_time(spark, tmp_path):
    pick = random.Random(2)
    steps, seen = ["view_item", "add_to_cart", "purchase"], defaultdict(list)
    events = []
    for k in range(90):
        group = "AB"[k % 2]
        events.append(event(f"u{k}", "page_view", "2026-04-02 08:00", group=group))
        for _ in range(pick.randrange(7)):
            name, minute = pick.choice(steps), pick.randrange(6)
            seen[f"u{k}"].append((name, minute))
            events += [event(f"u{k}", name, f"2026-04-02 10:0{minute}")] * pick.choice([1, 1, 2])
    # In both groups, so left out.
    events += [event("both", name, "2026-04-02 10:00", group=g) for g in "AB" for name in steps]
    counts = Counter()
    for k in range(90):
        since = -1
        for step in steps:
            since = min((t for name, t in seen[f"u{k}"] if name == step and t >= since), default=None)
            if since is None:
                break
            counts["AB"[k % 2], step] += 1
    found = jobs.micro_conversion_tests(spark, write_shop(spark, str(tmp_path), events, []), "banner").collect()
    base = {"A": 45, "B": 45}
    for row, step in zip(found, steps):
        reached = {g: counts[g, step] for g in "AB"}
        assert (row.step, row.control_base, row.treatment_base) == (step, base["A"], base["B"])
        assert (row.control_reached, row.treatment_reached) == (reached["A"], reached["B"])
        assert row.control_rate == pytest.approx(reached["A"] / base["A"])
        base = reached


def test_balance_before_the_test(spark, tmp_path):
    views = {f"u{k}": k % 5 for k in range(30)}
    events = [event(u, "page_view", "2026-04-02 10:00", group="AB"[k % 3 == 0]) for k, u in enumerate(views)]
    events += [event(u, "view_item", f"2026-03-{25 + n} 10:00") for u, count in views.items() for n in range(count)]
    events += [event("u1", "view_item", "2026-03-20 10:00"), event("u1", "view_item", "2026-04-01 10:00")]
    rows = {r.measure: r for r in jobs.pretest_balance(spark, write_shop(spark, str(tmp_path), events, []), "banner").collect()}
    a, b = ([views[f"u{k}"] for k in range(30) if (k % 3 == 0) == side] for side in (False, True))
    row = rows["user_item_views"]
    assert (row.control_mean, row.treatment_mean) == pytest.approx((mean(a), mean(b)))
    assert row.std_diff == pytest.approx((mean(b) - mean(a)) / ((variance(a) + variance(b)) / 2) ** 0.5)
    z = abs(mean(b) - mean(a)) / (variance(a) / len(a) + variance(b) / len(b)) ** 0.5
    assert row.p_value == pytest.approx(2 * (1 - NormalDist().cdf(z)), abs=1e-6)
    assert set(rows) == {"user_item_views", "user_carts", "user_orders", "user_revenue"}
    assert (rows["user_orders"].control_mean, rows["user_orders"].std_diff, rows["user_orders"].p_value) == (0, None, None)


def test_bins_of_equal_size_over_all_partitions(spark):
    rows = spark.range(1003).selectExpr("cast(id as string) as user_pseudo_id", "if(id % 2 = 0, 'A', 'B') as user_group", "(id % 100) / 100.0D as uplift", "cast(id % 7 = 0 as int) as converted")
    ranks = [r["rank"] for r in models.with_rank(rows.repartition(7), rows.uplift.desc(), rows.user_pseudo_id).orderBy(rows.uplift.desc(), "user_pseudo_id").collect()]
    assert ranks == list(range(1003))
    found = models.uplift_by_bin(rows, CONTROL, TREATMENT).collect()
    sizes = [r.control_users + r.treatment_users for r in found]
    assert [r.bin for r in found] == list(range(1, 11)) and max(sizes) - min(sizes) <= 1 and sum(sizes) == 1003
    assert [r.predicted_uplift for r in found] == sorted((r.predicted_uplift for r in found), reverse=True)


def test_snapshot_jobs_read_the_fetch(spark, shop):
    found = {r.crm_order_id: (r.order_status, r.version_count) for r in store_jobs.order_snapshot(spark, shop).collect()}
    assert found[2] == ("sent", 2) and found[50] == ("sent", 1) and found[3] == ("new", 1)


def test_events_without_an_id_are_no_leaked_user(spark, tmp_path):
    events = [event(user, "view_item", "2026-04-02 10:00", group=g) for user, g in (("a", "A"), ("b", "B"), ("both", "A"), ("both", "B"), (None, "A"), (None, "B"))]
    folder = write_shop(spark, str(tmp_path), events, [])
    found = {(r.user_pseudo_id, r.user_group) for r in jobs.leak_free_behavior(spark, folder, "banner").collect()}
    assert found == {("a", "A"), ("b", "B"), (None, "A"), (None, "B")}
    assert [(r.user_group, r.total_users) for r in jobs.experiment_verdict(spark, folder, "banner").collect()] == [("A", 1), ("B", 1)]
