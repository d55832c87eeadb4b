"""Cohorts, settlement and channel credit equal plain versions over random orders. All orders and users are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from splitlens.plans import store_jobs
from tests.shop_rows import UTC, event, micros, order_doc, write_shop

R, C = "ПОЛУЧЕН", "canceled"
KYIV = dt.timedelta(hours=3)  # in April


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """The folder, the versions as (loaded, document, fields) and the events as (user, name, time, source, transaction)."""
    pick = random.Random(11)
    versions = []
    for _ in range(260):
        oid, loaded = pick.randrange(60), dt.datetime(2026, 4, pick.choice([20, 21, 24, 25]), pick.randrange(3), tzinfo=UTC)
        created = pick.choice([None, *[f"2026-04-{pick.randint(1, 19):02d}T{pick.choice([3, 21, 22])}:00:00Z".replace("T3", "T03")] * 9])
        f = dict(id=oid, site=pick.choice([f"s{oid}"] * 9 + [None]), status=pick.choice([R, C, "new", None]), created=created,
                 revenue=pick.choice([None, 10.25, 7]), margin=pick.choice([None, -3, 4.5, 6]), phone=pick.choice([None, " ", *[f"+{oid % 13}"] * 5, f" +{oid % 13} "]))
        doc = order_doc(f["id"], f["site"], f["status"], created, f["revenue"], f["margin"], 1, phone=f["phone"])
        versions += [(loaded, doc, f)] * pick.choice([1, 1, 2])
    events = []
    for _ in range(500):
        name = pick.choice(["session_start", "session_start", "purchase", "page_view"])
        user, source = pick.choice([None, "hot", "hot", *(f"u{k}" for k in range(8))]), pick.choice(["google", "mail", "ads"])
        txn = pick.choice([f"s{pick.randrange(60)}"] * 9 + [None]) if name == "purchase" else None
        events += [(user, name, f"2026-04-{pick.randint(1, 5):02d} 10:0{pick.randrange(4)}", source, txn)] * pick.choice([1, 1, 2])
    stored = [(doc, at, at.date()) for at, doc, _ in versions if at.day < 25] + [("{broken", dt.datetime(2026, 4, 23, tzinfo=UTC), dt.date(2026, 4, 23))]
    pull = [(at, doc) for at, doc, _ in versions if at.day == 25]
    rows = [event(u, n, t, txn=x, source=s) for u, n, t, s, x in events]
    return write_shop(spark, str(tmp_path_factory.mktemp("value")), rows, stored, pull), versions, events


def newest(versions, until=dt.date.max):
    state = {}
    for at, doc, f in versions:
        if at.date() <= until and (at, doc.encode()) >= state.get(f["id"], ((at, b""),))[0]:
            state[f["id"]] = ((at, doc.encode()), f)
    return [f for _, f in state.values()]


def day(f):
    return f["created"] and (dt.datetime.fromisoformat(f["created"][:-1]) + KYIV).date()


def table(df, keys):
    rows = df.collect()
    found = {tuple(r)[:keys]: tuple(r)[keys:] for r in rows}
    assert len(found) == len(rows)
    return found


def same(found, want):
    assert found.keys() == want.keys()
    for key, values in want.items():
        assert found[key] == pytest.approx(values, abs=1e-6), key


def test_cohorts(spark, shop):
    folder, versions, _ = shop
    orders = [(f["phone"].strip(), day(f) - dt.timedelta(day(f).weekday()), f) for f in newest(versions) if (f["phone"] or "").strip() and day(f) and f["status"] != C]
    first = {}
    for phone, week, _ in orders:
        first[phone] = min(week, first.get(phone, week))
    cells = defaultdict(list)
    for phone, week, f in orders:
        cells[first[phone], (week - first[phone]).days // 7].append((phone, f))
    want = {}
    for (cohort, n), rows in cells.items():
        buyers = sum(w == cohort for w in first.values())
        total = lambda rows, k: sum(f[k] or 0 for _, f in rows)
        so_far = sum(total(r, "margin") for (c, k), r in cells.items() if c == cohort and k <= n)
        want[cohort, n] = (buyers, len({p for p, _ in rows}), len(rows), total(rows, "revenue"), total(rows, "margin"), so_far / buyers)
    same(table(store_jobs.buyer_retention_cohorts(spark, folder), 2), want)
    assert len(want) > 4


def test_settlement(spark, shop):
    folder, versions, _ = shop
    want = {}
    for sync in {at.date() for at, *_ in versions}:
        dated = defaultdict(list)
        for f in newest(versions, sync):
            dated[day(f)].append(f)
        dated.pop(None, None)
        for created, fs in dated.items():
            got = [f for f in fs if f["status"] == R]
            want[created, sync] = (len(fs), len(got), sum(f["status"] == C for f in fs), *(sum(f[k] or 0 for f in x) for k, x in (("revenue", fs), ("margin", fs), ("margin", got))))
    same(table(store_jobs.order_settlement_curve(spark, folder), 2), want)


def test_channels(spark, shop):
    folder, versions, events = shop
    credit = defaultdict(lambda: [0.0] * 4)
    for f in newest(versions):
        bought = [(micros(t), u, f"{s}/cpc") for u, n, t, s, x in events if n == "purchase" and u and x and x == f["site"]]
        if not bought:
            continue
        at, user, own = min(bought)
        touches = sorted({(micros(t), f"{s}/cpc") for u, n, t, s, _ in events if n == "session_start" and u == user and micros(t) <= at}) or [(at, own)]
        values = (1, f["revenue"] or 0, f["margin"] or 0, (f["margin"] or 0) * (f["status"] == R))
        for rule, given in (("first", touches[:1]), ("last", touches[-1:]), ("shared", touches)):
            for _, source in given:
                credit[rule, source] = [a + v / len(given) for a, v in zip(credit[rule, source], values)]
    same(table(store_jobs.channel_attribution(spark, folder), 2), {k: tuple(v) for k, v in credit.items()})


def test_empty_shop(spark, tmp_path):
    folder = write_shop(spark, str(tmp_path), [], [])
    for job in (store_jobs.buyer_retention_cohorts, store_jobs.order_settlement_curve, store_jobs.channel_attribution):
        assert job(spark, folder).count() == 0
