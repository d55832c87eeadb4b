"""Inactivity sessions and identity components against direct computations,
with one heavy user whose events cross many hourly chunks."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from splitlens.operators import audits, identity
from splitlens.sources.events import EVENT_SCHEMA
from tests.shop_rows import event, micros

GAP = 30 * 60 * 1_000_000


def brute_sessions(rows):
    out = {}
    by_user = {}
    for user, ts, name, txn in rows:
        by_user.setdefault(user, []).append((ts, name, txn))
    for user, evs in by_user.items():
        evs.sort(key=lambda e: e[0])
        idx, prev = 0, None
        for ts, name, txn in evs:
            if prev is None or ts - prev > GAP:
                idx += 1
            prev = ts
            s = out.setdefault((user, idx), [ts, ts, 0, set()])
            s[1] = ts
            s[2] += 1
            if name == "purchase" and txn is not None:
                s[3].add(txn)
    return {k: (v[0], v[1], v[2], len(v[3])) for k, v in out.items()}


def test_sessions_match_direct_computation(spark):
    rnd = random.Random(5)
    base = micros("2026-04-01 00:00")
    rows = []
    t = base
    for _ in range(3000):
        # A heavy cookie: gaps around the 30-minute threshold and exact ties.
        t += rnd.choice([0, GAP, GAP + 1, 60_000_000, 3 * GAP, 1])
        rows.append(("heavy", t, rnd.choice(["page_view", "purchase"]), rnd.choice([None, "t1", "t2"])))
    for u in range(50):
        t = base + rnd.randint(0, 10**11)
        for _ in range(rnd.randint(1, 20)):
            t += rnd.randint(0, 2 * GAP)
            rows.append((f"u{u}" if u else None, t, "purchase", f"x{rnd.randint(0, 3)}"))
    events = spark.createDataFrame(
        [(None, ts, name, user, None, None, (txn, None), None, None, None) for user, ts, name, txn in rows],
        EVENT_SCHEMA,
    )
    got = {
        (r.user_pseudo_id, r.session_index): (r.start, r.end, r.events, r.purchases)
        for r in audits.sessionize_by_inactivity(events).select(
            "user_pseudo_id", "session_index", F.unix_micros("session_start").alias("start"),
            F.unix_micros("session_end").alias("end"), "events", "purchases").collect()
    }
    assert got == brute_sessions(rows)


def components_brute(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, p in edges:
        parent[find(("c", c))] = find(("p", p))
    groups = {}
    for c, p in edges:
        groups.setdefault(find(("c", c)), set()).add(("c", c))
        groups.setdefault(find(("c", c)), set()).add(("p", p))
    out = {}
    for members in groups.values():
        cookies = sorted(m[1] for m in members if m[0] == "c")
        phones = [m for m in members if m[0] == "p"]
        for c in cookies:
            out[c] = (cookies[0], len(cookies), len(phones))
    return out


def test_components_match_union_find(spark):
    rnd = random.Random(9)
    # A long chain (many propagation rounds) plus random small groups and one hub phone.
    edges = [(f"c{i:03d}", f"p{i // 2}") for i in range(40)] + [(f"c{i:03d}", f"p{(i + 1) // 2}") for i in range(40)]
    edges += [(f"d{rnd.randint(0, 60)}", f"q{rnd.randint(0, 30)}") for _ in range(80)]
    edges += [(f"h{i}", "hub") for i in range(30)]
    edges = sorted(set(edges))
    df = spark.createDataFrame(edges, "user_pseudo_id string, phone string")
    got = {r.user_pseudo_id: (r.person_id, r.cookies, r.phones) for r in identity.identity_components(df).collect()}
    assert got == components_brute(edges)



def test_long_chain_converges_in_few_rounds(spark):
    # A chain of 600 cookies, each sharing a phone with the next, with ids in
    # shuffled order: plain propagation would need hundreds of rounds.
    rnd = random.Random(4)
    ids = [f"k{i:04d}" for i in range(600)]
    rnd.shuffle(ids)
    edges = [(ids[i], f"r{i}") for i in range(600)] + [(ids[i + 1], f"r{i}") for i in range(599)]
    df = spark.createDataFrame(edges, "user_pseudo_id string, phone string")
    got = {r.user_pseudo_id: r.person_id for r in identity.connected_components(df, max_rounds=40).collect()}
    assert got == {c: min(ids) for c in ids}

def test_purchase_phone_edges(spark):
    events = spark.createDataFrame([
        event("a", "purchase", "2026-04-01 10:00", txn="s1"),
        event("b", "purchase", "2026-04-01 10:00", txn="s2"),
        event("c", "view_item", "2026-04-01 10:00", txn="s1"),
    ], EVENT_SCHEMA)
    snapshot = spark.createDataFrame([("s1", " +38 "), ("s2", "   ")], "site_order_id string, phone string")
    got = sorted(map(tuple, identity.purchase_phone_edges(events, snapshot).collect()))
    assert got == [("a", "+38")]
