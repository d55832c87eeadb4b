"""Pairs of tests against counts by hand over random events. All users are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from splitlens.plans import suite
from tests.shop_rows import event, experiment_row, write_shop

TESTS = {"a": (1, 5), "b": (4, 8), "c": (5, 5), "d": (20, 21)}
GROUPS = {key: (f"{key}0", f"{key}1") for key in TESTS}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    pick = random.Random(5)
    events = []
    for k in range(150):
        groups = {t: pick.choice([[g0], [g1], [g0], [g1], [g0, g1], ["other"], []]) for t, (g0, g1) in GROUPS.items() if t != "d"}
        for _ in range(pick.randrange(1, 7)):
            tags = [(t, pick.choice(g)) for t, g in groups.items() if g]
            name = pick.choice(["page_view", "purchase"])
            txn = pick.choice(["t1", None]) if name == "purchase" else None
            events.append((pick.choice([f"u{k}"] * 20 + [None]), pick.randint(1, 9), name, txn, tags))
    rows = [event(u, name, f"2026-04-{d:02d} 10:00", txn=txn, extra_props=[(t, (g, None)) for t, g in tags]) for u, d, name, txn, tags in events]
    tests = [experiment_row(f"2026-04-{s:02d}", f"2026-04-{e:02d}", key, key, *GROUPS[key]) for key, (s, e) in TESTS.items()]
    return write_shop(spark, str(tmp_path_factory.mktemp("pairs")), rows, [], experiments=tests), events


def groups_of(events):
    found = defaultdict(lambda: defaultdict(set))
    for user, day, _, _, tags in events:
        for test, group in tags:
            if user and TESTS[test][0] <= day <= TESTS[test][1] and group in GROUPS[test]:
                found[user][test].add(group)
    return {u: {t: "both" if len(g) > 1 else min(g) for t, g in tests.items()} for u, tests in found.items()}


def test_overlap(spark, shop):
    folder, events = shop
    want = Counter((a, t.get(a), b, t.get(b)) for t in groups_of(events).values() for a, b in combinations(TESTS, 2) if a in t or b in t)
    found = [(r.experiment_a, r.group_a, r.experiment_b, r.group_b, r.users) for r in suite.experiment_overlap(spark, folder).collect()]
    assert sorted(map(repr, found)) == sorted(repr((*k, n)) for k, n in want.items())


def test_interactions(spark, shop):
    folder, events = shop
    rows = {(r.experiment_a, r.experiment_b): r for r in suite.experiment_interactions(spark, folder).collect()}
    assert set(rows) == {("a", "b"), ("a", "c"), ("b", "c")}
    for (a, b), r in rows.items():
        since, until = max(TESTS[a][0], TESTS[b][0]), min(TESTS[a][1], TESTS[b][1])
        active = {u for u, d, *_ in events if since <= d <= until}
        buyers = {u for u, d, name, txn, _ in events if since <= d <= until and name == "purchase" and txn}
        cells = defaultdict(list)
        for u, t in groups_of(events).items():
            if u in active and t.get(a, "both") != "both" and t.get(b, "both") != "both":
                cells[t[a][1], t[b][1]].append(u in buyers)
        p = {k: sum(v) / len(v) for k, v in cells.items()}
        assert r.users == sum(map(len, cells.values())) and len(p) == 4
        effects = p["0", "1"] - p["0", "0"], p["1", "1"] - p["1", "0"]
        se = math.sqrt(sum(p[k] * (1 - p[k]) / len(v) for k, v in cells.items()))
        z = (effects[1] - effects[0]) / se
        want = (*effects, effects[1] - effects[0], se, z, math.erfc(abs(z) / math.sqrt(2)))
        assert tuple(r)[3:] == pytest.approx(want, abs=1e-6)


def test_pairs_without_users_have_no_effects(spark, tmp_path):
    tests = [experiment_row(key=key) for key in "xy"]
    folder = write_shop(spark, str(tmp_path), [event("u1", "page_view", "2026-04-02 10:00", group="A")], [], experiments=tests)
    rows = suite.experiment_interactions(spark, folder).collect()
    assert [tuple(r) for r in rows] == [("x", "y", 1, *[None] * 6)]
    assert [tuple(r) for r in suite.experiment_overlap(spark, folder).collect()] == [("x", "A", "y", "A", 1)]
    assert suite.experiment_interactions(spark, write_shop(spark, f"{tmp_path}/one", [], [])).count() == 0
