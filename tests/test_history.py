"""Order history: status runs, transitions, snapshot merges and exact medians,
each against a direct computation over the same small rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from splitlens.operators import history
from splitlens.operators.quantiles import exact_median
from splitlens.sources import snapshot
from tests.shop_rows import order_doc

UTC = dt.timezone.utc


def versions_df(spark, rows):
    data = [(order_doc(oid, f"s{oid}", status, "2026-04-01T10:00:00Z", 100, 10, 5, phone=" +380000000001 "),
             dt.datetime(2026, 4, 1, tzinfo=UTC) + dt.timedelta(hours=h)) for oid, status, h in rows]
    return spark.createDataFrame(data, "raw_content string, updated_at timestamp")


HISTORY = [
    (1, "new", 0), (1, "new", 24), (1, "sent", 48), (1, "new", 60), (1, "ПОЛУЧЕН", 100),
    (2, "new", 5), (2, "canceled", 30),
    (3, None, 1), (3, None, 2), (3, "new", 3),
]


def expected_runs():
    runs = {}
    for oid, status, h in sorted(HISTORY, key=lambda x: (x[0], x[2])):
        lst = runs.setdefault(oid, [])
        if lst and lst[-1][0] == status:
            lst[-1][2] += 1
        else:
            lst.append([status, h, 1])
    return runs


def test_status_history_runs(spark):
    got = history.order_status_history(versions_df(spark, HISTORY)).collect()
    runs = expected_runs()
    assert len(got) == sum(len(v) for v in runs.values())
    for r in got:
        hours = int((r.valid_from - dt.datetime(2026, 4, 1)).total_seconds() // 3600)
        match = [x for x in runs[r.crm_order_id] if x[1] == hours]
        assert match and match[0][0] == r.order_status and match[0][2] == r.versions
    current = [r for r in got if r.is_current]
    assert sorted(r.crm_order_id for r in current) == [1, 2, 3]


def test_transitions_and_median(spark):
    got = {(r.from_status, r.to_status): r for r in history.order_status_transitions(versions_df(spark, HISTORY)).collect()}
    assert got[("new", "sent")].median_hours == 48.0
    assert got[("sent", "new")].transitions == 1
    # First runs of orders 1 and 2, and order 3's change from a missing status.
    assert got[(None, "new")].orders == 3
    assert got[(None, "new")].median_hours == 2.0
    assert got[(None, None)].orders == 1
    assert got[(None, None)].median_hours is None


def test_snapshot_counts_every_version_once(spark, tmp_path):
    day = lambda n: dt.datetime(2026, 4, n, tzinfo=UTC)
    fetched = lambda rows: spark.createDataFrame(
        [(at, doc if isinstance(doc, str) else order_doc(*doc, "2026-04-01T10:00:00Z", 100, 10, 5)) for at, doc in rows],
        "pulled_at timestamp, raw_content string",
    )
    path = str(tmp_path / "snapshot")
    snapshot.start(versions_df(spark, [(1, "new", 24), (2, "new", 0)]), path)
    state = lambda: sorted((r.crm_order_id, r.order_status, r.version_count) for r in snapshot.read(spark, path).collect())
    first = fetched([(day(9), (1, "s1", "sent")), (day(9), (5, "s5", "new")), (day(9), "{broken")])
    for _ in range(2):  # the second time changes nothing
        snapshot.merge(first, path)
        assert state() == [(1, "sent", 2), (2, "new", 1), (5, "new", 1)]
    # An older fetch that comes late counts, but its status is not the newest.
    late = fetched([(day(8), (1, "s1", "packed")), (day(8), (1, "s1", "packed"))])
    snapshot.merge(late.union(first), path)
    assert state() == [(1, "sent", 4), (2, "new", 1), (5, "new", 1)]
    # A merge that stopped before its end is begun anew.
    later = fetched([(day(10), (2, "s2", "sent"))])
    history.order_snapshot_state(later.selectExpr("raw_content", "pulled_at as updated_at")).write.parquet(f"{path}/3/orders")
    assert state() == [(1, "sent", 4), (2, "new", 1), (5, "new", 1)]
    snapshot.merge(later, path)
    assert state() == [(1, "sent", 4), (2, "sent", 2), (5, "new", 1)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_median_against_statistics(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for g in ("a", "b", None):
        n = rnd.randint(1, 400)
        spread = rnd.choice([10, 10**6, 10**13])
        rows += [(g, rnd.randint(-spread, spread)) for _ in range(n)]
    df = spark.createDataFrame(rows, "g string, v bigint")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    for g in ("a", "b", None):
        assert got[g] == statistics.median([v for k, v in rows if k == g])
