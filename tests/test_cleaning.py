"""Failed checkout attempts, repeated keys and NULL-safe removal."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from splitlens.operators import cohorts, quality
from splitlens.operators.joins import anti_join_keep_nulls

R, C, N = "ПОЛУЧЕН", "canceled", "new"
T0 = dt.datetime(2026, 4, 1, 8, 0)
DDL = "user_pseudo_id string, session_start timestamp, purchase_time timestamp, transaction_id string, order_status string"


def case_rows():
    rows = []
    cases = {
        "a": [("a1", R), ("a2", R)],
        "b": [("b1", C), ("b2", R)],
        "c": [("c1", C), ("c2", C)],
        "d": [("d1", C)],
        "e": [("e1", R), ("e2", C), ("e3", N)],
        "f": [("f1", C), ("f2", C), ("f3", None)],
        "h": [("h1", C), ("h1", C)],
        "j": [("j1", C), ("j2", N)],
    }
    for user, items in cases.items():
        for i, (txn, status) in enumerate(items):
            rows.append((user, T0, T0 + dt.timedelta(minutes=i + 1), txn, status))
    rows.append(("g", None, T0 + dt.timedelta(minutes=1), "g1", C))
    rows.append(("g", None, T0 + dt.timedelta(minutes=2), "g2", R))
    rows.append(("k", T0, None, None, None))
    return rows


def test_session_order_rules(spark):
    facts = spark.createDataFrame(case_rows(), DDL)
    kept = sorted((r.user_pseudo_id, r.transaction_id) for r in quality.resolve_session_orders(facts).collect())
    assert kept == sorted([
        ("a", "a1"), ("a", "a2"), ("b", "b2"), ("c", "c2"), ("d", "d1"), ("e", "e1"), ("e", "e3"),
        ("f", "f1"), ("f", "f2"), ("f", "f3"), ("g", "g1"), ("g", "g2"), ("j", "j1"), ("j", "j2"), ("k", None),
    ], key=repr)


def test_all_cancelled_ties_and_null_times(spark):
    rows = [
        ("m", T0, None, "m1", C),
        ("m", T0, T0, "m2", C),
        ("m", T0, T0, "m3", C),
    ]
    kept = [r.transaction_id for r in quality.resolve_session_orders(spark.createDataFrame(rows, DDL)).collect()]
    # The newest by time is a tie between m2 and m3; the greater id wins.
    assert kept == ["m3"]


def test_removal_keeps_null_keys_and_is_idempotent(spark):
    df = spark.createDataFrame([("u1", "x"), ("u2", None), (None, "y"), ("u3", "z")], "user_pseudo_id string, v string")
    users = spark.createDataFrame([("u1",), (None,)], "user_pseudo_id string")
    once = cohorts.without_users(df, users)
    twice = cohorts.without_users(once, users)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted([("u2", None), (None, "y"), ("u3", "z")], key=repr)
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)
    ids = spark.createDataFrame([("x",)], "v string")
    assert sorted(map(tuple, anti_join_keep_nulls(df, ids, "v").collect()), key=repr) == sorted(
        [("u2", None), (None, "y"), ("u3", "z")], key=repr)


def test_repeated_keys_against_counts(spark):
    import collections

    vals = ["a", "b", "a", None, None, "c", "c", "c"]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(vals)], "k string, i int")
    got = sorted(r.i for r in quality.rows_with_repeated_key(df, "k").collect())
    counts = collections.Counter(v for v in vals if v is not None)
    assert got == [i for i, v in enumerate(vals) if v is not None and counts[v] >= 2]


def test_surplus_counts_null_user_once(spark):
    df = spark.createDataFrame([("u1",), ("u1",), (None,), (None,), ("u2",)], "user_pseudo_id string")
    r = quality.surplus(df, "x").first()
    assert (r.rows, r.distinct_users, r.surplus) == (5, 3, 2)


def test_column_profile_counts(spark):
    df = spark.createDataFrame([("a", 1.0), (None, None), ("b", None)], "s string, d double")
    got = {r.column_name: (r.data_type, r.non_null, r.nulls) for r in quality.column_profile(df).collect()}
    assert got == {"s": ("string", 2, 1), "d": ("double", 1, 2)}


def test_normalize_turns_nan_into_null(spark):
    df = spark.createDataFrame([(" null ", float("nan"), 3)], "s string, d double, n bigint")
    r = quality.normalize_nulls(df).first()
    assert (r.s, r.d, r.n) == (None, None, 3)
    assert F is not None
