"""Column helpers: missing values, white space, timestamps, JSON fields,
rounding, buckets, key/value lookup and the error function."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from splitlens.functions import columns as C
from splitlens.functions import stats as S
from splitlens.sources.orders import document, json_created_at, json_double, json_integer, json_text


def one_col(spark, values, expr, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_missing_value_spellings(spark):
    gone = [" None ", "", "nan", "NULL", "<na>", "<NA>", "NA", "NaT", "\tnull\n", " None　"]
    kept = ["NaN", "NONE", "na", "N/A", "direct/none", "(not set)", " Kyiv  city "]
    assert one_col(spark, gone, C.normalize_text) == [None] * len(gone)
    assert one_col(spark, kept, C.normalize_text) == ["NaN", "NONE", "na", "N/A", "direct/none", "(not set)", "Kyiv  city"]


def test_normalize_is_idempotent(spark):
    vals = ["  a ", "null", None, " b "]
    once = one_col(spark, vals, C.normalize_text)
    assert one_col(spark, once, C.normalize_text) == once


def test_iso_utc_parsing(spark):
    vals = ["2026-03-31T21:00:00Z", "2026-03-31T21:00:00.123456Z", "2026-03-31T21:00:00.5Z",
            "2026-03-31 21:00:00", "2026-02-30T21:00:00Z", "2026-03-31T21:00:00", None]
    got = one_col(spark, vals, C.parse_iso_utc)
    assert got[0] == dt.datetime(2026, 3, 31, 21, 0)
    assert got[1] == dt.datetime(2026, 3, 31, 21, 0, 0, 123456)
    assert got[2] == dt.datetime(2026, 3, 31, 21, 0, 0, 500000)
    assert got[3:] == [None, None, None, None]


def test_wall_clock_in_kyiv(spark):
    got = one_col(spark, ["2026-03-31T21:00:00Z", "2026-03-28T21:59:00Z"],
                  lambda c: C.to_wall_clock(C.parse_iso_utc(c), "Europe/Kyiv"))
    assert got == [dt.datetime(2026, 4, 1, 0, 0), dt.datetime(2026, 3, 28, 23, 59)]


def test_json_fields(spark):
    docs = ['{"id": 7, "a": {"b": "x"}, "n": "825.00", "k": "1.0", "c": "3", "e": [], "created_at": "2026-03-31T21:00:00Z"}',
            '{"id": "8", "a": [1], "n": "x", "k": 4, "c": null, "created_at": 20260331}',
            '{"id": 9', "[1, 2]"]
    df = spark.createDataFrame([(d,) for d in docs], "raw_content string")
    doc = document("raw_content")
    got = df.select(
        json_text(doc, "$.id").alias("id"), json_text(doc, "$.a").alias("a"), json_text(doc, "$.a.b").alias("ab"),
        json_double(doc, "$.n").alias("n"), json_integer(doc, "$.k").alias("k"), json_integer(doc, "$.c").alias("c"),
        json_text(doc, "$.e").alias("e"), json_created_at(doc).alias("s"),
    ).collect()
    assert tuple(got[0]) == ("7", None, "x", 825.0, None, 3, None, dt.datetime(2026, 3, 31, 21, 0))
    assert tuple(got[1]) == ("8", None, None, None, 4, None, None, None)
    assert tuple(got[2]) == (None,) * 8
    assert tuple(got[3]) == (None,) * 8


def test_round_half_away_from_zero(spark):
    got = one_col(spark, [2.675, -2.675, 0.125, -0.125, 1.0, None], C.round_half_away, "v double")
    assert got[2:] == [0.13, -0.13, 1.0, None]
    assert got[0] == -got[1]


def test_kv_lookup_takes_first_match(spark):
    ddl = "kv array<struct<key:string,value:struct<string_value:string,int_value:bigint>>>"
    rows = [([("g", ("A", None)), ("g", ("B", None)), ("n", (None, 3))],), ([],), (None,)]
    df = spark.createDataFrame(rows, ddl)
    got = df.select(C.kv_string("kv", "g").alias("g"), C.kv_int("kv", "n").alias("n"),
                    C.kv_string("kv", "z").alias("z")).collect()
    assert [tuple(r) for r in got] == [("A", 3, None), (None, None, None), (None, None, None)]


@pytest.mark.parametrize("x", [-3.0, -1.2, -0.3, 0.0, 0.2, 0.826314 / math.sqrt(2), 1.0, 2.5, 4.0])
def test_erfc_against_math(spark, x):
    got = spark.range(1).select(S.erfc(F.lit(x))).first()[0]
    assert abs(got - math.erfc(x)) <= 1.2e-7 * max(math.erfc(x), 1e-300) + 1e-12


def test_source_medium_defaults(spark):
    df = spark.createDataFrame([("g", "cpc"), (None, "cpc"), ("g", None), (None, None)], "s string, m string")
    got = [r[0] for r in df.select(C.source_medium(F.col("s"), F.col("m"))).collect()]
    assert got == ["g/cpc", "direct/cpc", "g/none", "direct/none"]
