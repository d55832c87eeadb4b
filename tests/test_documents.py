"""Order documents are parsed strictly, and tables stored as folders stream like single files.
All documents are made up for the tests."""

from __future__ import annotations

import pytest

from splitlens.plans import stream_jobs
from splitlens.session import prepare
from splitlens.sources.orders import document, json_double, json_text
from tests.conftest import data_dir


def test_only_one_complete_value_is_a_document(spark):
    prepare(spark)
    good = ['{"a": 1}', ' {"a": 1, "a": 2} ', "[1]", "3"]
    bad = ['{"a": 1} trailing', '{"a": 1}{"a": 2}', '{"a": 1', "1,2", "", None]
    rows = spark.createDataFrame([(x,) for x in good + bad], "raw_content string")
    found = [r[0] for r in rows.select(document().isNotNull()).collect()]
    assert found == [True] * len(good) + [False] * len(bad)


@pytest.mark.parametrize(
    "value, expected",
    [("1.50", 1.5), ("7", 7.0), ("1e3", 1000.0), ('"12.5"', 12.5), ('"-3"', -3.0), ("true", None), ('"12d"', None),
     ('"NaN"', None), ('"Infinity"', None), ("null", None), ("{}", None), ('""', None)],
)
def test_money_comes_from_numbers_and_numeric_strings(spark, value, expected):
    row = spark.createDataFrame([(f'{{"m": {value}}}',)], "raw_content string")
    assert row.select(json_double(document(), "$.m")).first()[0] == expected


@pytest.mark.parametrize("number", ["5.0", "1.50", "1e3", "-2.5E-07", "0.10", "-0", "7", "12345678901234567890123"])
def test_numbers_read_as_text_stay_as_written(spark, number):
    prepare(spark)
    texts = [f'{{"m": {number}}}', f'{{"s": "a\\\\", "t": "say \\"1.0, 2.0\\", 3.0", "l": [1.0, {{"x": 2}}], "m" : {number} }}']
    found = spark.createDataFrame([(t,) for t in texts], "raw_content string")
    assert [r[0] for r in found.select(json_text(document(), "$.m")).collect()] == [number] * 2
    assert found.select(json_text(document(), "$.t")).collect()[1][0] == 'say "1.0, 2.0", 3.0'


def test_quoting_numbers_mends_no_broken_document(spark):
    broken = ['{"a": 1.0, "b": 01}', '{"a": 1.0 2}', '{"a": 1.0, 5: 1}', '{"a": 1.0, "b": 1.}', '{"a": 1.0, "b": -}', '1.0 1.0', '{"a": 1.0']
    rows = spark.createDataFrame([(x,) for x in broken], "raw_content string")
    assert [r[0] for r in rows.select(document().isNull()).collect()] == [True] * len(broken)


@pytest.mark.parametrize("job", ["stream_event_ingest", "stream_order_sync", "stream_daily_event_counts"])
def test_streams_read_folder_tables(spark, tmp_path, job):
    source = data_dir("sf0.001")
    for table in ("web_events", "crm_daily_pull", "crm_order_versions", "experiments"):
        spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    rows = lambda folder: sorted(map(repr, getattr(stream_jobs, job)(spark, folder).collect()))
    expected = rows(source)
    assert expected and rows(str(tmp_path)) == expected
