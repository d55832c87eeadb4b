"""Partitioned writes and streaming jobs: reruns change nothing, restarts
neither lose nor repeat rows, and streamed results equal batch results."""

from __future__ import annotations

import datetime as dt
import json
import os
import subprocess
import sys
from pathlib import Path

from pyspark.sql import functions as F

from splitlens.operators import audits
from splitlens.sources.events import EVENT_COLUMNS, EVENT_SCHEMA, read_events
from splitlens.sources.orders import PULL_SCHEMA
from splitlens.streaming import jobs as streams
from tests.conftest import data_dir


def multiset(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def made_up_events(spark, rows, days):
    """Events that differ in time, user and page, with the dates in turn."""
    return spark.range(rows).select(
        F.date_add(F.lit(dt.date(2026, 4, 1)), (F.col("id") % days).cast("int")).alias("event_date"),
        (F.col("id") * 1000).alias("event_timestamp"), F.lit("page_view").alias("event_name"),
        F.col("id").cast("string").alias("user_pseudo_id"), F.lit(None).cast(EVENT_SCHEMA["user_properties"].dataType).alias("user_properties"),
        F.array(F.struct(F.lit("page_location").alias("key"), F.struct(
            F.concat(F.lit("/"), "id").alias("string_value"), F.lit(None).cast("bigint").alias("int_value")).alias("value"))).alias("event_params"),
        *(F.lit(None).cast(EVENT_SCHEMA[c].dataType).alias(c) for c in EVENT_COLUMNS[6:]))


def task_metrics(tmp_path, job, data, settings=""):
    """Run a job of splitlens.plans in a session of its own and return the metrics of its tasks."""
    script = f"""
from pyspark.sql import SparkSession
from splitlens.plans import store_jobs, stream_jobs
settings = {{"spark.ui.enabled": "false", "spark.eventLog.enabled": "true", "spark.eventLog.dir": "file://{tmp_path}/log",
            "spark.eventLog.compress": "false", "spark.eventLog.rolling.enabled": "false", "spark.checkpoint.dir": "{tmp_path}/work", {settings}}}
spark = SparkSession.builder.master("local[2]").config(map=settings).getOrCreate()
{job}(spark, "{data}")
spark.stop()
"""
    (tmp_path / "log").mkdir()
    subprocess.run([sys.executable, "-c", script], check=True, cwd=Path(__file__).parents[1])
    events = [json.loads(line) for log in (tmp_path / "log").glob("local-*") for line in log.open()]
    return [e["Task Metrics"] for e in events if e["Event"] == "SparkListenerTaskEnd"]


def test_dedupe_shuffles_each_row_once(spark, tmp_path):
    events = made_up_events(spark, 1000, 5)
    events.union(events.limit(10)).write.parquet(f"{tmp_path}/data/web_events.parquet")
    tasks = task_metrics(tmp_path, "store_jobs.dedupe_event_shards", f"{tmp_path}/data")
    assert sum(t["Shuffle Write Metrics"]["Shuffle Records Written"] for t in tasks) == 1010
    assert sum(t["Output Metrics"]["Records Written"] for t in tasks) == 1000


def split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet files in ``folder``."""
    os.makedirs(folder, exist_ok=True)
    with_id = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        with_id.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/arrival-{i}")


def test_event_ingest_writes_mixed_dates_without_spilling(spark, tmp_path):
    made_up_events(spark, 1000, 30).coalesce(1).write.parquet(f"{tmp_path}/data/web_events.parquet")
    # A sort of more than 100 rows would spill.
    tasks = task_metrics(tmp_path, "stream_jobs.stream_event_ingest", f"{tmp_path}/data",
                         '"spark.shuffle.spill.numElementsForceSpillThreshold": "100"')
    assert sum(t["Output Metrics"]["Records Written"] for t in tasks) == 1000
    assert sum(t["Disk Bytes Spilled"] for t in tasks) == 0


def test_daily_counts_stream_equals_batch(spark, tmp_path):
    src = read_events(spark, f"{data_dir('odd')}/web_events.parquet")
    landing = str(tmp_path / "landing")
    split_into_files(spark, src, landing, 4)
    counts = str(tmp_path / "counts")
    streams.daily_event_counts(spark, landing + "/*", str(tmp_path / "state"), counts, str(tmp_path / "ckpt"),
                               "Europe/Kyiv", files_per_batch=1)
    got = spark.read.parquet(counts).select("local_date", "event_name", "events", "users")
    batch = audits.with_local_date(src, "Europe/Kyiv").groupBy("local_date", "event_name").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_pseudo_id").alias("users"))
    assert multiset(got) == multiset(batch, ["local_date", "event_name", "events", "users"])


def test_quarantine_follows_the_newest_arrival_of_a_fetch(spark, tmp_path):
    """The documents are made up, one of them broken on purpose."""
    night = lambda day: dt.datetime(2026, 4, day, 1, tzinfo=dt.timezone.utc)
    arrivals = [[(night(8), "{broken"), (night(9), "{broken"), (night(9), '{"id": 1}')], [(night(9), '{"id": 1}'), (night(9), '{"id": 2}')]]
    found = []
    for k, rows in enumerate(arrivals):
        spark.createDataFrame(rows, PULL_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/landing/{k}")
        streams.sync_order_stream(spark, f"{tmp_path}/landing/*", f"{tmp_path}/store", f"{tmp_path}/bad", f"{tmp_path}/ckpt")
        found.append(sorted((r.sync_date.day, r.raw_content) for r in spark.read.parquet(f"{tmp_path}/bad").collect()))
    assert found == [[(8, "{broken"), (9, "{broken")], [(8, "{broken")]]
