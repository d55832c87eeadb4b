"""Streaming jobs run over the shop's tables until caught up.

Each table serves as a landing place: a job streams the table's file, or all
part files if the table is a folder, and writes to a fresh folder under the
shared work folder, then returns the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from splitlens.plans.study import DEFAULT_EXPERIMENT, Tables
from splitlens.session import scratch_path
from splitlens.sources import store
from splitlens.streaming import jobs as streams

# A fetch may lie in several part files, and it replaces its sync date as a whole.
ALL_FILES = 2**31 - 1


def stream_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event files ingested as a stream into a table partitioned by shard date."""
    Tables(spark, data_dir)
    base = scratch_path(spark, "event_ingest")
    streams.ingest_events(spark, f"{data_dir}/web_events*.parquet", f"{base}/table", f"{base}/checkpoint")
    return store.read_event_table(spark, f"{base}/table")


def stream_order_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order store after every CRM fetch file has been applied as it arrived."""
    tables = Tables(spark, data_dir)
    base = scratch_path(spark, "order_stream")
    store.load_store(tables.versions(), f"{base}/store")
    streams.sync_order_stream(
        spark, f"{data_dir}/crm_daily_pull*.parquet", f"{base}/store", f"{base}/quarantine", f"{base}/checkpoint",
        files_per_batch=ALL_FILES,
    )
    return store.read_store(spark, f"{base}/store")


def stream_daily_event_counts(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Running events and distinct users per local day and event name."""
    tables = Tables(spark, data_dir)
    tz = tables.experiment(experiment).time_zone
    base = scratch_path(spark, "daily_counts")
    streams.daily_event_counts(
        spark, f"{data_dir}/web_events*.parquet", f"{base}/state", f"{base}/counts", f"{base}/checkpoint", tz,
    )
    return spark.read.parquet(f"{base}/counts").select("local_date", "event_name", "events", "users")
