"""The current state of every CRM order as a stored table, which fetches are merged into by order id.

Each merge writes a new, whole snapshot next to the last one: ``<path>/<n>/orders`` holds the orders
after n merges and ``<path>/<n>/fetches`` the dates of all fetches in them. The dates are written last,
so a merge that was stopped counts as not begun, and readers keep the snapshot before it. A
fetch whose date is already there is passed over: every version is counted once, however often a
night is run again.

A merge parses only the documents of the new fetches; what is stored is typed already.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitlens.operators import history
from splitlens.sources.steps import finished, write_once


def merges(spark: SparkSession, path: str) -> int:
    """How many merges the snapshot at ``path`` has seen; -1 if there is none."""
    return next(n for n in count() if not finished(spark, f"{path}/{n}/fetches")) - 1


def read(spark: SparkSession, path: str) -> DataFrame:
    """The newest snapshot, with the chosen documents."""
    return spark.read.parquet(f"{path}/{merges(spark, path)}/orders")


def start(versions: DataFrame, path: str) -> None:
    """Begin a snapshot from stored versions (raw_content, updated_at); does nothing if there is one."""
    spark = versions.sparkSession
    write_once(spark, f"{path}/0/orders", lambda: history.order_snapshot_state(versions))
    write_once(spark, f"{path}/0/fetches", lambda: spark.createDataFrame([], "fetched_on date"))


def merge(pull: DataFrame, path: str) -> None:
    """Merge the fetches of ``pull`` (pulled_at, raw_content) that the snapshot doesn't have yet."""
    spark = pull.sparkSession
    n = merges(spark, path)
    known = spark.read.parquet(f"{path}/{n}/fetches")
    dated = pull.withColumn("fetched_on", F.to_date("pulled_at")).join(known, "fetched_on", "left_anti")
    dates = dated.select("fetched_on").distinct()
    if dates.isEmpty():
        return
    fresh = history.order_snapshot_state(dated.select("raw_content", F.col("pulled_at").alias("updated_at")))
    merged = history.merge_states(spark.read.parquet(f"{path}/{n}/orders"), fresh)
    merged.write.mode("overwrite").parquet(f"{path}/{n + 1}/orders")
    known.union(dates).coalesce(1).write.mode("overwrite").parquet(f"{path}/{n + 1}/fetches")
