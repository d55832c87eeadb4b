"""Written tables as the steps of a job that may stop and be started again.

Spark puts the file ``_SUCCESS`` into a table's folder once all of it is written. A step whose
folder has that file is done and is passed over; any other is written anew, whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def finished(spark: SparkSession, path: str) -> bool:
    """Whether the table at ``path`` has been written to its end."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def write_once(spark: SparkSession, path: str, build: Callable[[], DataFrame], partition: str | None = None) -> DataFrame:
    """The table at ``path``, written from ``build()`` unless an earlier run has finished it."""
    if not finished(spark, path):
        rows = build()
        writer = (rows.hint("rebalance", partition) if partition else rows).write.mode("overwrite")
        (writer.partitionBy(partition) if partition else writer).parquet(path)
    return spark.read.parquet(path)
