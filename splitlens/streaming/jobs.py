"""Streaming ingestion of event shards and CRM fetches, and running counts.

All three read files as they arrive in a landing folder with a declared
schema and keep their progress in a checkpoint folder, so a restarted query
resumes where it stopped:

* ``ingest_events`` appends rows to a table partitioned by shard date with
  the file sink, whose commit log makes every batch visible exactly once.
* ``sync_order_stream`` applies each micro-batch of fetches to the order
  store with the same partition overwrite as the batch sync, and writes
  invalid documents to a quarantine table the same way. Replaying a batch
  rewrites the same partitions, which makes the at-least-once
  ``foreachBatch`` sink effectively exactly-once.
* ``daily_event_counts`` keeps per-batch partial state (one partition per
  local day and batch id, overwritten on replay) and rewrites the counts of
  every local day a batch touches, so late rows of earlier days still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitlens.functions.columns import local_date
from splitlens.sources.events import EVENT_COLUMNS, EVENT_SCHEMA
from splitlens.sources.orders import PULL_SCHEMA, document
from splitlens.sources.store import batch_versions, write_partitions


def _file_stream(spark: SparkSession, landing: str, schema, pattern: str | None, files_per_batch: int) -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(landing)


def ingest_events(spark: SparkSession, landing: str, table: str, checkpoint: str,
                  pattern: str | None = None, files_per_batch: int = 100):
    """Stream event files from ``landing`` into ``table``; runs until caught up.

    Returns the finished streaming query. Files already recorded in the
    checkpoint are not read again, even if they arrive again under the same
    name.
    """
    events = _file_stream(spark, landing, EVENT_SCHEMA, pattern, files_per_batch).select(*EVENT_COLUMNS)
    query = (
        events.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("event_date")
        .trigger(availableNow=True)
        .start(table)
    )
    query.awaitTermination()
    return query


def _apply_fetches(store: str, quarantine: str):
    def apply(batch: DataFrame, _batch_id: int) -> None:
        versions = batch_versions(batch)
        write_partitions(versions, store, "sync_date")
        bad = versions.withColumn("bad", document("raw_content").isNull())
        write_partitions(bad.where("bad").select("raw_content", F.col("updated_at").alias("pulled_at"), "sync_date"), quarantine, "sync_date")
        # A date without bad documents is emptied: an earlier arrival of its fetch may have had some.
        clean = bad.groupBy("sync_date").agg(F.max("bad").alias("bad")).where("not bad").select("sync_date")
        none = batch.select("raw_content", "pulled_at").limit(0)
        for row in clean.toLocalIterator():
            none.write.mode("overwrite").parquet(f"{quarantine}/sync_date={row.sync_date}")

    return apply


def sync_order_stream(spark: SparkSession, landing: str, store: str, quarantine: str, checkpoint: str,
                      pattern: str | None = None, files_per_batch: int = 1):
    """Apply CRM fetch files from ``landing`` to the order store as they arrive.

    Each arrival must hold whole fetches; a fetch replaces its sync date in
    the store. Pulled documents that are not valid JSON are stored like the
    others and also written to ``quarantine`` with their ``pulled_at``.
    """
    fetches = _file_stream(spark, landing, PULL_SCHEMA, pattern, files_per_batch).select(*PULL_SCHEMA.names)
    query = (
        fetches.writeStream.foreachBatch(_apply_fetches(store, quarantine))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def _update_counts(spark: SparkSession, state: str, counts: str, tz: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy(
            local_date("event_timestamp", tz).alias("local_date"), "event_name", "user_pseudo_id"
        ).agg(F.count(F.lit(1)).alias("rows")).withColumn("batch_id", F.lit(batch_id))
        (
            partial.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("local_date", "batch_id")
            .parquet(state)
        )
        days = [r["local_date"] for r in partial.select("local_date").distinct().collect()]
        if not days:
            return
        current = spark.read.parquet(state).where(F.col("local_date").isin(days))
        fresh = current.groupBy("local_date", "event_name").agg(
            F.sum("rows").cast("bigint").alias("events"),
            F.count_distinct("user_pseudo_id").alias("users"),
        )
        write_partitions(fresh, counts, "local_date")

    return apply


def daily_event_counts(spark: SparkSession, landing: str, state: str, counts: str, checkpoint: str, tz: str,
                       pattern: str | None = None, files_per_batch: int = 100):
    """Keep ``counts`` (local_date, event_name, events, users) up to date from event files."""
    events = _file_stream(spark, landing, EVENT_SCHEMA, pattern, files_per_batch)
    query = (
        events.writeStream.foreachBatch(_update_counts(spark, state, counts, tz))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
