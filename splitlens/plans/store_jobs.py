"""Jobs over the whole order store and event table (no test window).

Jobs that write take their output folder from the session's shared work
folder (``spark.checkpoint.dir``), one fresh folder per run, and return the
written table read back, so the result is what a reader of the table sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from splitlens.operators import baskets, history, order_value, orders as order_ops
from splitlens.plans.study import Tables
from splitlens.session import scratch_path, work_dir
from splitlens.sources import snapshot, store


SHOP_TIME_ZONE = "Europe/Kyiv"


def merged_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored versions merged with the newest fetch, written as a store."""
    tables = Tables(spark, data_dir)
    path = scratch_path(spark, "order_store")
    store.load_store(tables.versions(), path)
    store.sync_orders(tables.pull(), path)
    return store.read_store(spark, path)


def sync_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order store after merging the CRM fetch, partitioned by sync date."""
    return merged_store(spark, data_dir)


def invalid_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored versions that cannot be read, written apart from the valid ones."""
    tables = Tables(spark, data_dir)
    valid, quarantined = order_ops.split_documents(tables.versions())
    base = scratch_path(spark, "order_documents")
    store.write_table(valid, f"{base}/valid")
    store.write_table(quarantined.select("raw_content", "updated_at", "sync_date", "reason"), f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


def dedupe_event_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shard rewritten without exact duplicate rows."""
    tables = Tables(spark, data_dir)
    path = scratch_path(spark, "event_table")
    store.dedupe_event_shards(tables.events(), path)
    return store.read_event_table(spark, path)


def _all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return history.all_versions(tables.versions(), tables.pull())


def stored_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot of stored versions with every fetch merged in, as written, with the chosen documents."""
    tables = Tables(spark, data_dir)
    path = scratch_path(spark, "order_snapshot")
    snapshot.start(tables.versions().select("raw_content", "updated_at"), path)
    snapshot.merge(tables.pull(), path)
    return snapshot.read(spark, path)


def order_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every CRM order: stored versions, then the fetches merged in."""
    return stored_snapshot(spark, data_dir).select(*history.SNAPSHOT_COLUMNS)


def negative_margin_buyer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order of the buyers who have one with a negative margin."""
    return history.negative_margin_buyer_history(stored_snapshot(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products found in the same order, with support and lift."""
    return baskets.products_bought_together(stored_snapshot(spark, data_dir))


def buyer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers by the week of their first order: how many come back, and the profit they bring."""
    return order_value.buyer_retention_cohorts(stored_snapshot(spark, data_dir), SHOP_TIME_ZONE)


def order_settlement_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's orders and profit as known after every sync, to tell when they stop changing."""
    versions = _all_versions(spark, data_dir)
    work_dir(spark)
    return order_value.order_settlement_curve(versions, SHOP_TIME_ZONE)


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue and profit credited to traffic sources by first, last and shared touch."""
    return order_value.channel_attribution(Tables(spark, data_dir).events(), stored_snapshot(spark, data_dir))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status runs of every CRM order as validity intervals."""
    return history.order_status_history(_all_versions(spark, data_dir))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How orders move between statuses, with the median hours per move."""
    return history.order_status_transitions(_all_versions(spark, data_dir))


def delivery_service_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery service: outcomes and median days to receipt."""
    return history.delivery_service_performance(_all_versions(spark, data_dir))


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buyer phone's orders, outcomes, revenue and order span."""
    return history.customer_order_history(_all_versions(spark, data_dir))


def order_sync_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sync date of the merged store: loads, unreadable documents, new orders and status changes."""
    return history.order_sync_audit(merged_store(spark, data_dir))


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cookies linked into people through the buyer phone of their orders."""
    from splitlens.operators import identity

    tables = Tables(spark, data_dir)
    work_dir(spark)
    snapshot = history.order_snapshot_state(_all_versions(spark, data_dir))
    edges = identity.purchase_phone_edges(tables.events(), snapshot)
    return identity.identity_components(edges)


def cross_device_leaks(spark: SparkSession, data_dir: str, experiment: str = "delivery_banner") -> DataFrame:
    """People whose linked cookies sit in both groups of the test."""
    from splitlens.operators import identity
    from splitlens.plans.study import Study

    s = Study.open(spark, data_dir, experiment)
    components = identity_components(spark, data_dir)
    return identity.cross_device_leaks(components, s.assigned, s.exp.control_group, s.exp.treatment_group)
