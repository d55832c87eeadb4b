"""CRM orders: typed versions, the newest version per site order, audits.

A stored version is one JSON document with the time the loader stored it.
Versions are parsed once; the newest per ``site_order_id`` is chosen by an
aggregation (``max`` of a struct), which Spark combines map-side, so even the
shared NULL key of manual orders never collects in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.config import CANCELLED_STATUS, RECEIVED_STATUS
from splitlens.functions.columns import money_sum, round_half_away, safe_ratio
from splitlens.sources.orders import is_object_document, json_created_at, order_fields, with_document

ORDER_COLUMNS = [
    "crm_order_id",
    "site_order_id",
    "order_status",
    "created_at",
    "revenue",
    "profit_margin",
    "shipping_costs",
    "payment_name",
    "delivery_service",
    "buyer_lifetime_orders",
    "customer_name",
    "phone",
    "updated_at",
    "logistics_ratio",
]

VERSION_COLUMNS = [
    "crm_order_id",
    "site_order_id",
    "order_status",
    "created_at",
    "revenue",
    "profit_margin",
    "shipping_costs",
    "delivery_service",
    "customer_name",
    "phone",
    "updated_at",
]


def parse_versions(versions: DataFrame, tz: str) -> DataFrame:
    """Typed order columns of every version, plus ``raw_content``.

    ``created_at`` is the wall-clock time in ``tz``; ``logistics_ratio`` is
    shipping costs as a percentage of the total, rounded to 2 decimals.
    """
    fields = order_fields(F.col("document"), tz)
    parsed = with_document(versions).select(
        *[c.alias(name) for name, c in fields.items()],
        "updated_at",
        "raw_content",
    )
    return parsed.withColumn(
        "logistics_ratio",
        round_half_away(safe_ratio(F.col("shipping_costs"), F.col("revenue")) * F.lit(100.0)),
    )


def in_window(parsed: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Versions whose local creation date falls in ``[start, end]``."""
    return parsed.where(F.to_date("created_at").between(F.lit(start), F.lit(end)))


def latest_per_key(df: DataFrame, key: str, order: list[str], keep: list[str]) -> DataFrame:
    """One row per ``key`` (NULL is one key): the greatest by ``order``.

    Later entries of ``order`` break ties of earlier ones.
    """
    payload = [c for c in keep if c != key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + payload])).alias("_best")
    return df.groupBy(key).agg(best).select(
        key, *[F.col(f"_best.{c}").alias(c) for c in order + payload]
    )


def window_versions(versions: DataFrame, tz: str, start: dt.date, end: dt.date) -> DataFrame:
    """Parsed versions of orders created in the window; copies kept."""
    return in_window(parse_versions(versions, tz), start, end)


def current_orders(versions: DataFrame, tz: str, start: dt.date, end: dt.date) -> DataFrame:
    """Newest version of each site order created in the window.

    Filters to the window first, then keeps per ``site_order_id`` the
    greatest ``updated_at``, ties to the greatest ``raw_content``.
    """
    scoped = window_versions(versions, tz, start, end)
    latest = latest_per_key(
        scoped, "site_order_id", ["updated_at", "raw_content"], ORDER_COLUMNS
    )
    return latest.select(*ORDER_COLUMNS)


def order_versions(versions: DataFrame, tz: str, start: dt.date, end: dt.date) -> DataFrame:
    """Every in-window version, not deduplicated, by creation time."""
    return window_versions(versions, tz, start, end).select(*VERSION_COLUMNS).orderBy("created_at")


def superseded_order_versions(
    versions: DataFrame, tz: str, start: dt.date, end: dt.date
) -> DataFrame:
    """In-window versions the newest-version rule discards (one per row).

    A multiset difference of all in-window versions and the kept ones, so an
    exact copy of the kept version is discarded once per extra copy.
    """
    cols = ["site_order_id", "crm_order_id", "order_status", "updated_at", "raw_content"]
    scoped = window_versions(versions, tz, start, end).select(*cols)
    kept = latest_per_key(scoped, "site_order_id", ["updated_at", "raw_content"], cols).select(*cols)
    return scoped.exceptAll(kept).drop("raw_content")


def invalid_reason() -> F.Column:
    """First failed check of a stored ``document``, NULL when it is usable."""
    doc = F.col("document")
    return (
        F.when(~is_object_document(doc), F.lit("invalid_json"))
        .when(json_created_at(doc).isNull(), F.lit("bad_created_at"))
    )


def split_documents(versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined) stored versions; quarantined rows carry ``reason``."""
    tagged = with_document(versions).withColumn("reason", invalid_reason()).drop("document")
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return valid, quarantined


def orders_by_local_day(orders: DataFrame) -> DataFrame:
    """Current orders per local creation date with revenue and outcomes."""
    return orders.groupBy(F.to_date("created_at").alias("created_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        round_half_away(money_sum(F.col("revenue"))).alias("revenue"),
        F.count_if(F.col("order_status") == F.lit(CANCELLED_STATUS)).alias("cancelled"),
        F.count_if(F.col("order_status") == F.lit(RECEIVED_STATUS)).alias("received"),
    )


def negative_margin_orders(orders: DataFrame) -> DataFrame:
    """Orders with a negative margin, for review; nothing is removed elsewhere."""
    return orders.where(F.col("profit_margin") < 0)


def order_status_counts(orders: DataFrame) -> DataFrame:
    return (
        orders.groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(F.desc("orders"), F.asc_nulls_last("order_status"))
    )


def tracked_transaction_ids(flat_events: DataFrame) -> DataFrame:
    """Distinct non-null transaction ids of purchase events (any group)."""
    return (
        flat_events.where((F.col("event_name") == "purchase") & F.col("transaction_id").isNotNull())
        .select("transaction_id")
        .distinct()
    )


def tracking_gap(orders: DataFrame, flat_events: DataFrame) -> DataFrame:
    """CRM orders with no tracked purchase: count and percentage."""
    ids = tracked_transaction_ids(flat_events).withColumn("_tracked", F.lit(True))
    joined = orders.select("site_order_id").join(
        ids, F.col("site_order_id") == F.col("transaction_id"), "left"
    )
    agg = joined.agg(
        F.count(F.lit(1)).alias("crm_orders"),
        F.count_if(F.col("_tracked").isNull()).alias("untracked"),
    )
    return agg.withColumn(
        "untracked_pct",
        round_half_away(safe_ratio(F.col("untracked"), F.col("crm_orders")) * F.lit(100.0)),
    )


def revenue_reconciliation(orders: DataFrame, flat_events: DataFrame) -> DataFrame:
    """Each current order's CRM total next to the revenue its purchases reported."""
    purchases = (
        flat_events.where((F.col("event_name") == "purchase") & F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("purchase_events"),
            F.max("purchase_revenue").alias("tracked_revenue"),
        )
    )
    joined = orders.where(F.col("site_order_id").isNotNull()).join(
        purchases, F.col("site_order_id") == F.col("transaction_id"), "left"
    )
    events = F.coalesce(F.col("purchase_events"), F.lit(0))
    diff = F.col("revenue") - F.col("tracked_revenue")
    status = (
        F.when(events == 0, "untracked")
        .when(F.col("revenue").isNull(), "no_crm_revenue")
        .when(F.col("tracked_revenue").isNull(), "no_revenue")
        .when(F.abs(diff) < 0.005, "match")
        .when(F.col("tracked_revenue") < F.col("revenue"), "under")
        .otherwise("over")
    )
    return joined.select(
        "site_order_id",
        "crm_order_id",
        "order_status",
        events.cast("bigint").alias("purchase_events"),
        "tracked_revenue",
        F.col("revenue").alias("crm_revenue"),
        diff.alias("difference"),
        status.alias("status"),
    )
