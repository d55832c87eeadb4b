"""Whole-store order history: current snapshot, status runs, transitions,
delivery performance, buyer roll-ups and a per-sync-date audit.

Versions are the stored versions plus fetched ones (``updated_at`` =
``pulled_at``); versions that are not a JSON object or whose ``$.id`` is not
an integer are skipped. No time window applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitlens.config import CANCELLED_STATUS, RECEIVED_STATUS
from splitlens.functions.columns import strip_whitespace
from splitlens.operators.orders import latest_per_key
from splitlens.operators.quantiles import exact_median
from splitlens.sources.orders import document, is_object_document, json_created_at, json_double, json_integer, json_text, with_document

MICROS_PER_HOUR = 3600 * 1_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def all_versions(versions: DataFrame, pull: DataFrame | None = None) -> DataFrame:
    """(raw_content, updated_at) of stored and, optionally, fetched versions."""
    out = versions.select("raw_content", "updated_at")
    if pull is not None:
        out = out.unionByName(pull.select("raw_content", F.col("pulled_at").alias("updated_at")))
    return out


def order_id() -> F.Column:
    doc = document("raw_content")
    return F.when(is_object_document(doc), json_integer(doc, "$.id"))


def typed_versions(versions: DataFrame) -> DataFrame:
    """Readable versions with the fields the history reports use."""
    doc = F.col("document")
    parsed = with_document(versions).select(
        "raw_content",
        "updated_at",
        F.when(is_object_document(doc), json_integer(doc, "$.id")).alias("crm_order_id"),
        json_text(doc, "$.source_uuid").alias("site_order_id"),
        json_text(doc, "$.status.name").alias("order_status"),
        json_created_at(doc).alias("created_at"),
        json_double(doc, "$.grand_total").alias("revenue"),
        json_double(doc, "$.margin_sum").alias("profit_margin"),
        json_text(doc, "$.shipping.delivery_service.source_name").alias("delivery_service"),
        json_text(doc, "$.buyer.phone").alias("phone"),
    )
    return parsed.where(F.col("crm_order_id").isNotNull())


SNAPSHOT_COLUMNS = [
    "crm_order_id",
    "site_order_id",
    "order_status",
    "created_at",
    "revenue",
    "updated_at",
    "version_count",
]


def _snapshot_state(typed: DataFrame) -> DataFrame:
    """Newest version per CRM id with every field, plus the version count."""
    payload = ["site_order_id", "order_status", "created_at", "revenue", "profit_margin", "delivery_service", "phone"]
    best = F.max(F.struct("updated_at", "raw_content", *payload)).alias("_best")
    return typed.groupBy("crm_order_id").agg(best, F.count(F.lit(1)).alias("version_count")).select(
        "crm_order_id",
        *[F.col(f"_best.{c}").alias(c) for c in ["updated_at", "raw_content"] + payload],
        "version_count",
    )


def order_snapshot_state(versions: DataFrame) -> DataFrame:
    """Snapshot with the chosen raw document and extra fields kept."""
    return _snapshot_state(typed_versions(versions))


def order_snapshot(versions: DataFrame) -> DataFrame:
    return order_snapshot_state(versions).select(*SNAPSHOT_COLUMNS)


def merge_states(state: DataFrame, fresh: DataFrame) -> DataFrame:
    """One snapshot state of two over different versions: the newest version of each order, all of them counted."""
    payload = [c for c in state.columns if c not in ("crm_order_id", "updated_at", "raw_content", "version_count")]
    best = F.max(F.struct("updated_at", "raw_content", *payload)).alias("_best")
    merged = state.unionByName(fresh).groupBy("crm_order_id").agg(best, F.sum("version_count").alias("version_count"))
    return merged.select("crm_order_id", "_best.*", "version_count")


def status_history(versions: DataFrame) -> DataFrame:
    """Runs of an unchanged status per order, as validity intervals.

    Windows here are per CRM order, whose versions are bounded by the
    loader (one per night), so no partition grows with the data.
    """
    typed = typed_versions(versions)
    per_time = latest_per_key(
        typed.withColumn("_k", F.struct("crm_order_id", "updated_at")),
        "_k",
        ["raw_content"],
        ["_k", "raw_content", "order_status"],
    ).select(F.col("_k.crm_order_id").alias("crm_order_id"), F.col("_k.updated_at").alias("updated_at"), "order_status")
    w = Window.partitionBy("crm_order_id").orderBy("updated_at")
    prev = F.lag("order_status").over(w)
    first = F.row_number().over(w) == 1
    marked = per_time.withColumn("_new", (first | ~prev.eqNullSafe(F.col("order_status"))).cast("int"))
    runs = marked.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    grouped = runs.groupBy("crm_order_id", "_run").agg(
        F.first("order_status", ignorenulls=False).alias("order_status"),
        F.min("updated_at").alias("valid_from"),
        F.count(F.lit(1)).alias("versions"),
    )
    w2 = Window.partitionBy("crm_order_id").orderBy("valid_from")
    return grouped.select(
        "crm_order_id",
        "order_status",
        "valid_from",
        F.lead("valid_from").over(w2).alias("valid_to"),
        "versions",
        "_run",
    ).select(
        "crm_order_id",
        "order_status",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "versions",
        "_run",
    )


def order_status_history(versions: DataFrame) -> DataFrame:
    return status_history(versions).drop("_run")


def order_status_transitions(versions: DataFrame) -> DataFrame:
    """Counts and median hours of every status change, first runs included."""
    runs = status_history(versions)
    w = Window.partitionBy("crm_order_id").orderBy("valid_from")
    steps = runs.select(
        "crm_order_id",
        F.lag("order_status").over(w).alias("from_status"),
        F.col("order_status").alias("to_status"),
        (F.unix_micros(F.col("valid_from")) - F.unix_micros(F.lag("valid_from").over(w))).alias("_gap"),
        "_run",
    ).withColumn("from_status", F.when(F.col("_run") > 1, F.col("from_status")))
    counts = steps.groupBy("from_status", "to_status").agg(
        F.count_distinct("crm_order_id").alias("orders"),
        F.count(F.lit(1)).alias("transitions"),
    )
    medians = exact_median(steps.where(F.col("_run") > 1), ["from_status", "to_status"], "_gap")
    cond = [counts["from_status"].eqNullSafe(medians["from_status"]), counts["to_status"].eqNullSafe(medians["to_status"])]
    return counts.join(medians, cond, "left").select(
        counts["from_status"],
        counts["to_status"],
        "orders",
        "transitions",
        (F.col("median") / F.lit(float(MICROS_PER_HOUR))).alias("median_hours"),
    )


def delivery_service_performance(versions: DataFrame) -> DataFrame:
    """Orders, outcome shares and median days to receipt per delivery service."""
    snap = order_snapshot_state(versions)
    received = F.col("order_status") == F.lit(RECEIVED_STATUS)
    per_service = snap.groupBy("delivery_service").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(received).alias("received"),
        F.count_if(F.col("order_status") == F.lit(CANCELLED_STATUS)).alias("cancelled"),
    )
    first_receipt = (
        status_history(versions)
        .where(F.col("order_status") == F.lit(RECEIVED_STATUS))
        .groupBy("crm_order_id")
        .agg(F.min("valid_from").alias("_received_at"))
    )
    waits = (
        snap.where(received & F.col("created_at").isNotNull())
        .join(first_receipt, "crm_order_id", "inner")
        .select("delivery_service", (F.unix_micros("_received_at") - F.unix_micros("created_at")).alias("_wait"))
    )
    medians = exact_median(waits, ["delivery_service"], "_wait")
    joined = per_service.join(
        medians, per_service["delivery_service"].eqNullSafe(medians["delivery_service"]), "left"
    )
    return joined.select(
        per_service["delivery_service"],
        "orders",
        "received",
        "cancelled",
        (F.col("received") / F.col("orders")).alias("received_share"),
        (F.col("cancelled") / F.col("orders")).alias("cancelled_share"),
        (F.col("median") / F.lit(float(MICROS_PER_DAY))).alias("median_days_to_receipt"),
    )


def customer_order_history(versions: DataFrame) -> DataFrame:
    """Every buyer phone's orders by outcome, received revenue and order span."""
    snap = order_snapshot_state(versions).withColumn("phone", strip_whitespace(F.col("phone")))
    rows = snap.where(F.col("phone").isNotNull() & (F.col("phone") != ""))
    received = F.col("order_status") == F.lit(RECEIVED_STATUS)
    return rows.groupBy("phone").agg(
        F.count_distinct("crm_order_id").alias("orders"),
        F.count_distinct(F.when(received, F.col("crm_order_id"))).alias("received_orders"),
        F.count_distinct(F.when(F.col("order_status") == F.lit(CANCELLED_STATUS), F.col("crm_order_id"))).alias(
            "cancelled_orders"
        ),
        F.coalesce(
            F.sum(F.when(received, F.coalesce(F.col("revenue"), F.lit(0.0))).cast("decimal(28,6)")).cast("double"),
            F.lit(0.0),
        ).alias("received_revenue"),
        F.count_distinct("site_order_id").alias("site_orders"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
    )


def negative_margin_buyer_history(snapshot: DataFrame) -> DataFrame:
    """Every order of the buyers (phones) with a negative-margin order, and how many received orders came before it.

    Received orders are counted per phone and day first, then within the day, so no
    phone's whole history meets in one task.
    """
    orders = snapshot.withColumn("phone", strip_whitespace(F.col("phone"))).where("phone <> ''")
    orders = orders.join(orders.where("profit_margin < 0").select("phone").distinct(), "phone", "left_semi")
    orders = orders.withColumns({
        "_day": F.to_date("created_at"),
        "_at": F.unix_micros("created_at"),
        "_received": ((F.col("order_status") == RECEIVED_STATUS) & F.col("created_at").isNotNull()).cast("int"),
    })
    before = Window.partitionBy("phone").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = orders.where("_day is not null").groupBy("phone", "_day").agg(F.sum("_received").alias("_received"))
    days = days.select("phone", "_day", F.sum("_received").over(before).alias("_past"))
    same_day = Window.partitionBy("phone", "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    orders = orders.withColumn("_today", F.when(F.col("_at").isNotNull(), F.sum("_received").over(same_day)))
    earlier = F.coalesce("_past", F.lit(0)) + F.coalesce("_today", F.lit(0))
    return orders.join(days, ["phone", "_day"], "left").select(
        "phone", "crm_order_id", "site_order_id", "created_at", "order_status", "revenue", "profit_margin",
        F.coalesce(F.col("profit_margin") < 0, F.lit(False)).alias("negative_margin"), earlier.cast("bigint").alias("earlier_received"),
    )


def order_sync_audit(store: DataFrame) -> DataFrame:
    """Per sync date: versions, unreadable documents, orders, new orders, status changes."""
    tagged = store.withColumn("_id", order_id())
    per_date = tagged.groupBy("sync_date").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("_id").isNull()).alias("invalid"),
        F.count_distinct("_id").alias("orders"),
    )
    first_seen = (
        tagged.where(F.col("_id").isNotNull())
        .groupBy("_id")
        .agg(F.to_date(F.min("updated_at")).alias("sync_date"))
        .groupBy("sync_date")
        .agg(F.count(F.lit(1)).alias("new_orders"))
    )
    changes = (
        status_history(store.select("raw_content", "updated_at"))
        .where(F.col("_run") > 1)
        .groupBy(F.to_date("valid_from").alias("sync_date"))
        .agg(F.count(F.lit(1)).alias("status_changes"))
    )
    return per_date.join(first_seen, "sync_date", "left").join(changes, "sync_date", "left").select(
        "sync_date",
        "versions",
        "invalid",
        "orders",
        F.coalesce(F.col("new_orders"), F.lit(0)).cast("bigint").alias("new_orders"),
        F.coalesce(F.col("status_changes"), F.lit(0)).cast("bigint").alias("status_changes"),
    )
