"""Test participants and their behaviour.

All operators take *flat events* (see ``splitlens.sources.events.flatten``)
already limited to the test window. Two attribution rules exist: tagged
reports need the group on the purchase event itself, participant reports
take it from any event of the user.

Per-user totals are aggregated before they are joined to assignments, so
the single cookie that produces a large share of all events is reduced to
one row per map task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitlens.functions.columns import MONEY_DECIMAL
from splitlens.operators.joins import anti_join_keep_nulls, left_join_nullable_key

PURCHASE_COLUMNS = [
    "user_pseudo_id",
    "transaction_id",
    "category",
    "session_number",
    "city",
    "source_medium",
    "purchase_time",
]

BEHAVIOR_COLUMNS = [
    "user_group",
    "user_pseudo_id",
    "user_item_views",
    "user_carts",
    "user_orders",
    "user_revenue",
]


def is_event(name: str) -> F.Column:
    return F.col("event_name") == F.lit(name)


def assignments(flat: DataFrame) -> DataFrame:
    """Distinct (user, group) over events that carry a group."""
    return flat.where(F.col("user_group").isNotNull()).select("user_pseudo_id", "user_group").distinct()


def participants(assigned: DataFrame) -> DataFrame:
    return assigned.select("user_pseudo_id").distinct()


def first_sessions(flat: DataFrame, assigned: DataFrame) -> DataFrame:
    """Each participant's earliest session_start in the window."""
    starts = (
        flat.where(is_event("session_start"))
        .groupBy("user_pseudo_id")
        .agg(F.min("event_time").alias("session_start"))
    )
    return starts.join(participants(assigned), "user_pseudo_id", "left_semi").select(
        "user_pseudo_id", "session_start"
    )


def participant_purchases(flat: DataFrame, assigned: DataFrame) -> DataFrame:
    """Distinct purchase records of participants; event time is in the key."""
    rows = (
        flat.where(is_event("purchase"))
        .select(*PURCHASE_COLUMNS[:-1], F.col("event_time").alias("purchase_time"))
        .distinct()
    )
    return rows.join(participants(assigned), "user_pseudo_id", "left_semi").select(*PURCHASE_COLUMNS)


def tagged_purchases(flat: DataFrame) -> DataFrame:
    """Purchase events that carry their own group."""
    return flat.where(is_event("purchase") & F.col("user_group").isNotNull())


def matched_transactions(flat: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct tagged purchases joined to their current CRM order."""
    tagged = (
        tagged_purchases(flat)
        .where(F.col("transaction_id").isNotNull())
        .select(
            "user_pseudo_id",
            "user_group",
            "transaction_id",
            "category",
            "session_number",
            "city",
            "source_medium",
        )
        .distinct()
    )
    joined = orders.join(tagged, orders["site_order_id"] == tagged["transaction_id"], "inner")
    return joined.select(
        *[orders[c] for c in orders.columns],
        *[tagged[c] for c in tagged.columns],
    )


def behavior_totals() -> list[Column]:
    """Aggregates over a user's flat events: item views, carts, distinct orders and revenue (a decimal, or NULL)."""
    return [
        F.count_if(is_event("view_item")).alias("user_item_views"),
        F.count_if(is_event("add_to_cart")).alias("user_carts"),
        F.count_distinct(F.when(is_event("purchase"), F.col("transaction_id"))).alias("user_orders"),
        F.sum(
            F.when(is_event("purchase"), F.coalesce(F.col("purchase_revenue"), F.lit(0.0))).cast(MONEY_DECIMAL)
        ).alias("_revenue"),
    ]


def user_profiles(flat: DataFrame, control: str | Column, treatment: str | Column, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per user (and ``keys``) of ``flat``: the set of groups recorded for them, the
    behaviour totals and whether they sit in both test groups.

    A single aggregation serves assignments, behaviour and leak detection.
    The group set per user is bounded by the few distinct group values and
    is combined map-side, so a heavy cookie never gathers in one task.
    NULL users keep zero totals, as an equality join would give them.
    """
    prof = flat.groupBy(*keys, "user_pseudo_id").agg(F.collect_set("user_group").alias("groups"), *behavior_totals())
    known = F.col("user_pseudo_id").isNotNull()
    return prof.where(F.size("groups") > 0).select(
        *keys,
        "user_pseudo_id",
        "groups",
        F.when(known, F.col("user_item_views")).otherwise(0).cast("bigint").alias("user_item_views"),
        F.when(known, F.col("user_carts")).otherwise(0).cast("bigint").alias("user_carts"),
        F.when(known, F.col("user_orders")).otherwise(0).cast("bigint").alias("user_orders"),
        F.when(known, F.coalesce(F.col("_revenue").cast("double"), F.lit(0.0))).otherwise(0.0).alias("user_revenue"),
        (F.array_contains("groups", control) & F.array_contains("groups", treatment)).alias("leaked"),
    )


def behavior_from_profiles(profiles: DataFrame) -> DataFrame:
    """user_behavior rows: one per (user, recorded group) with the user's totals."""
    return profiles.select(F.explode("groups").alias("user_group"), *BEHAVIOR_COLUMNS[1:], "leaked")


def without_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Rows of ``df`` whose user is not in ``users``; NULL users stay."""
    return anti_join_keep_nulls(df, users, "user_pseudo_id")


def exposed(behavior: DataFrame) -> DataFrame:
    """Users who could see the change: at least one item view."""
    return behavior.where(F.col("user_item_views") > 0)


FACT_PURCHASE_COLUMNS = [
    "purchase_time",
    "transaction_id",
    "category",
    "session_number",
    "city",
    "source_medium",
]

FACT_ORDER_COLUMNS = [
    "crm_order_id",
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

FACT_COLUMNS = (
    ["user_group", "session_start"] + FACT_PURCHASE_COLUMNS + FACT_ORDER_COLUMNS + ["user_pseudo_id"]
)


def participant_facts(flat: DataFrame, orders: DataFrame) -> DataFrame:
    """Every participant with first session, purchases and order details.

    Equivalent to assignments LEFT JOIN first sessions LEFT JOIN purchases
    LEFT JOIN orders, from one read of the events: they are reduced to one row per user and
    distinct purchase, with the groups and first session start seen on the way, and checkpointed. No user's
    purchases are gathered in a list, and people without any skip the joins.
    Events without a user id share no session or purchase; each of their groups gives one row.
    """
    record = F.struct(*FACT_PURCHASE_COLUMNS[1:], F.col("event_time").alias("purchase_time"))
    seen = flat.groupBy("user_pseudo_id", F.when(is_event("purchase"), record).alias("purchase")).agg(
        F.collect_set("user_group").alias("groups"), F.min(F.when(is_event("session_start"), F.col("event_time"))).alias("session_start")
    ).checkpoint()
    known = F.col("user_pseudo_id").isNotNull()
    people = seen.groupBy("user_pseudo_id").agg(
        F.array_distinct(F.flatten(F.collect_set("groups"))).alias("groups"),
        F.when(known, F.min("session_start")).alias("session_start"),
        (known & (F.count("purchase") > 0)).alias("buys"),
    ).select("user_pseudo_id", F.explode("groups").alias("user_group"), "session_start", "buys")
    purchases = seen.where(known & F.col("purchase").isNotNull()).select("user_pseudo_id", "purchase.*")
    order_side = orders.select(F.col("site_order_id").alias("_site_order_id"), *FACT_ORDER_COLUMNS)
    purchase_orders = left_join_nullable_key(purchases, order_side, "transaction_id", "_site_order_id")
    buyers = people.where("buys").join(purchase_orders, "user_pseudo_id").select(*FACT_COLUMNS)
    return buyers.unionByName(people.where("not buys").drop("buys"), allowMissingColumns=True)
