"""Cross-device identity: cookies linked through the buyer phone of their orders.

Connected components of the cookie-phone graph are found by alternating
minimum-label propagation: every cookie starts with its own id as label, a
phone takes the smallest label of its cookies, a cookie the smallest label
of its phones, until no label changes. Labels are cookie ids, so a
component's final label is its smallest cookie id. A smaller label found
through a phone is also handed to the cookie that the current label names
(hooking), and after each step a cookie takes the label of its label
(pointer jumping), so labels spread along trees rather than one hop per
round: a long chain of linked cookies needs far fewer rounds than its
length. Each round is a
few joins and map-side-combined aggregations; the labels are checkpointed to
the shared folder every round, which keeps the lineage short and lets a lost
executor recompute from the last round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.functions.columns import strip_whitespace

MAX_ROUNDS = 100


def purchase_phone_edges(events: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Distinct (cookie, phone) pairs: a purchase of the cookie whose
    transaction is the site order of a CRM order with a non-empty phone."""
    phones = snapshot.select(
        "site_order_id", strip_whitespace(F.col("phone")).alias("phone")
    ).where(F.col("site_order_id").isNotNull() & F.col("phone").isNotNull() & (F.col("phone") != ""))
    buys = (
        events.where((F.col("event_name") == "purchase") & F.col("ecommerce.transaction_id").isNotNull())
        .select("user_pseudo_id", F.col("ecommerce.transaction_id").alias("transaction_id"))
        .where(F.col("user_pseudo_id").isNotNull())
        .distinct()
    )
    return (
        buys.join(phones, buys["transaction_id"] == phones["site_order_id"], "inner")
        .select("user_pseudo_id", "phone")
        .distinct()
    )


def jump(labels: DataFrame) -> DataFrame:
    """Each cookie takes the smaller of its label and its label's label.

    A label is the id of a cookie in the same component, so this keeps
    every label inside its component and never raises one. The right side
    holds one row per cookie; a label shared by a huge component is a
    skewed key on the left side only, which adaptive skew-join splitting
    handles.
    """
    parent = labels.select(F.col("user_pseudo_id").alias("_label"), F.col("label").alias("_grand"))
    return labels.join(parent, labels["label"] == parent["_label"], "left").select(
        "user_pseudo_id", F.least(F.col("label"), F.coalesce(F.col("_grand"), F.col("label"))).alias("label")
    )


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(user_pseudo_id, person_id) for every cookie with an edge."""
    edges = edges.checkpoint(eager=True)
    labels = edges.select("user_pseudo_id").distinct().withColumn("label", F.col("user_pseudo_id"))
    labels = labels.checkpoint(eager=True)
    for _ in range(max_rounds):
        phone_labels = (
            edges.join(labels, "user_pseudo_id", "inner").groupBy("phone").agg(F.min("label").alias("plabel"))
        )
        # A cookie offers the smallest label among its phones both to itself
        # and to the cookie its label names (hooking), so whole trees of
        # cookies that share a label move together.
        seen = edges.join(phone_labels, "phone", "inner").join(labels, "user_pseudo_id", "inner")
        offers = seen.select(
            F.explode(F.array(F.col("user_pseudo_id"), F.col("label"))).alias("user_pseudo_id"), "plabel"
        )
        propagated = offers.groupBy("user_pseudo_id").agg(F.min("plabel").alias("label"))
        new_labels = jump(propagated).checkpoint(eager=True)
        changed = (
            new_labels.join(labels.withColumnRenamed("label", "_old"), "user_pseudo_id", "inner")
            .where(F.col("label") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = new_labels
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    return labels.withColumnRenamed("label", "person_id")


def identity_components(edges: DataFrame) -> DataFrame:
    """Cookies with their person id and the component's cookie and phone counts."""
    people = connected_components(edges)
    sizes = (
        edges.join(people, "user_pseudo_id", "inner")
        .groupBy("person_id")
        .agg(F.count_distinct("user_pseudo_id").alias("cookies"), F.count_distinct("phone").alias("phones"))
    )
    return people.join(sizes, "person_id", "inner").select("user_pseudo_id", "person_id", "cookies", "phones")


def cross_device_leaks(components: DataFrame, assigned: DataFrame, control: str, treatment: str) -> DataFrame:
    """People whose linked cookies sit in both groups of a test."""
    groups = assigned.where(F.col("user_group").isin(control, treatment))
    joined = components.join(groups, "user_pseudo_id", "inner")
    per_cookie_both = (
        groups.groupBy("user_pseudo_id")
        .agg((F.count_distinct("user_group") > 1).alias("_both"))
    )
    per_person = joined.join(per_cookie_both, "user_pseudo_id", "inner").groupBy("person_id").agg(
        F.first("cookies").alias("cookies"),
        F.count_distinct(F.when(F.col("user_group") == control, F.col("user_pseudo_id"))).alias("control_cookies"),
        F.count_distinct(F.when(F.col("user_group") == treatment, F.col("user_pseudo_id"))).alias("treatment_cookies"),
        F.max("_both").alias("cookie_level_leak"),
    )
    return per_person.where((F.col("control_cookies") > 0) & (F.col("treatment_cookies") > 0))
