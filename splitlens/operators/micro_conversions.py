"""The steps from item view to purchase, in time order, tested one by one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.functions.columns import safe_ratio
from splitlens.operators.stats import ztest_columns

STEPS = ("view_item", "add_to_cart", "purchase")


def step_times(flat: DataFrame, users: DataFrame) -> DataFrame:
    """``users`` (user_pseudo_id, user_group) with ``step_0``, ``step_1``, ...: when each reached a step, or NULL.

    A step is reached at the earliest event of its name that is not before the step ahead. Each
    step is one join with a row per user and one aggregation that combines before its
    shuffle, so a user with very many events never gathers in one task.
    """
    reached, since = users, F.lit(None).cast("timestamp")
    for k, name in enumerate(STEPS):
        hits = flat.where(F.col("event_name") == name).select("user_pseudo_id", "event_time")
        ahead = reached.select("user_pseudo_id", since.alias("since"))
        hits = hits.join(ahead if not k else ahead.where("since is not null"), "user_pseudo_id")
        hits = hits.where(F.col("since").isNull() | (F.col("event_time") >= F.col("since")))
        hits = hits.groupBy("user_pseudo_id").agg(F.min("event_time").alias(f"step_{k}"))
        reached, since = reached.join(hits, "user_pseudo_id", "left").checkpoint(), F.col(f"step_{k}")
    return reached


def micro_conversion_tests(flat: DataFrame, leak_free: DataFrame, control: str, treatment: str, alpha: float) -> DataFrame:
    """Per step: how many users of each group came that far and how many went on, with the z-test of the difference."""
    users = leak_free.where(F.col("user_group").isin(control, treatment) & F.col("user_pseudo_id").isNotNull())
    times = step_times(flat, users.select("user_pseudo_id", "user_group").checkpoint())
    groups = {"control": F.col("user_group") == control, "treatment": F.col("user_group") == treatment}
    counts = [F.count_if(g).alias(f"{name}_all") for name, g in groups.items()]
    counts += [F.count_if(g & F.col(f"step_{k}").isNotNull()).alias(f"{name}_{k}") for name, g in groups.items() for k in range(len(STEPS))]
    rows = F.array(*(
        F.struct(
            F.lit(step).alias("step"),
            *(F.col(f"{name}_{k - 1 if k else 'all'}").alias(f"{name}_base") for name in groups),
            *(F.col(f"{name}_{k}").alias(f"{name}_reached") for name in groups),
        )
        for k, step in enumerate(STEPS)
    ))
    n1, x1, n2, x2 = (F.col(f"{name}_{c}").cast("double") for name in groups for c in ("base", "reached"))
    return times.agg(*counts).select(F.inline(rows)).select(
        "step", "control_base", "control_reached", safe_ratio(x1, n1).alias("control_rate"),
        "treatment_base", "treatment_reached", safe_ratio(x2, n2).alias("treatment_rate"), *ztest_columns(n1, x1, n2, x2, alpha),
    )
