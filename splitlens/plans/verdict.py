"""Experiment verdicts: one row per group with the test results attached."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from splitlens.functions.columns import safe_ratio
from splitlens.operators import cohorts, stats
from splitlens.operators.stats import attach_one_row
from splitlens.sources.events import group_of

VERDICT_COLUMNS = [
    "user_group",
    "total_users",
    "converted_users",
    "conversion_rate",
    "z",
    "p_value",
    "significant",
    "absolute_change",
    "relative_change",
    "srm_p_value",
    "srm_mismatch",
]


def group_rows(study) -> DataFrame:
    """The two configured groups, control first, as a two-row DataFrame."""
    e = study.exp
    schema = T.StructType([T.StructField("user_group", T.StringType()), T.StructField("_pos", T.IntegerType())])
    return study.spark.createDataFrame([(e.control_group, 0), (e.treatment_group, 1)], schema)


def experiment_verdict(study) -> DataFrame:
    """Leak removal, sample-ratio check, exposure, conversion, z-test and lift.

    A sample-ratio mismatch does not stop the job; it is reported in
    ``srm_mismatch`` next to the results.
    """
    summary = study.summary.select("user_group", "total_users", "converted_users", "conversion_rate")
    per_group = group_rows(study).join(summary, "user_group", "left")
    e = study.exp
    tests = stats.test_results(study.summary, e.control_group, e.treatment_group, e.alpha).select(
        "z", "p_value", "significant", "absolute_change", "relative_change"
    )
    srm_after = study.srm().where(F.col("stage") == "after").select(
        F.col("p_value").alias("srm_p_value"), F.col("mismatch").alias("srm_mismatch")
    )
    tests = attach_one_row(tests, srm_after)
    joined = attach_one_row(per_group, tests)
    return joined.select(
        "user_group",
        F.coalesce(F.col("total_users"), F.lit(0)).cast("bigint").alias("total_users"),
        F.coalesce(F.col("converted_users"), F.lit(0)).cast("bigint").alias("converted_users"),
        *VERDICT_COLUMNS[3:],
        "_pos",
    ).orderBy("_pos").drop("_pos")


TEST_SETTINGS = ("experiment_key", "control_group", "treatment_group", "control_share", "alpha")


def all_verdicts(events: DataFrame, experiments: DataFrame) -> DataFrame:
    """``experiment_verdict`` of every row of ``experiments``, in one pass over the events."""
    days = experiments.where("start_date <= end_date").select(
        *TEST_SETTINGS, "property_key", F.explode(F.sequence("start_date", "end_date")).alias("event_date")
    )
    tagged = events.join(days, "event_date").select(
        *TEST_SETTINGS, "event_name", "user_pseudo_id", group_of(F.col("property_key")).alias("user_group"),
        F.col("ecommerce.transaction_id").alias("transaction_id"), F.col("ecommerce.purchase_revenue").alias("purchase_revenue"),
    )
    users = cohorts.user_profiles(tagged, F.col("control_group"), F.col("treatment_group"), TEST_SETTINGS)
    users = users.withColumn("user_group", F.explode("groups")).where(~F.col("leaked") & F.col("user_pseudo_id").isNotNull())
    seen, bought = F.col("user_item_views") > 0, F.col("user_orders") > 0
    counts = {}
    for name in ("control", "treatment"):
        group = F.col("user_group") == F.col(f"{name}_group")
        counts |= {f"{name}_kept": group, f"{name}_users": group & seen, f"{name}_converted": group & seen & bought}
    found = users.groupBy("experiment_key").agg(*(F.count_if(c).alias(name) for name, c in counts.items()))
    found = experiments.select(*TEST_SETTINGS).join(found, "experiment_key", "left")
    found = found.withColumns({name: F.coalesce(name, F.lit(0)).cast("bigint") for name in counts})

    number = lambda name: F.col(name).cast("double")
    sizes = [number(f"{name}_{c}") for name in ("control", "treatment") for c in ("users", "converted")]
    _, srm_p, mismatch = stats.srm_columns(F.col("control_kept"), F.col("treatment_kept"), F.col("control_share"), F.col("alpha"))
    tests = found.select(
        "*", *stats.ztest_columns(*sizes, F.col("alpha")), *stats.lift_columns(*sizes)[2:],
        srm_p.alias("srm_p_value"), mismatch.alias("srm_mismatch"),
    )
    rows = F.inline(F.array(*(
        F.struct(F.col(f"{name}_group").alias("user_group"), F.col(f"{name}_users").alias("total_users"), F.col(f"{name}_converted").alias("converted_users"))
        for name in ("control", "treatment")
    )))
    tests = tests.select("experiment_key", *VERDICT_COLUMNS[4:], rows)
    rate = safe_ratio(F.col("converted_users"), F.col("total_users")).alias("conversion_rate")
    return tests.select("experiment_key", *VERDICT_COLUMNS[:3], rate, *VERDICT_COLUMNS[4:])


def cumulative_ztest(study) -> DataFrame:
    """The conversion z-test over the window from its start to each day.

    Instead of re-running the pipeline once per day, each (user, group)
    gets the day it enters the exposed population (first tagged event of
    the group and first item view), the day it leaves (the day the user is
    seen in both groups) and the day it converts; per-day counts follow
    from running sums of these entries and exits.
    """
    e = study.exp
    flat = study.flat
    groups = flat.where(F.col("user_group").isin(e.control_group, e.treatment_group))
    tag = groups.groupBy("user_pseudo_id", "user_group").agg(F.min("event_date").alias("_tag"))
    user_days = flat.groupBy("user_pseudo_id").agg(
        F.min(F.when(F.col("event_name") == "view_item", F.col("event_date"))).alias("_view"),
        F.min(
            F.when((F.col("event_name") == "purchase") & F.col("transaction_id").isNotNull(), F.col("event_date"))
        ).alias("_order"),
    )
    leak = tag.groupBy("user_pseudo_id").agg(
        F.when(F.count(F.lit(1)) == 2, F.max("_tag")).alias("_leak")
    )
    people = tag.join(user_days, "user_pseudo_id", "inner").join(leak, "user_pseudo_id", "left")
    enter = _latest(F.col("_tag"), F.col("_view"))
    convert = _latest(enter, F.col("_order"))
    leave = F.col("_leak")

    def deltas(start_col, metric):
        alive = start_col.isNotNull() & (leave.isNull() | (start_col < leave))
        plus = people.where(alive).select(
            "user_group", start_col.alias("day"), F.lit(1).alias("d"), F.lit(metric).alias("metric")
        )
        minus = people.where(alive & leave.isNotNull()).select(
            "user_group", leave.alias("day"), F.lit(-1).alias("d"), F.lit(metric).alias("metric")
        )
        return plus.unionByName(minus)

    changes = deltas(enter, "users").unionByName(deltas(convert, "converted"))
    daily = changes.groupBy("day").agg(
        *[
            F.sum(F.when((F.col("user_group") == g) & (F.col("metric") == m), F.col("d"))).alias(f"{p}_{m}")
            for p, g in (("control", e.control_group), ("treatment", e.treatment_group))
            for m in ("users", "converted")
        ]
    )
    days = study.spark.range(1).select(
        F.explode(F.sequence(F.lit(e.start_date), F.lit(e.end_date))).alias("day")
    )
    filled = days.join(daily, "day", "left")
    running = _running_window()
    counts = filled.select(
        F.col("day").alias("as_of_date"),
        *[
            F.coalesce(F.sum(F.coalesce(F.col(c), F.lit(0))).over(running), F.lit(0)).cast("bigint").alias(c)
            for c in ("control_users", "control_converted", "treatment_users", "treatment_converted")
        ],
    )
    n1, x1 = F.col("control_users").cast("double"), F.col("control_converted").cast("double")
    n2, x2 = F.col("treatment_users").cast("double"), F.col("treatment_converted").cast("double")
    return counts.select("as_of_date", *stats.ZTEST_COLUMNS[:4], *stats.ztest_columns(n1, x1, n2, x2, e.alpha))


def _latest(a, b):
    """The later of two days; NULL when either is NULL (the step never happened)."""
    return F.when(a.isNotNull() & b.isNotNull(), F.greatest(a, b))


def _running_window():
    from pyspark.sql import Window

    # The day table has one row per day of the window, so one partition suffices.
    return Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
