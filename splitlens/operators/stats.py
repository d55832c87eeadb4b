"""Experiment statistics: conversion summaries, sample-ratio check,
two-proportion z-test, lift, Welch test, CUPED, bootstrap, power.

Every test reduces the data to a few per-group sums with one aggregation
and evaluates the formula on that one-row result as Column expressions, so
nothing but the final numbers ever reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitlens.functions.columns import MONEY_DECIMAL, safe_ratio
from splitlens.functions.stats import chi_square_1df_p, normal_cdf, normal_quantile, two_sided_normal_p
from splitlens.operators.cohorts import BEHAVIOR_COLUMNS, behavior_totals

SUMMARY_COLUMNS = [
    "user_group",
    "total_users",
    "total_item_views",
    "total_carts",
    "total_orders",
    "total_revenue",
    "converted_users",
    "conversion_rate",
    "add_to_cart_rate",
    "purchase_rate",
    "item_view_to_purchase_rate",
]


def conversion_summary(behavior: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Six totals and four unrounded rates per group (and optional keys).

    ``behavior`` holds one row per (user, group), so distinct users are the
    non-null user ids, counted without a distinct aggregation.
    """
    keys = list(keys or [])
    agg = behavior.groupBy(*keys, "user_group").agg(
        F.count("user_pseudo_id").alias("total_users"),
        F.coalesce(F.sum("user_item_views"), F.lit(0)).cast("bigint").alias("total_item_views"),
        F.coalesce(F.sum("user_carts"), F.lit(0)).cast("bigint").alias("total_carts"),
        F.coalesce(F.sum("user_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.sum(F.col("user_revenue").cast(MONEY_DECIMAL)).cast("double"), F.lit(0.0)).alias(
            "total_revenue"
        ),
        F.count_if(F.col("user_orders") > 0).alias("converted_users"),
    )
    return agg.select(
        *keys,
        *SUMMARY_COLUMNS[:7],
        safe_ratio(F.col("converted_users"), F.col("total_users")).alias("conversion_rate"),
        safe_ratio(F.col("total_carts"), F.col("total_users")).alias("add_to_cart_rate"),
        safe_ratio(F.col("total_orders"), F.col("total_users")).alias("purchase_rate"),
        safe_ratio(F.col("total_orders"), F.col("total_item_views")).alias("item_view_to_purchase_rate"),
    )


def itt_vs_exposed(leak_free: DataFrame, exposed_rows: DataFrame) -> DataFrame:
    itt = conversion_summary(leak_free).withColumn("population", F.lit("itt"))
    exp = conversion_summary(exposed_rows).withColumn("population", F.lit("exposed"))
    cols = ["population"] + SUMMARY_COLUMNS
    return itt.select(*cols).unionByName(exp.select(*cols))


def group_pivot(df: DataFrame, control: str, treatment: str, values: dict[str, Column],
                keys: list[str] | None = None) -> DataFrame:
    """One row (per keys) with each value aggregated for control and treatment.

    ``values`` maps an output suffix to an aggregate over rows of one group;
    outputs are named ``control_<suffix>`` and ``treatment_<suffix>``.
    """
    keys = list(keys or [])
    aggs = []
    for prefix, group in (("control", control), ("treatment", treatment)):
        in_group = F.col("user_group") == F.lit(group)
        for suffix, builder in values.items():
            aggs.append(builder(in_group).alias(f"{prefix}_{suffix}"))
    if keys:
        return df.groupBy(*keys).agg(*aggs)
    return df.agg(*aggs)


def srm_columns(control_users: Column, treatment_users: Column, control_share: float, alpha: float) -> list[Column]:
    n = control_users + treatment_users
    exp_c = n * F.lit(control_share)
    exp_t = n * F.lit(1.0 - control_share)
    chi = F.when(
        n > 0,
        F.try_divide(F.pow(control_users - exp_c, 2), exp_c) + F.try_divide(F.pow(treatment_users - exp_t, 2), exp_t),
    )
    p = chi_square_1df_p(chi)
    return [chi.alias("chi_square"), p.alias("p_value"), (p < F.lit(alpha)).alias("mismatch")]


def _distinct_users(in_group: Column) -> Column:
    # Behaviour rows are unique per (user, group): a plain count is distinct.
    return F.count(F.when(in_group, F.col("user_pseudo_id")))


def srm_counts(behavior: DataFrame, control: str, treatment: str, keys: list[str] | None = None) -> DataFrame:
    return group_pivot(behavior, control, treatment, {"users": _distinct_users}, keys)


def srm_check_flagged(flagged: DataFrame, control: str, treatment: str, control_share: float,
                      alpha: float) -> DataFrame:
    """Chi-square fit of control/treatment users to the designed split, in one pass.

    The behaviour rows carry a ``leaked`` flag: 'before' counts every row, 'after' only rows of users not in both
    groups (NULL users stay), as leak removal would leave them.
    """
    kept = ~F.col("leaked") | F.col("user_pseudo_id").isNull()
    user = F.col("user_pseudo_id")
    c, t = F.col("user_group") == F.lit(control), F.col("user_group") == F.lit(treatment)
    counts = flagged.agg(
        F.count(F.when(c, user)).alias("c0"), F.count(F.when(t, user)).alias("t0"),
        F.count(F.when(c & kept, user)).alias("c1"), F.count(F.when(t & kept, user)).alias("t1"),
    )
    stages = counts.select(F.explode(F.array(
        F.struct(F.lit("before").alias("stage"), F.col("c0").alias("control_users"), F.col("t0").alias("treatment_users")),
        F.struct(F.lit("after").alias("stage"), F.col("c1").alias("control_users"), F.col("t1").alias("treatment_users")),
    )).alias("s")).select("s.*")
    return stages.select("stage", "control_users", "treatment_users",
                         *srm_columns(F.col("control_users"), F.col("treatment_users"), control_share, alpha))


def test_results(summary: DataFrame, control: str, treatment: str, alpha: float) -> DataFrame:
    """One row with the z-test and the lift, from one aggregation of the summary."""
    counts = conversion_counts(summary, control, treatment)
    n1, x1 = F.col("control_users").cast("double"), F.col("control_converted").cast("double")
    n2, x2 = F.col("treatment_users").cast("double"), F.col("treatment_converted").cast("double")
    return counts.select(*ZTEST_COLUMNS[:4], *ztest_columns(n1, x1, n2, x2, alpha), *lift_columns(n1, x1, n2, x2))


def conversion_counts(summary: DataFrame, control: str, treatment: str, keys: list[str] | None = None) -> DataFrame:
    """Users and converted users of both groups, 0 when a group is absent."""
    def pick(col: str):
        return lambda g: F.coalesce(F.sum(F.when(g, F.col(col))), F.lit(0)).cast("bigint")
    return group_pivot(summary, control, treatment,
                       {"users": pick("total_users"), "converted": pick("converted_users")}, keys)


def ztest_columns(n1: Column, x1: Column, n2: Column, x2: Column, alpha: float) -> list[Column]:
    # try_divide everywhere: an empty group must give NULL, not an error.
    p1 = F.try_divide(x1, n1)
    p2 = F.try_divide(x2, n2)
    pooled = F.try_divide(x1 + x2, n1 + n2)
    valid = (n1 > 0) & (n2 > 0) & (pooled > 0) & (pooled < 1)
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.try_divide(F.lit(1.0), n1) + F.try_divide(F.lit(1.0), n2)))
    z = F.when(valid, F.try_divide(p1 - p2, se))
    p = two_sided_normal_p(z)
    return [z.alias("z"), p.alias("p_value"), (p < F.lit(alpha)).alias("significant")]


ZTEST_COLUMNS = ["control_users", "control_converted", "treatment_users", "treatment_converted",
                 "z", "p_value", "significant"]


def conversion_ztest(summary: DataFrame, control: str, treatment: str, alpha: float,
                     keys: list[str] | None = None) -> DataFrame:
    """Two-sided pooled two-proportion z-test, control against treatment."""
    keys = list(keys or [])
    counts = conversion_counts(summary, control, treatment, keys)
    n1, x1 = F.col("control_users").cast("double"), F.col("control_converted").cast("double")
    n2, x2 = F.col("treatment_users").cast("double"), F.col("treatment_converted").cast("double")
    return counts.select(*keys, *ZTEST_COLUMNS[:4], *ztest_columns(n1, x1, n2, x2, alpha))


def lift_columns(n1: Column, x1: Column, n2: Column, x2: Column) -> list[Column]:
    p1 = safe_ratio(x1, n1)
    p2 = safe_ratio(x2, n2)
    return [
        p1.alias("control_rate"),
        p2.alias("treatment_rate"),
        (p2 - p1).alias("absolute_change"),
        F.try_divide(p2 - p1, p1).alias("relative_change"),
    ]


def conversion_lift(summary: DataFrame, control: str, treatment: str, keys: list[str] | None = None) -> DataFrame:
    keys = list(keys or [])
    counts = conversion_counts(summary, control, treatment, keys)
    return counts.select(*keys, *lift_columns(F.col("control_users"), F.col("control_converted"),
                                              F.col("treatment_users"), F.col("treatment_converted")))



def cancellation_guardrail(facts: DataFrame, control: str, treatment: str, alpha: float,
                           cancelled_status: str) -> DataFrame:
    """Share of matched CRM orders cancelled in each group, with the pooled
    two-proportion z-test and the change of treatment over control.

    A guardrail next to the conversion test: a change can raise purchases
    while more of them are cancelled. Orders are distinct CRM ids per group.
    """
    orders = facts.where(F.col("crm_order_id").isNotNull() & F.col("user_group").isin(control, treatment))
    per_group = orders.groupBy("user_group").agg(
        F.count_distinct("crm_order_id").alias("total_users"),
        F.count_distinct(
            F.when(F.col("order_status") == F.lit(cancelled_status), F.col("crm_order_id"))
        ).alias("converted_users"),
    )
    counts = conversion_counts(per_group, control, treatment)
    n1, x1 = F.col("control_users").cast("double"), F.col("control_converted").cast("double")
    n2, x2 = F.col("treatment_users").cast("double"), F.col("treatment_converted").cast("double")
    return counts.select(
        F.col("control_users").alias("control_orders"),
        F.col("control_converted").alias("control_cancelled"),
        F.col("treatment_users").alias("treatment_orders"),
        F.col("treatment_converted").alias("treatment_cancelled"),
        *lift_columns(n1, x1, n2, x2),
        *ztest_columns(n1, x1, n2, x2, alpha),
    )


def sequential_test(daily_counts: DataFrame, alpha: float, mixture_sd: float = 0.01) -> DataFrame:
    """Always-valid p-values of the conversion difference, day by day.

    ``daily_counts`` holds one row per ``as_of_date`` with the running
    control/treatment users and converted users. Each day the difference of
    rates is scored by a mixture sequential probability ratio test with a
    normal mixture of standard deviation ``mixture_sd`` over the true
    difference; the p-value is the running minimum of 1 / ratio, so it may be
    checked every day without raising the false-positive rate above
    ``alpha``. The table has one row per day, so the running window is small.
    """
    n1, x1 = F.col("control_users").cast("double"), F.col("control_converted").cast("double")
    n2, x2 = F.col("treatment_users").cast("double"), F.col("treatment_converted").cast("double")
    p1, p2 = F.try_divide(x1, n1), F.try_divide(x2, n2)
    diff = p2 - p1
    var = F.try_divide(p1 * (F.lit(1.0) - p1), n1) + F.try_divide(p2 * (F.lit(1.0) - p2), n2)
    tau2 = F.lit(float(mixture_sd) ** 2)
    valid = (n1 > 0) & (n2 > 0) & (var > 0)
    log_ratio = F.when(
        valid,
        F.lit(0.5) * F.log(var / (var + tau2)) + tau2 * diff * diff / (F.lit(2.0) * var * (var + tau2)),
    )
    day_p = F.exp(F.least(F.lit(0.0), -log_ratio))
    to_date = Window.orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scored = daily_counts.select(
        "as_of_date", *ZTEST_COLUMNS[:4],
        diff.alias("absolute_change"),
        var.alias("variance"),
        log_ratio.alias("log_likelihood_ratio"),
        day_p.alias("_day_p"),
    )
    always_valid = F.coalesce(F.min("_day_p").over(to_date), F.lit(1.0))
    return scored.withColumn("always_valid_p", always_valid).withColumn(
        "significant", F.col("always_valid_p") < F.lit(alpha)
    ).drop("_day_p")


def sample_size_forecast(daily_counts: DataFrame, start_date, alpha: float, power: float = 0.8,
                         relative_mde: float = 0.1) -> DataFrame:
    """Per day: users per group the test needs to detect a ``relative_mde``
    change of the observed control rate with ``power``, how many are still
    missing, and when the test would end at the average daily inflow so far.

    ``daily_counts`` is the running per-day table of the cumulative test
    (one row per day), so everything here is per-row arithmetic.
    """
    n1, x1 = F.col("control_users").cast("double"), F.col("control_converted").cast("double")
    n2 = F.col("treatment_users").cast("double")
    p = F.try_divide(x1, n1)
    q = p * F.lit(1.0 + relative_mde)
    z = normal_quantile(1.0 - alpha / 2.0) + normal_quantile(power)
    ok = (p > 0) & (q < 1)
    required = F.when(
        ok, F.ceil(F.lit(z * z) * (p * (F.lit(1.0) - p) + q * (F.lit(1.0) - q)) / ((q - p) * (q - p)))
    ).cast("bigint")
    days_run = (F.datediff(F.col("as_of_date"), F.lit(start_date)) + F.lit(1)).cast("double")
    need1 = F.greatest(F.lit(0), required - F.col("control_users"))
    need2 = F.greatest(F.lit(0), required - F.col("treatment_users"))
    days_left = F.when(
        required.isNotNull() & (n1 > 0) & (n2 > 0),
        F.ceil(F.greatest(need1 / (n1 / days_run), need2 / (n2 / days_run))),
    ).cast("int")
    return daily_counts.select(
        "as_of_date", "control_users", "treatment_users",
        p.alias("control_rate"),
        required.alias("required_per_group"),
        need1.cast("bigint").alias("control_still_needed"),
        need2.cast("bigint").alias("treatment_still_needed"),
        days_left.alias("days_to_go"),
        F.date_add(F.col("as_of_date"), days_left).alias("forecast_end_date"),
    )

def _moments(in_group: Column, value: str) -> dict[str, Column]:
    v = F.when(in_group, F.col(value))
    return {"n": F.count(v), "mean": F.avg(v), "var": F.var_samp(v)}


def revenue_ttest(exposed_rows: DataFrame, control: str, treatment: str, alpha: float,
                  value: str = "user_revenue") -> DataFrame:
    """Welch test of a per-user value (revenue by default) with a
    normal-approximation interval."""
    rows = exposed_rows.where(F.col("user_group").isin(control, treatment))
    aggs = []
    for prefix, group in (("c", control), ("t", treatment)):
        for name, agg in _moments(F.col("user_group") == F.lit(group), value).items():
            aggs.append(agg.alias(f"{prefix}_{name}"))
    m = rows.agg(*aggs)
    diff = F.col("t_mean") - F.col("c_mean")
    se = F.sqrt(F.try_divide(F.col("c_var"), F.col("c_n")) + F.try_divide(F.col("t_var"), F.col("t_n")))
    ok = (F.col("c_n") >= 2) & (F.col("t_n") >= 2) & (se > 0)
    t_stat = F.when(ok, F.try_divide(diff, se))
    p = two_sided_normal_p(t_stat)
    q = normal_quantile(1.0 - alpha / 2.0)
    return m.select(
        F.col("c_n").alias("control_users"),
        F.col("t_n").alias("treatment_users"),
        F.col("c_mean").alias("control_mean"),
        F.col("t_mean").alias("treatment_mean"),
        diff.alias("diff"),
        se.alias("se"),
        t_stat.alias("t_stat"),
        p.alias("p_value"),
        (p < F.lit(alpha)).alias("significant"),
        F.when(ok, diff - F.lit(q) * se).alias("ci_low"),
        F.when(ok, diff + F.lit(q) * se).alias("ci_high"),
    )



def pretest_balance(users: DataFrame, before: DataFrame, control: str, treatment: str) -> DataFrame:
    """Whether the groups behaved alike before the test, one row per measure.

    ``users`` (user_pseudo_id, user_group) meet their totals over the flat events ``before`` the test; users
    without events count as 0. ``std_diff`` is the difference of means in pooled standard deviations.
    """
    totals = before.groupBy("user_pseudo_id").agg(*behavior_totals()).withColumnRenamed("_revenue", "user_revenue")
    rows = users.join(totals, "user_pseudo_id", "left")
    sides, aggs, measures = {"c": control, "t": treatment}, [], BEHAVIOR_COLUMNS[2:]
    for measure in measures:
        value = F.coalesce(F.col(measure).cast("double"), F.lit(0.0))
        for side, group in sides.items():
            of_group = F.when(F.col("user_group") == F.lit(group), value)
            aggs.append(F.struct(F.count(of_group).alias("n"), F.avg(of_group).alias("mean"), F.var_samp(of_group).alias("var")).alias(f"{side}_{measure}"))
    each = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(f"c_{m}").alias("c"), F.col(f"t_{m}").alias("t")) for m in measures))
    found = rows.agg(*aggs).select(F.inline(each))
    diff, spread = F.col("t.mean") - F.col("c.mean"), F.col("c.var") + F.col("t.var")
    known = (F.col("c.n") >= 2) & (F.col("t.n") >= 2) & (spread > 0)
    error = F.sqrt(F.try_divide(F.col("c.var"), F.col("c.n")) + F.try_divide(F.col("t.var"), F.col("t.n")))
    return found.select(
        "measure", F.col("c.mean").alias("control_mean"), F.col("t.mean").alias("treatment_mean"),
        F.when(known, F.try_divide(diff, F.sqrt(spread / 2))).alias("std_diff"),
        F.when(known, two_sided_normal_p(F.try_divide(diff, error))).alias("p_value"),
    )


def ratio_metric_delta_test(exposed_rows: DataFrame, control: str, treatment: str, alpha: float) -> DataFrame:
    """Test of revenue per order between groups, with a delta-method variance.

    Users are the sampled units and their order counts vary, so the variance of
    the ratio R comes from each user's revenue - R * orders. R is aggregated
    first: expanding the square into sums would cancel digits.
    """
    sides = {"control": control, "treatment": treatment}
    rows = exposed_rows.where(F.col("user_group").isin(control, treatment)).select(
        "user_group",
        F.coalesce(F.col("user_revenue").cast("double"), F.lit(0.0)).alias("_revenue"),
        F.coalesce("user_orders", F.lit(0)).alias("_orders"),
    )
    picked = lambda group, value: F.when(F.col("user_group") == F.lit(group), value)
    totals = rows.agg(*(agg for side, group in sides.items() for agg in (
        F.count(picked(group, F.lit(1))).alias(f"{side}_users"),
        F.coalesce(F.sum(picked(group, F.col("_orders"))), F.lit(0)).cast("bigint").alias(f"{side}_orders"),
        F.sum(picked(group, F.col("_revenue").cast(MONEY_DECIMAL))).cast("double").alias(f"_{side}_revenue"),
    )))
    for side in sides:
        totals = totals.withColumn(f"{side}_ratio", F.try_divide(f"_{side}_revenue", f"{side}_orders"))
    ratios = totals.select(*(f"{side}_ratio" for side in sides))
    spread = attach_one_row(rows, ratios).agg(*(
        F.var_samp(picked(group, F.col("_revenue") - F.col(f"{side}_ratio") * F.col("_orders"))).alias(f"_{side}_var")
        for side, group in sides.items()
    ))
    # var / (n * mean(orders)^2) = var * n / orders^2
    variance = lambda side: F.try_divide(
        F.col(f"_{side}_var") * F.col(f"{side}_users"), F.pow(F.col(f"{side}_orders").cast("double"), F.lit(2.0))
    )
    diff = F.col("treatment_ratio") - F.col("control_ratio")
    se = F.sqrt(variance("control") + variance("treatment"))
    q = F.lit(normal_quantile(1.0 - alpha / 2.0))
    result = attach_one_row(totals, spread).select("*", diff.alias("diff"), se.alias("se"))
    result = result.withColumn("z", F.when(F.col("se") >= 1e-9, F.try_divide("diff", "se")))
    p = two_sided_normal_p(F.col("z"))
    tested = F.col("z").isNotNull()
    return result.select(
        "control_users", "treatment_users", "control_orders", "treatment_orders", "control_ratio", "treatment_ratio",
        "diff", "se", "z", p.alias("p_value"), (p < F.lit(alpha)).alias("significant"),
        F.when(tested, F.col("diff") - q * F.col("se")).alias("ci_low"),
        F.when(tested, F.col("diff") + q * F.col("se")).alias("ci_high"),
    )


def user_profit(exposed_rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Exposed rows with ``user_profit``: the summed profit margin of the
    distinct CRM orders matched to the user in that group, 0 without any.

    An order repeated on several fact rows counts once; facts are reduced to
    one row per (user, group, order) before the join.
    """
    per_order = facts.where(F.col("crm_order_id").isNotNull()).groupBy(
        "user_pseudo_id", "user_group", "crm_order_id"
    ).agg(F.max(F.col("profit_margin").cast(MONEY_DECIMAL)).alias("_margin"))
    per_user = per_order.groupBy("user_pseudo_id", "user_group").agg(F.sum("_margin").alias("_profit"))
    return exposed_rows.join(per_user, ["user_pseudo_id", "user_group"], "left").withColumn(
        "user_profit", F.coalesce(F.col("_profit").cast("double"), F.lit(0.0))
    ).drop("_profit")

def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row of ``df``.

    ``one_row`` is an ungrouped aggregation, so it holds exactly one row and
    is broadcast.
    """
    return df.withColumn("_one", F.lit(0)).join(
        F.broadcast(one_row.withColumn("_one", F.lit(0))), "_one"
    ).drop("_one")


def cuped_revenue(users: DataFrame, control: str, treatment: str) -> DataFrame:
    """Variance-reduced revenue per user, given columns Y = user_revenue, X = pre_revenue.

    theta = cov(X, Y) / var(X) over both groups pooled (0 when var(X) is 0).
    """
    rows = users.where(F.col("user_group").isin(control, treatment))
    pooled = rows.agg(
        F.covar_samp("pre_revenue", "user_revenue").alias("_cov"),
        F.var_samp("pre_revenue").alias("_varx"),
        F.avg("pre_revenue").alias("_meanx"),
    ).select(
        F.coalesce(F.when(F.col("_varx") > 0, F.try_divide(F.col("_cov"), F.col("_varx"))), F.lit(0.0)).alias("theta"),
        "_meanx",
    )
    adjusted = attach_one_row(rows, pooled).withColumn(
        "_yadj", F.col("user_revenue") - F.col("theta") * (F.col("pre_revenue") - F.col("_meanx"))
    )
    per_group = adjusted.groupBy("user_group").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("user_revenue").alias("mean_revenue"),
        F.var_samp("user_revenue").alias("var_revenue"),
        F.avg("_yadj").alias("mean_adjusted"),
        F.var_samp("_yadj").alias("var_adjusted"),
        F.first("theta").alias("theta"),
    )
    diff = per_group.agg(
        (F.max(F.when(F.col("user_group") == treatment, F.col("mean_adjusted")))
         - F.max(F.when(F.col("user_group") == control, F.col("mean_adjusted")))).alias("diff_adjusted")
    )
    return attach_one_row(per_group, diff).select(
        "user_group", "users", "mean_revenue", "var_revenue", "mean_adjusted", "var_adjusted",
        "theta", "diff_adjusted",
    )


# Standard normal quantile for 80% power.
POWER_Z = 0.841621


def mde_power(summary: DataFrame, control: str, treatment: str, alpha: float) -> DataFrame:
    """Minimum detectable effect and achieved power of the conversion test."""
    counts = conversion_counts(summary, control, treatment)
    n_c = F.col("control_users").cast("double")
    n_t = F.col("treatment_users").cast("double")
    p = safe_ratio(F.col("control_converted"), F.col("control_users"))
    p_t = safe_ratio(F.col("treatment_converted"), F.col("treatment_users"))
    ok = p.isNotNull() & (p > 0) & (p < 1) & (n_c > 0) & (n_t > 0)
    z_a = normal_quantile(1.0 - alpha / 2.0)
    se0 = F.sqrt(p * (F.lit(1.0) - p) * (F.try_divide(F.lit(1.0), n_c) + F.try_divide(F.lit(1.0), n_t)))
    mde = F.when(ok, F.lit(z_a + POWER_Z) * se0)
    d = p_t - p
    power = F.when(ok, normal_cdf(F.try_divide(F.abs(d), se0) - F.lit(z_a)))
    return counts.select(
        F.when(ok, p).alias("control_rate"),
        "control_users",
        "treatment_users",
        mde.alias("mde_absolute"),
        F.when(ok, F.try_divide(mde, p)).alias("mde_relative"),
        power.alias("achieved_power"),
    )


def revenue_quantiles(tagged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of tagged purchase revenue per group.

    ``percentile_approx`` keeps a bounded sketch per group, merged map-side,
    with rank error about 1/accuracy.
    """
    vals = tagged.where(F.col("purchase_revenue").isNotNull())
    q = F.percentile_approx("purchase_revenue", [0.5, 0.9, 0.99], accuracy)
    return vals.groupBy("user_group").agg(F.count(F.lit(1)).alias("purchases"), q.alias("_q")).select(
        "user_group", "purchases",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )
