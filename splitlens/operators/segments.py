"""Per-day and per-segment views of a test, and a bootstrap interval."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitlens.functions.columns import MONEY_DECIMAL, local_date, normalize_text, safe_ratio
from splitlens.functions.stats import normal_quantile, two_sided_normal_p
from splitlens.operators import stats


def daily_group_metrics(window_events: DataFrame, users: DataFrame, tz: str) -> DataFrame:
    """Active users, viewers, buyers, orders and revenue per local day and group.

    ``users`` holds (user_pseudo_id, user_group), one group per user. Events
    are reduced per (user, day, transaction) before the join.
    """
    purchase = F.col("event_name") == "purchase"
    per_user_day = window_events.groupBy(
        "user_pseudo_id",
        local_date("event_timestamp", tz).alias("local_date"),
        F.col("ecommerce.transaction_id").alias("transaction_id"),
    ).agg(
        F.max((F.col("event_name") == "view_item").cast("int")).alias("_view"),
        F.max((purchase & F.col("ecommerce.transaction_id").isNotNull()).cast("int")).alias("_buy"),
        F.sum(F.when(purchase, F.coalesce(F.col("ecommerce.purchase_revenue"), F.lit(0.0))).cast(MONEY_DECIMAL)).alias("_rev"),
    )
    joined = per_user_day.join(users, "user_pseudo_id", "inner")
    return joined.groupBy("local_date", "user_group").agg(
        F.count_distinct("user_pseudo_id").alias("active_users"),
        F.count_distinct(F.when(F.col("_view") == 1, F.col("user_pseudo_id"))).alias("viewers"),
        F.count_distinct(F.when(F.col("_buy") == 1, F.col("user_pseudo_id"))).alias("buyers"),
        F.count_distinct(F.when(F.col("_buy") == 1, F.col("transaction_id"))).alias("orders"),
        F.coalesce(F.sum("_rev").cast("double"), F.lit(0.0)).alias("revenue"),
    )


def first_rows(flat: DataFrame) -> DataFrame:
    """Per user, each dimension's value on the earliest window row (ties to
    the smallest value, NULL lowest)."""
    city = normalize_text(F.col("city"))
    return flat.groupBy("user_pseudo_id").agg(
        F.min(F.struct("event_time", "category")).alias("_category"),
        F.min(F.struct("event_time", "source_medium")).alias("_source_medium"),
        F.min(F.struct(F.col("event_time"), city.alias("city"))).alias("_city"),
    ).select(
        "user_pseudo_id",
        F.col("_category.category").alias("category"),
        F.col("_source_medium.source_medium").alias("source_medium"),
        F.col("_city.city").alias("city"),
    )


def segment_conversion(flat: DataFrame, exposed_rows: DataFrame) -> DataFrame:
    """Conversion of exposed users per group within device, source and city."""
    users = exposed_rows.join(first_rows(flat), "user_pseudo_id", "inner")
    dims = F.explode(
        F.array(
            *[
                F.struct(F.lit(d).alias("dimension"), F.col(d).alias("segment"))
                for d in ("category", "source_medium", "city")
            ]
        )
    ).alias("_d")
    stacked = users.select("user_pseudo_id", "user_group", "user_orders", dims).select(
        "_d.dimension", "_d.segment", "user_group", "user_pseudo_id", "user_orders"
    )
    agg = stacked.groupBy("dimension", "segment", "user_group").agg(
        F.count_distinct("user_pseudo_id").alias("users"),
        F.count_distinct(F.when(F.col("user_orders") > 0, F.col("user_pseudo_id"))).alias("converted_users"),
    )
    return agg.withColumn("conversion_rate", F.col("converted_users") / F.col("users"))



def uplift_by_segment(segment_rates: DataFrame, control: str, treatment: str, alpha: float) -> DataFrame:
    """Per device, source and city segment: the z-test and lift of treatment
    over control, from the per-group rows of ``segment_conversion``.

    A plain stratified estimate to read next to the uplift model: one row per
    (dimension, segment) with both groups' counts side by side.
    """
    keys = ["dimension", "segment"]
    counts = stats.conversion_counts(
        segment_rates.withColumnRenamed("users", "total_users"), control, treatment, keys
    )
    n1, x1 = F.col("control_users").cast("double"), F.col("control_converted").cast("double")
    n2, x2 = F.col("treatment_users").cast("double"), F.col("treatment_converted").cast("double")
    return counts.select(
        *keys, *stats.ZTEST_COLUMNS[:4],
        *stats.lift_columns(n1, x1, n2, x2),
        *stats.ztest_columns(n1, x1, n2, x2, alpha),
    )


def revenue_per_visitor_daily(window_events: DataFrame, users: DataFrame, tz: str, control: str,
                              treatment: str, alpha: float) -> DataFrame:
    """Per local day: each group's active users and revenue per active user,
    and a Welch interval of the revenue-per-user difference over every user
    active from the first day up to that day.

    ``users`` holds (user_pseudo_id, user_group), one group per user. Events
    are reduced to one row per (user, day) before anything else; a window over
    each user's own days (at most one row per day) gives the running revenue,
    and each day contributes only changes: a user's first active day adds
    one user, and every day adds the change of the user's running revenue
    and of its square. Running sums of those per-day changes give the counts,
    sums and sums of squares behind the interval, so the cumulative test
    never re-reads earlier days.
    """
    purchase = F.col("event_name") == "purchase"
    per_user_day = window_events.groupBy(
        "user_pseudo_id", local_date("event_timestamp", tz).alias("local_date")
    ).agg(
        F.sum(F.when(purchase, F.coalesce(F.col("ecommerce.purchase_revenue"), F.lit(0.0))).cast(MONEY_DECIMAL))
        .alias("_rev"),
    )
    days = per_user_day.join(users, "user_pseudo_id", "inner").select(
        "user_pseudo_id", "user_group", "local_date",
        F.coalesce(F.col("_rev"), F.lit(0).cast(MONEY_DECIMAL)).alias("rev"),
    )
    own_days = Window.partitionBy("user_pseudo_id", "user_group").orderBy("local_date")
    running = days.withColumn("_cum", F.sum("rev").over(own_days)).withColumn(
        "_first", F.row_number().over(own_days) == 1
    )
    prev = F.col("_cum") - F.col("rev")
    changes = running.select(
        "user_group", "local_date", "rev",
        F.col("_first").cast("int").alias("_dn"),
        (F.col("_cum") * F.col("_cum") - prev * prev).alias("_dq"),
    )

    def per_group(prefix: str, group: str) -> list:
        g = F.col("user_group") == F.lit(group)
        return [
            F.count(F.when(g, F.lit(1))).alias(f"{prefix}_active_users"),
            F.coalesce(F.sum(F.when(g, F.col("rev"))), F.lit(0).cast(MONEY_DECIMAL)).alias(f"_{prefix}_rev"),
            F.coalesce(F.sum(F.when(g, F.col("_dn"))), F.lit(0)).alias(f"_{prefix}_dn"),
            F.coalesce(F.sum(F.when(g, F.col("_dq"))), F.lit(0).cast(MONEY_DECIMAL)).alias(f"_{prefix}_dq"),
        ]

    daily = changes.where(F.col("user_group").isin(control, treatment)).groupBy("local_date").agg(
        *per_group("control", control), *per_group("treatment", treatment)
    )
    # One row per day: the running sums run over a table of days only.
    to_date = Window.orderBy("local_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = []
    for p in ("control", "treatment"):
        n = F.sum(F.col(f"_{p}_dn")).over(to_date).cast("double")
        total = F.sum(F.col(f"_{p}_rev")).over(to_date).cast("double")
        sq = F.sum(F.col(f"_{p}_dq")).over(to_date).cast("double")
        cols += [n.alias(f"_{p}_n"), total.alias(f"_{p}_s"), sq.alias(f"_{p}_q")]
    run = daily.select("*", *cols)

    def moments(p: str):
        n, total, sq = F.col(f"_{p}_n"), F.col(f"_{p}_s"), F.col(f"_{p}_q")
        mean = F.try_divide(total, n)
        var = F.when(n >= 2, F.greatest(F.lit(0.0), F.try_divide(sq - total * total / n, n - F.lit(1.0))))
        return n, mean, var

    cn, cm, cv = moments("control")
    tn, tm, tv = moments("treatment")
    diff = tm - cm
    se = F.sqrt(F.try_divide(cv, cn) + F.try_divide(tv, tn))
    ok = (cn >= 2) & (tn >= 2) & (se > 0)
    t_stat = F.when(ok, F.try_divide(diff, se))
    p_value = two_sided_normal_p(t_stat)
    q = normal_quantile(1.0 - alpha / 2.0)
    return run.select(
        "local_date",
        "control_active_users",
        F.col("_control_rev").cast("double").alias("control_revenue"),
        safe_ratio(F.col("_control_rev"), F.col("control_active_users")).alias("control_revenue_per_user"),
        "treatment_active_users",
        F.col("_treatment_rev").cast("double").alias("treatment_revenue"),
        safe_ratio(F.col("_treatment_rev"), F.col("treatment_active_users")).alias("treatment_revenue_per_user"),
        cn.cast("bigint").alias("control_users_to_date"),
        tn.cast("bigint").alias("treatment_users_to_date"),
        cm.alias("control_mean_to_date"),
        tm.alias("treatment_mean_to_date"),
        diff.alias("diff"),
        se.alias("se"),
        t_stat.alias("t_stat"),
        p_value.alias("p_value"),
        (p_value < F.lit(alpha)).alias("significant"),
        F.when(ok, diff - F.lit(q) * se).alias("ci_low"),
        F.when(ok, diff + F.lit(q) * se).alias("ci_high"),
    )

def daily_srm(flat: DataFrame, users: DataFrame, tz: str, control: str, treatment: str,
              control_share: float, alpha: float) -> DataFrame:
    """Sample-ratio check of users by the local day they were first seen."""
    first = flat.groupBy("user_pseudo_id").agg(F.min("event_time").alias("_first"))
    dated = users.join(first, "user_pseudo_id", "inner").withColumn(
        "first_date", F.to_date(F.from_utc_timestamp("_first", tz))
    )
    counts = stats.srm_counts(dated, control, treatment, ["first_date"])
    return counts.select(
        "first_date", "control_users", "treatment_users",
        *stats.srm_columns(F.col("control_users"), F.col("treatment_users"), control_share, alpha),
    )


# Cumulative probabilities of Poisson(1) at k = 0..11; a uniform draw maps to
# the first k whose probability exceeds it.
def _poisson_cdf(kmax: int = 11) -> list[float]:
    import math

    out, acc = [], 0.0
    for k in range(kmax + 1):
        acc += math.exp(-1.0) / math.factorial(k)
        out.append(acc)
    return out


def poisson_weight(u: F.Column) -> F.Column:
    expr = None
    for k, p in enumerate(_poisson_cdf()):
        expr = F.when(u < F.lit(p), F.lit(k)) if expr is None else expr.when(u < F.lit(p), F.lit(k))
    return expr.otherwise(F.lit(len(_poisson_cdf())))


def bootstrap_arpu_ci(exposed_rows: DataFrame, control: str, treatment: str,
                      resamples: int = 1000, seed: int = 7) -> DataFrame:
    """Poisson bootstrap 95% interval of the revenue-per-user difference.

    Each user gets an independent Poisson(1) weight in every resample, drawn
    from a hash of (seed, resample, user), so no resample needs the users in
    one place and a seed repeats the result. The weighted sums are combined
    map-side, leaving ``resamples`` rows per group.
    """
    users = exposed_rows.where(F.col("user_group").isin(control, treatment)).select(
        "user_pseudo_id", "user_group", "user_revenue"
    )
    draws = users.select(
        "user_group", "user_revenue", "user_pseudo_id", F.explode(F.sequence(F.lit(0), F.lit(resamples - 1))).alias("r")
    )
    h = F.xxhash64(F.lit(seed), F.col("r"), F.col("user_pseudo_id"))
    u = (F.pmod(h, F.lit(2**53)).cast("double")) / F.lit(float(2**53))
    weighted = draws.withColumn("_w", poisson_weight(u))
    sums = weighted.groupBy("r").agg(
        *[
            F.sum(F.when(F.col("user_group") == g, F.col("_w") * F.col("user_revenue"))).alias(f"_s{i}")
            for i, g in enumerate((control, treatment))
        ],
        *[
            F.sum(F.when(F.col("user_group") == g, F.col("_w"))).alias(f"_n{i}")
            for i, g in enumerate((control, treatment))
        ],
    )
    diffs = sums.select(
        (F.try_divide(F.col("_s1"), F.col("_n1")) - F.try_divide(F.col("_s0"), F.col("_n0"))).alias("_d")
    )
    ci = diffs.agg(
        F.percentile("_d", 0.025).alias("ci_low"), F.percentile("_d", 0.975).alias("ci_high")
    )
    observed = users.agg(
        (F.avg(F.when(F.col("user_group") == treatment, F.col("user_revenue")))
         - F.avg(F.when(F.col("user_group") == control, F.col("user_revenue")))).alias("observed_diff")
    )
    return stats.attach_one_row(observed, ci).select(
        "observed_diff", "ci_low", "ci_high", F.lit(resamples).alias("resamples")
    )


def cuped_inputs(pre_events: DataFrame, exposed_rows: DataFrame) -> DataFrame:
    """Exposed users with X = their purchase revenue before the test."""
    pre = pre_events.where(F.col("event_name") == "purchase").groupBy("user_pseudo_id").agg(
        F.sum(F.coalesce(F.col("ecommerce.purchase_revenue"), F.lit(0.0)).cast(MONEY_DECIMAL)).cast("double").alias("pre_revenue")
    )
    return exposed_rows.join(pre, "user_pseudo_id", "left").withColumn(
        "pre_revenue", F.coalesce(F.col("pre_revenue"), F.lit(0.0))
    )
