"""Report jobs of one experiment.

Every job takes a Spark session and the folder that holds the shop's
tables (``web_events``, ``crm_order_versions``, ``crm_daily_pull`` and
``experiments`` as Parquet) and returns the report as a DataFrame. The
experiment defaults to ``delivery_banner``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from splitlens.operators import cohorts, micro_conversions, orders as order_ops, quality, reports, stats
from splitlens.operators.cohorts import FACT_COLUMNS
from splitlens.plans import verdict
from splitlens.plans.study import DEFAULT_EXPERIMENT, Study
from splitlens.session import work_dir
from splitlens.sources.events import FLAT_COLUMNS


def _study(spark: SparkSession, data_dir: str, experiment: str) -> Study:
    return Study.open(spark, data_dir, experiment)


# Events ----------------------------------------------------------------

def scan_event_shards(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Flat events of the test window's shards, copies kept."""
    return _study(spark, data_dir, experiment).flat.select(*FLAT_COLUMNS)


# Orders ----------------------------------------------------------------

def current_orders(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Newest version of each site order created in the test window."""
    return _study(spark, data_dir, experiment).orders


def order_versions(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Every stored version of in-window orders, by creation time."""
    return _study(spark, data_dir, experiment).order_versions()


def superseded_order_versions(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """In-window versions discarded by the newest-version rule."""
    s = _study(spark, data_dir, experiment)
    return order_ops.superseded_order_versions(
        s.tables.versions(), s.exp.time_zone, s.exp.start_date, s.exp.end_date
    )


def orders_by_local_day(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Current orders per local creation day with revenue and outcomes."""
    return order_ops.orders_by_local_day(_study(spark, data_dir, experiment).orders)


def negative_margin_orders(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Current orders with a negative margin, for review."""
    return order_ops.negative_margin_orders(_study(spark, data_dir, experiment).orders)


def order_status_counts(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Status frequencies among current orders, largest first."""
    return order_ops.order_status_counts(_study(spark, data_dir, experiment).orders)


def tracking_gap(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """CRM orders without a tracked purchase in the window."""
    s = _study(spark, data_dir, experiment)
    return order_ops.tracking_gap(s.orders, s.flat)


def revenue_reconciliation(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Each current order's CRM total against its tracked purchase revenue."""
    s = _study(spark, data_dir, experiment)
    return order_ops.revenue_reconciliation(s.orders, s.flat)


# Participants ----------------------------------------------------------

def assignments(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Every (participant, group) recorded in the window."""
    return _study(spark, data_dir, experiment).assigned


def first_sessions(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Each participant's earliest session start in the window."""
    s = _study(spark, data_dir, experiment)
    return cohorts.first_sessions(s.flat, s.assigned)


def participant_purchases(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Distinct purchase records of participants."""
    return _study(spark, data_dir, experiment).purchases


def matched_transactions(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Tagged purchases joined to their current CRM order."""
    s = _study(spark, data_dir, experiment)
    return cohorts.matched_transactions(s.flat, s.orders)


def participant_facts(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Participants with first session, purchases and order details."""
    return _study(spark, data_dir, experiment).facts


def user_behavior(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Views, carts, orders and revenue per (participant, group)."""
    return _study(spark, data_dir, experiment).behavior


def leaked_users(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Users recorded in both the control and the treatment group."""
    return _study(spark, data_dir, experiment).leaked


def leak_free_behavior(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """User behaviour without leaked users."""
    return _study(spark, data_dir, experiment).leak_free


def exposed_users(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Leak-free participants with at least one item view."""
    return _study(spark, data_dir, experiment).exposed


def missing_in_crm(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Participant purchases whose transaction has no current order."""
    s = _study(spark, data_dir, experiment)
    return reports.missing_in_crm(s.purchases, s.orders)


# Reports ---------------------------------------------------------------

def unit_economics(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """CRM revenue, margin, costs and profit by group and delivery service."""
    s = _study(spark, data_dir, experiment)
    return reports.unit_economics(s.flat, s.orders)


def price_distribution(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Tagged purchase events per group and price bucket."""
    return reports.price_distribution(_study(spark, data_dir, experiment).flat)


def funnel_report(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Funnel totals and step rates per group."""
    return reports.funnel_report(_study(spark, data_dir, experiment).behavior)


def revenue_metrics(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Conversion, revenue per user and order value from purchase rows."""
    s = _study(spark, data_dir, experiment)
    return reports.revenue_metrics(s.flat, s.assigned)


# Statistics ------------------------------------------------------------

def conversion_summary(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Totals and rates per group of exposed, leak-free participants."""
    return _study(spark, data_dir, experiment).summary


def itt_vs_exposed(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Conversion summary for all leak-free and for exposed participants."""
    s = _study(spark, data_dir, experiment)
    return stats.itt_vs_exposed(s.leak_free, s.exposed)


def srm_check(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Sample-ratio check before and after leak removal."""
    return _study(spark, data_dir, experiment).srm()


def conversion_ztest(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Pooled two-proportion z-test of converted exposed users."""
    return _study(spark, data_dir, experiment).ztest()


def conversion_lift(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Absolute and relative change of conversion, treatment over control."""
    return _study(spark, data_dir, experiment).lift()


def experiment_verdict(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """End-to-end verdict from raw events, one row per group."""
    return _study(spark, data_dir, experiment).verdict()


def micro_conversion_tests(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Each step from item view to purchase, in time order, compared between the groups."""
    s = _study(spark, data_dir, experiment)
    work_dir(spark)
    return micro_conversions.micro_conversion_tests(s.flat, s.leak_free, s.exp.control_group, s.exp.treatment_group, s.exp.alpha)


def pretest_balance(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """The groups' behaviour in the week before the test, compared per measure."""
    s = _study(spark, data_dir, experiment)
    before = s.with_window(s.exp.start_date - dt.timedelta(days=7), s.exp.start_date - dt.timedelta(days=1)).flat
    users = s.group_users(s.leak_free).where("user_pseudo_id is not null").select("user_pseudo_id", "user_group")
    return stats.pretest_balance(users, before, s.exp.control_group, s.exp.treatment_group)


def rollout_projection(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Each group's costs and profit on clean transactions, projected to a rollout."""
    s = _study(spark, data_dir, experiment)
    return reports.rollout_projection(s.clean, s.exp.control_group, s.exp.treatment_group)


def cumulative_ztest(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """The conversion z-test from the window start to each day."""
    return verdict.cumulative_ztest(_study(spark, data_dir, experiment))


def sequential_ztest(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT,
                     mixture_sd: float = 0.01) -> DataFrame:
    """Day-by-day always-valid p-values of the conversion test, safe to check daily."""
    s = _study(spark, data_dir, experiment)
    return stats.sequential_test(verdict.cumulative_ztest(s), s.exp.alpha, mixture_sd)


def sample_size_forecast(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT,
                         power: float = 0.8, relative_mde: float = 0.1) -> DataFrame:
    """Per day: users still needed per group for the planned power, and the forecast end date."""
    s = _study(spark, data_dir, experiment)
    return stats.sample_size_forecast(verdict.cumulative_ztest(s), s.exp.start_date, s.exp.alpha,
                                      power, relative_mde)


def revenue_ttest(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Welch test of revenue per exposed user, with a 95% interval."""
    s = _study(spark, data_dir, experiment)
    return stats.revenue_ttest(s.exposed, s.exp.control_group, s.exp.treatment_group, s.exp.alpha)


def mde_power(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Minimum detectable effect and achieved power of the conversion test."""
    s = _study(spark, data_dir, experiment)
    return stats.mde_power(s.summary, s.exp.control_group, s.exp.treatment_group, s.exp.alpha)


def revenue_quantiles(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Approximate revenue percentiles of tagged purchases per group."""
    return stats.revenue_quantiles(cohorts.tagged_purchases(_study(spark, data_dir, experiment).flat))


# Cleaning --------------------------------------------------------------

def normalized_participant_facts(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Participant facts with white space stripped and missing values as NULL."""
    return _study(spark, data_dir, experiment).normalized_facts


def column_profile(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Type, non-null and null counts of every fact column."""
    return quality.column_profile(_study(spark, data_dir, experiment).facts)


def duplicate_transactions(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Fact rows sharing a transaction id with another row."""
    return quality.rows_with_repeated_key(_study(spark, data_dir, experiment).normalized_facts, "transaction_id")


def leak_free_facts(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Normalised facts without leaked users."""
    return _study(spark, data_dir, experiment).leak_free_facts




def profit_ttest(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Welch test of CRM profit per exposed user, with a 95% interval."""
    s = _study(spark, data_dir, experiment)
    e = s.exp
    users = stats.user_profit(s.exposed, s.facts)
    return stats.revenue_ttest(users, e.control_group, e.treatment_group, e.alpha, value="user_profit")


def ratio_metric_delta_test(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Revenue per order of exposed users compared between groups, with a 95% interval."""
    s = _study(spark, data_dir, experiment)
    e = s.exp
    return stats.ratio_metric_delta_test(s.exposed, e.control_group, e.treatment_group, e.alpha)


def cancellation_guardrail(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Cancelled share of leak-free participants' CRM orders per group, with a z-test."""
    from splitlens.config import CANCELLED_STATUS

    s = _study(spark, data_dir, experiment)
    e = s.exp
    return stats.cancellation_guardrail(s.leak_free_facts, e.control_group, e.treatment_group, e.alpha,
                                        CANCELLED_STATUS)

def duplicate_user_statuses(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Order statuses among rows of users with several rows."""
    return quality.duplicate_user_statuses(_study(spark, data_dir, experiment).leak_free_facts)


def resolve_session_orders(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Normalised facts without failed checkout attempts."""
    return quality.resolve_session_orders(_study(spark, data_dir, experiment).normalized_facts)


def duplicate_users(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Rows of users still repeated after cleaning."""
    return quality.rows_with_repeated_key(_study(spark, data_dir, experiment).clean, "user_pseudo_id")


def duplicate_surplus(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Surplus rows per user at each cleaning stage."""
    s = _study(spark, data_dir, experiment)
    parts = [
        quality.surplus(s.leak_free, "behavior"),
        quality.surplus(s.leak_free_facts, "facts"),
        quality.surplus(s.clean, "clean"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def order_count_check(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Exposed users' orders against distinct fact transactions."""
    s = _study(spark, data_dir, experiment)
    return quality.order_count_check(s.exposed, s.normalized_facts)


def city_value_counts(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Normalised city values of window events with their frequencies."""
    return quality.city_value_counts(_study(spark, data_dir, experiment).flat)


def clean_transaction_rows(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """The clean participant transaction table, not written."""
    return _study(spark, data_dir, experiment).clean.select(*FACT_COLUMNS)
