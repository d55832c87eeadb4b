"""Monitoring jobs of one experiment: lateness, tagging and traffic audits,
per-day and per-segment views, and revenue statistics beyond conversion."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from splitlens.operators import audits, segments, stats
from splitlens.plans.study import DEFAULT_EXPERIMENT, Study
from splitlens.sources.events import in_shards


def _study(spark, data_dir, experiment) -> Study:
    return Study.open(spark, data_dir, experiment)


def late_events(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Rows exported into a shard after their local event date (all shards)."""
    s = _study(spark, data_dir, experiment)
    return audits.late_events(s.tables.events(), s.exp.time_zone)


def shard_lateness_profile(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """On-time, late and early rows of every export shard."""
    s = _study(spark, data_dir, experiment)
    return audits.shard_lateness_profile(s.tables.events(), s.exp.time_zone)


def approx_daily_users(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Events and approximate distinct users per local day and event name."""
    s = _study(spark, data_dir, experiment)
    return audits.approx_daily_users(s.tables.events(), s.exp.time_zone)


def purchase_event_anomalies(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Window purchases without id or revenue, with no revenue, or fired again."""
    return audits.purchase_event_anomalies(_study(spark, data_dir, experiment).flat)


def conflicting_group_events(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Events with the group property repeated under differing values."""
    s = _study(spark, data_dir, experiment)
    return audits.conflicting_group_events(s.window_events(), s.exp.property_key)


def heaviest_users(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """The twenty cookies with the most window events."""
    return audits.heaviest_users(_study(spark, data_dir, experiment).flat)


def top_landing_pages(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """The ten most frequent landing paths per group."""
    s = _study(spark, data_dir, experiment)
    return audits.top_landing_pages(s.window_events(), s.exp.property_key)


def group_property_coverage(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Share of participants' events tagged with the group, per group and event."""
    s = _study(spark, data_dir, experiment)
    return audits.group_property_coverage(s.window_events(), s.assigned, s.exp.property_key)


def sessionize_by_inactivity(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Sessions rebuilt from 30 minutes of inactivity."""
    return audits.sessionize_by_inactivity(_study(spark, data_dir, experiment).window_events())


def daily_group_metrics(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Per local day and group: active users, viewers, buyers, orders, revenue."""
    s = _study(spark, data_dir, experiment)
    users = s.group_users(s.leak_free).select("user_pseudo_id", "user_group").distinct()
    return segments.daily_group_metrics(s.window_events(), users, s.exp.time_zone)


def segment_conversion(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Exposed users' conversion per group within device, source and city."""
    s = _study(spark, data_dir, experiment)
    return segments.segment_conversion(s.flat, s.group_users(s.exposed))



def uplift_by_segment(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Treatment effect on conversion within each device, source and city segment."""
    s = _study(spark, data_dir, experiment)
    e = s.exp
    rates = segments.segment_conversion(s.flat, s.group_users(s.exposed))
    return segments.uplift_by_segment(rates, e.control_group, e.treatment_group, e.alpha)


def revenue_per_visitor_daily(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Per local day: revenue per active user by group, and a running Welch interval."""
    s = _study(spark, data_dir, experiment)
    e = s.exp
    users = s.group_users(s.leak_free).select("user_pseudo_id", "user_group").distinct()
    return segments.revenue_per_visitor_daily(s.window_events(), users, e.time_zone, e.control_group,
                                              e.treatment_group, e.alpha)

def daily_srm(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Sample-ratio check per day of first appearance."""
    s = _study(spark, data_dir, experiment)
    e = s.exp
    users = s.group_users(s.leak_free).select("user_pseudo_id", "user_group")
    return segments.daily_srm(s.flat, users, e.time_zone, e.control_group, e.treatment_group,
                              e.control_share, e.alpha)


def cuped_revenue(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Revenue per user adjusted by each user's revenue in the week before the test."""
    s = _study(spark, data_dir, experiment)
    e = s.exp
    pre = in_shards(s.tables.events(), e.start_date - dt.timedelta(days=7), e.start_date - dt.timedelta(days=1))
    users = segments.cuped_inputs(pre, s.exposed)
    return stats.cuped_revenue(users, e.control_group, e.treatment_group)


def bootstrap_arpu_ci(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT,
                      seed: int = 7) -> DataFrame:
    """Bootstrap interval of the revenue-per-user difference."""
    s = _study(spark, data_dir, experiment)
    return segments.bootstrap_arpu_ci(s.exposed, s.exp.control_group, s.exp.treatment_group, seed=seed)
