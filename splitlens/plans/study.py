"""One experiment's analysis as a set of lazily built DataFrames.

``Tables`` locates the shop's tables under one folder; ``Study`` derives
every intermediate result of one experiment from them. Properties build
logical plans only; nothing runs until a report is written or collected.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitlens.config import Experiment, load_experiment
from splitlens.operators import cohorts, orders as order_ops, quality, stats
from splitlens.session import prepare, work_dir
from splitlens.sources.events import flatten, in_shards, read_events
from splitlens.sources.orders import read_pull, read_versions

DEFAULT_EXPERIMENT = "delivery_banner"


class Tables:
    """The shop's tables stored as Parquet under ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = prepare(spark)
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def events(self) -> DataFrame:
        return read_events(self.spark, self.path("web_events"))

    def versions(self) -> DataFrame:
        return read_versions(self.spark, self.path("crm_order_versions"))

    def pull(self) -> DataFrame:
        return read_pull(self.spark, self.path("crm_daily_pull"))

    def experiments(self) -> DataFrame:
        return self.spark.read.parquet(self.path("experiments"))

    def experiment(self, key: str) -> Experiment:
        return load_experiment(self.experiments(), key)


class Study:
    """Intermediate results of one experiment over one set of tables."""

    def __init__(self, tables: Tables, experiment: Experiment, flat: DataFrame | None = None,
                 materialize: bool = False):
        """``materialize`` checkpoints the derived tables that many reports
        share (current orders, per-user profiles), for runs that build
        several reports from one study."""
        self.tables = tables
        self.exp = experiment
        self._flat = flat
        self.materialize = materialize

    def _keep(self, df: DataFrame) -> DataFrame:
        if not self.materialize:
            return df
        work_dir(self.spark)
        return df.checkpoint(eager=True)

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT,
             materialize: bool = False) -> "Study":
        tables = Tables(spark, data_dir)
        return cls(tables, tables.experiment(experiment), materialize=materialize)

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    # events -----------------------------------------------------------
    def window_events(self) -> DataFrame:
        return in_shards(self.tables.events(), self.exp.start_date, self.exp.end_date)

    @cached_property
    def flat(self) -> DataFrame:
        if self._flat is not None:
            return self._flat
        return flatten(self.window_events(), self.exp.property_key)

    # orders -----------------------------------------------------------
    @cached_property
    def orders(self) -> DataFrame:
        return self._keep(order_ops.current_orders(
            self.tables.versions(), self.exp.time_zone, self.exp.start_date, self.exp.end_date
        ))

    def order_versions(self) -> DataFrame:
        return order_ops.order_versions(
            self.tables.versions(), self.exp.time_zone, self.exp.start_date, self.exp.end_date
        )

    # participants -----------------------------------------------------
    @cached_property
    def profiles(self) -> DataFrame:
        return self._keep(cohorts.user_profiles(self.flat, self.exp.control_group, self.exp.treatment_group))

    @cached_property
    def _behavior_flagged(self) -> DataFrame:
        return cohorts.behavior_from_profiles(self.profiles)

    @cached_property
    def assigned(self) -> DataFrame:
        return self._behavior_flagged.select("user_pseudo_id", "user_group")

    @cached_property
    def purchases(self) -> DataFrame:
        return cohorts.participant_purchases(self.flat, self.assigned)

    @cached_property
    def behavior(self) -> DataFrame:
        return self._behavior_flagged.select(*cohorts.BEHAVIOR_COLUMNS)

    @cached_property
    def leaked(self) -> DataFrame:
        return self.profiles.where(F.col("leaked")).select("user_pseudo_id")

    @cached_property
    def leak_free(self) -> DataFrame:
        """Behaviour rows of users not in both groups.

        Events without an id are nobody's: their rows stay, in each of their groups, and no count of users holds them.
        """
        keep = ~F.col("leaked") | F.col("user_pseudo_id").isNull()
        return self._behavior_flagged.where(keep).select(*cohorts.BEHAVIOR_COLUMNS)

    @cached_property
    def exposed(self) -> DataFrame:
        return cohorts.exposed(self.leak_free)

    @cached_property
    def summary(self) -> DataFrame:
        return stats.conversion_summary(self.exposed)

    # facts ------------------------------------------------------------
    @cached_property
    def facts(self) -> DataFrame:
        work_dir(self.spark)
        return cohorts.participant_facts(self.flat, self.orders)

    @cached_property
    def normalized_facts(self) -> DataFrame:
        """Normalised facts, checkpointed to the shared work folder.

        Every cleaning report starts from this table and joins it with keys
        derived from itself; materialising it once keeps those plans small
        and lets a lost executor resume from the checkpoint.
        """
        work_dir(self.spark)
        return quality.normalize_nulls(self.facts).checkpoint(eager=True)

    @cached_property
    def leak_free_facts(self) -> DataFrame:
        return cohorts.without_users(self.normalized_facts, self.leaked)

    @cached_property
    def clean(self) -> DataFrame:
        picked = quality.failed_attempt_ids(self.normalized_facts)
        from splitlens.operators.joins import anti_join_keep_nulls

        return anti_join_keep_nulls(self.leak_free_facts, picked, "transaction_id")

    # statistics -------------------------------------------------------
    def srm(self) -> DataFrame:
        """Sample-ratio check before and after leak removal, in one pass."""
        e = self.exp
        return stats.srm_check_flagged(self._behavior_flagged, e.control_group, e.treatment_group,
                                       e.control_share, e.alpha)

    def ztest(self) -> DataFrame:
        return stats.conversion_ztest(self.summary, self.exp.control_group, self.exp.treatment_group,
                                      self.exp.alpha)

    def lift(self) -> DataFrame:
        return stats.conversion_lift(self.summary, self.exp.control_group, self.exp.treatment_group)

    def verdict(self) -> DataFrame:
        from splitlens.plans.verdict import experiment_verdict

        return experiment_verdict(self)

    def with_window(self, start: dt.date, end: dt.date) -> "Study":
        return Study(self.tables, self.exp.with_window(start, end), materialize=self.materialize)

    def group_users(self, df: DataFrame) -> DataFrame:
        """Rows of ``df`` in the control or treatment group only."""
        return df.where(F.col("user_group").isin(self.exp.control_group, self.exp.treatment_group))
