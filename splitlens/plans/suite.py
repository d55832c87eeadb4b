"""Multi-report and multi-experiment jobs.

The window's events are read once, flattened, and written to the shared
work folder with ``checkpoint()``; every report of the run is then derived
from that one copy. Its lineage no longer reaches back to the raw shards,
so a lost executor recomputes from the checkpoint, not from the source.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from splitlens.config import Experiment
from splitlens.operators import cohorts, experiment_pairs, orders as order_ops, quality, reports, stats
from splitlens.operators.cohorts import FACT_COLUMNS
from splitlens.plans.study import DEFAULT_EXPERIMENT, Study, Tables
from splitlens.plans import verdict
from splitlens.plans.verdict import experiment_verdict
from splitlens.session import scratch_path, work_dir
from splitlens.sources import store
from splitlens.sources.events import FLAT_COLUMNS, flatten, group_of


# Reports written at the same time by the suite.
REPORT_WRITERS = 4


def shared_flat_events(tables: Tables, experiments: list[Experiment]) -> DataFrame:
    """Flat events of all the experiments' windows, one group column per
    experiment (``group_0``, ``group_1``, ...), read once and checkpointed."""
    work_dir(tables.spark)
    cond = None
    for e in experiments:
        c = F.col("event_date").between(F.lit(e.start_date), F.lit(e.end_date))
        cond = c if cond is None else cond | c
    groups = {f"group_{i}": group_of(e.property_key) for i, e in enumerate(experiments)}
    flat = flatten(tables.events().where(cond), experiments[0].property_key, groups).drop("user_group")
    return flat.checkpoint(eager=True)


def study_from_shared(tables: Tables, shared: DataFrame, experiments: list[Experiment], i: int,
                      materialize: bool = False) -> Study:
    e = experiments[i]
    flat = (
        shared.where(F.col("event_date").between(F.lit(e.start_date), F.lit(e.end_date)))
        .withColumn("user_group", F.col(f"group_{i}"))
        .select(*FLAT_COLUMNS)
    )
    return Study(tables, e, flat=flat, materialize=materialize)


def all_experiment_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The end-to-end verdict of every configured experiment, from one read of the shards.

    Each event meets the tests that run on its day, and users are summed up per test: one
    plan, whatever the number of tests.
    """
    tables = Tables(spark, data_dir)
    return verdict.all_verdicts(tables.events(), tables.experiments())


def experiment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants of every pair of experiments, cross-tabulated by group."""
    tables = Tables(spark, data_dir)
    work_dir(spark)
    return experiment_pairs.experiment_overlap(tables.events(), tables.experiments())


def experiment_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pair of experiments that ran at the same time, whether one changed the other's effect on conversion."""
    tables = Tables(spark, data_dir)
    return experiment_pairs.experiment_interactions(tables.events(), tables.experiments())


def clean_transactions_job(spark: SparkSession, data_dir: str, out_dir: str,
                           experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """The whole cleaning job, written to ``out_dir``.

    Writes ``clean`` (the clean participant transactions) and the side
    outputs ``missing_in_crm``, ``tracking_gap``, ``duplicate_transactions``
    and ``negative_margin_orders``; the negative-margin orders are only
    reported, never removed. Returns the clean table as written.
    """
    s = Study.open(spark, data_dir, experiment, materialize=True)
    outputs = {
        "clean": s.clean.select(*FACT_COLUMNS),
        "missing_in_crm": reports.missing_in_crm(s.purchases, s.orders),
        "tracking_gap": order_ops.tracking_gap(s.orders, s.flat),
        "duplicate_transactions": quality.rows_with_repeated_key(s.normalized_facts, "transaction_id"),
        "negative_margin_orders": order_ops.negative_margin_orders(s.orders),
    }
    for name, df in outputs.items():
        store.write_table(df, f"{out_dir}/{name}")
    return spark.read.parquet(f"{out_dir}/clean")


def clean_transactions(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Clean participant transactions, written with their side outputs."""
    return clean_transactions_job(spark, data_dir, scratch_path(spark, "clean_transactions"), experiment)


def suite_reports(study: Study) -> dict[str, DataFrame]:
    """Every report of one test, by name."""
    s = study
    e = s.exp
    return {
        "current_orders": s.orders,
        "matched_transactions": cohorts.matched_transactions(s.flat, s.orders),
        "unit_economics": reports.unit_economics(s.flat, s.orders),
        "price_distribution": reports.price_distribution(s.flat),
        "user_behavior": s.behavior,
        "funnel_report": reports.funnel_report(s.behavior),
        "revenue_metrics": reports.revenue_metrics(s.flat, s.assigned),
        "order_versions": s.order_versions(),
        "participant_facts": s.facts,
        "conversion_summary": s.summary,
        "itt_vs_exposed": stats.itt_vs_exposed(s.leak_free, s.exposed),
        "srm_check": s.srm(),
        "conversion_ztest": s.ztest(),
        "conversion_lift": s.lift(),
        "experiment_verdict": experiment_verdict(s),
        "clean_transactions": s.clean.select(*FACT_COLUMNS),
    }


def report_suite_job(spark: SparkSession, data_dir: str, out_dir: str,
                     experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Build and write every report of a test, one folder each, plus a manifest.

    Each report replaces its folder whole: Spark commits the files only when
    the write succeeds, so a stopped run leaves no half-written report. The
    manifest (report, rows) is written last.
    """
    tables = Tables(spark, data_dir)
    exp = tables.experiment(experiment)
    shared = shared_flat_events(tables, [exp])
    study = study_from_shared(tables, shared, [exp], 0, materialize=True)
    def write(item):
        name, df = item
        path = f"{out_dir}/{name}"
        store.write_table(df, path)
        return name, spark.read.parquet(path).count()

    # Reports are independent Spark jobs; submitting a few at once keeps
    # the executors busy while small jobs schedule.
    with ThreadPoolExecutor(max_workers=REPORT_WRITERS) as pool:
        counts = list(pool.map(write, suite_reports(study).items()))
    schema = T.StructType([T.StructField("report", T.StringType()), T.StructField("rows", T.LongType())])
    manifest = spark.createDataFrame(counts, schema)
    store.write_table(manifest.coalesce(1), f"{out_dir}/_manifest")
    return spark.read.schema(schema).parquet(f"{out_dir}/_manifest")


def report_suite(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Every report of a test written to its own folder; returns the manifest."""
    return report_suite_job(spark, data_dir, scratch_path(spark, "report_suite"), experiment)
