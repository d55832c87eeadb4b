"""The whole nightly run: merge the newest CRM fetch, then rebuild every report of every experiment.

A run has a folder of its own. Each table in it is one step: the merged order store, then the reports. A run
that was stopped is started again with the same folder and goes on with the first unfinished
step; a finished run only reads its row counts.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from splitlens.config import load_all_experiments
from splitlens.plans.study import Tables
from splitlens.plans.suite import shared_flat_events, study_from_shared, suite_reports
from splitlens.session import scratch_path
from splitlens.sources import store
from splitlens.sources.steps import finished, write_once

MANIFEST = "experiment_key string, report string, rows bigint"


class RefreshedTables(Tables):
    """The shop's tables, with order versions from the merged store."""

    def __init__(self, spark: SparkSession, data_dir: str, store_path: str):
        super().__init__(spark, data_dir)
        self.store_path = store_path

    def versions(self) -> DataFrame:
        return store.read_store(self.spark, self.store_path)


def refresh(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    """Run or finish the night in ``run_dir``; returns the rows of every report.

    The store lies in ``<run_dir>/order_store``, partitioned by sync date, and each report in
    ``<run_dir>/reports/<experiment>/<report>``.
    """
    source = Tables(spark, data_dir)
    store_path = f"{run_dir}/order_store"
    write_once(spark, store_path, lambda: store.merged_versions(source.versions(), source.pull()), "sync_date")
    tables = RefreshedTables(spark, data_dir, store_path)
    experiments = load_all_experiments(tables.experiments())
    folders = {e.key: f"{run_dir}/reports/{quote(e.key, safe='')}" for e in experiments}
    manifest = lambda key: f"{folders[key]}/manifest"
    open_ones = [k for k, e in enumerate(experiments) if not finished(spark, manifest(e.key))]
    shared = shared_flat_events(tables, experiments) if open_ones else None
    for k in open_ones:
        key = experiments[k].key
        rows = []
        for name, report in suite_reports(study_from_shared(tables, shared, experiments, k, materialize=True)).items():
            rows.append((key, name, write_once(spark, f"{folders[key]}/{name}", lambda report=report: report).count()))
        write_once(spark, manifest(key), lambda rows=rows: spark.createDataFrame(rows, MANIFEST).coalesce(1))
    if not experiments:
        return spark.createDataFrame([], MANIFEST)
    return spark.read.schema(MANIFEST).parquet(*(manifest(e.key) for e in experiments))


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """One night from start to end, in a new folder under the shared work folder."""
    return refresh(spark, data_dir, scratch_path(spark, "nightly"))
