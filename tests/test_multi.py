"""Jobs over several reports or experiments equal their single runs."""

from __future__ import annotations

from pyspark.sql import functions as F

from splitlens.plans import jobs, store_jobs, suite
from splitlens.plans.verdict import VERDICT_COLUMNS
from tests.conftest import data_dir, normalize_rows


def test_all_verdicts_equal_separate_runs(spark):
    d = data_dir("sf0.01")
    together = suite.all_experiment_verdicts(spark, d)
    keys = [r[0] for r in together.select("experiment_key").distinct().collect()]
    assert sorted(keys) == ["checkout_layout", "delivery_banner"]
    for key in keys:
        mine = together.where(F.col("experiment_key") == key).select(*VERDICT_COLUMNS).collect()
        alone = jobs.experiment_verdict(spark, d, key).collect()
        assert normalize_rows(mine) == normalize_rows(alone)


def test_report_suite_manifest_counts(spark, tmp_path):
    d = data_dir("sf0.01")
    manifest = {r.report: r.rows for r in suite.report_suite_job(spark, d, str(tmp_path / "out")).collect()}
    assert len(manifest) == 16
    assert manifest["current_orders"] == jobs.current_orders(spark, d).count()
    assert manifest["participant_facts"] == jobs.participant_facts(spark, d).count()
    assert manifest["experiment_verdict"] == 2
    again = {r.report: r.rows for r in suite.report_suite_job(spark, d, str(tmp_path / "out")).collect()}
    assert again == manifest


def test_overlap_counts_each_user_once_per_pair(spark):
    d = data_dir("sf0.01")
    overlap = suite.experiment_overlap(spark, d).collect()
    assert {(r.experiment_a, r.experiment_b) for r in overlap} == {("checkout_layout", "delivery_banner")}
    assert all(r.group_a is not None or r.group_b is not None for r in overlap)


def test_cross_device_leaks_are_consistent(spark):
    d = data_dir("sf0.01")
    comps = store_jobs.identity_components(spark, d)
    rows = comps.collect()
    by_person = {}
    for r in rows:
        by_person.setdefault(r.person_id, []).append(r)
    for person, members in by_person.items():
        assert person == min(m.user_pseudo_id for m in members)
        assert {m.cookies for m in members} == {len(members)}
    for leak in store_jobs.cross_device_leaks(spark, d).collect():
        assert leak.control_cookies >= 1 and leak.treatment_cookies >= 1
        assert leak.control_cookies + leak.treatment_cookies <= 2 * leak.cookies
