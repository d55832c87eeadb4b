"""Propensity and uplift models: valid scores, a disjoint fixed split and
held-out accuracy on the larger sample."""

from __future__ import annotations

from pyspark.sql import functions as F

from splitlens.plans import model_jobs
from tests.conftest import data_dir


def test_propensity_holdout_auc(spark, tmp_path):
    scores, auc = model_jobs.propensity_scores(spark, data_dir("sf0.1"), out_dir=str(tmp_path / "m"))
    stats = scores.agg(
        F.min("score").alias("lo"), F.max("score").alias("hi"), F.count(F.lit(1)).alias("n"),
        F.count_distinct("user_pseudo_id").alias("users"),
        F.sum(F.when(F.col("in_holdout"), F.col("label"))).alias("buyers"),
        F.avg(F.col("in_holdout").cast("double")).alias("share"),
    ).first()
    assert 0.0 <= stats.lo and stats.hi <= 1.0
    assert stats.n == stats.users
    assert 0.15 < stats.share < 0.25
    if stats.buyers >= 50:
        assert auc >= 0.55


def test_uplift_is_difference_of_group_models(spark):
    out = model_jobs.heterogeneous_effect_model(spark, data_dir("sf0.01"))
    rows = out.collect()
    assert rows
    for r in rows[:50]:
        assert abs(r.uplift - (r.p_treatment - r.p_control)) < 1e-12
        assert 0 <= r.p_control <= 1 and 0 <= r.p_treatment <= 1
