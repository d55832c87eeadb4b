"""Model jobs: purchase propensity and treatment uplift per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from splitlens.operators import models
from splitlens.plans.study import DEFAULT_EXPERIMENT, Study
from splitlens.session import scratch_path, work_dir
from splitlens.sources.store import write_table


def propensity_scores(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT,
                      out_dir: str | None = None) -> tuple[DataFrame, float | None]:
    """Scores of every user active in the window, and the holdout AUC.

    Scores and the AUC are written to ``out_dir`` (a fresh folder under the
    shared work folder by default).
    """
    s = Study.open(spark, data_dir, experiment)
    feats = models.user_features(s.tables.events(), s.exp.start_date, s.exp.end_date)
    scores, auc = models.purchase_propensity(feats)
    out_dir = out_dir or scratch_path(spark, "purchase_propensity")
    write_table(scores, f"{out_dir}/scores")
    schema = T.StructType([T.StructField("metric", T.StringType()), T.StructField("value", T.DoubleType())])
    write_table(spark.createDataFrame([("holdout_auc", auc)], schema), f"{out_dir}/metrics")
    return spark.read.parquet(f"{out_dir}/scores"), auc


def purchase_propensity(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Each active user's modelled chance to buy in the window."""
    return propensity_scores(spark, data_dir, experiment)[0]


def _scored_users(spark: SparkSession, data_dir: str, experiment: str, holdout_share: float) -> tuple[Study, DataFrame]:
    s = Study.open(spark, data_dir, experiment)
    work_dir(spark)
    feats = models.user_features(s.tables.events(), s.exp.start_date, s.exp.end_date)
    return s, models.uplift_model(feats, s.exposed, s.exp.control_group, s.exp.treatment_group, holdout_share)


def heterogeneous_effect_model(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Per exposed user: predicted conversion under each group and the uplift."""
    return _scored_users(spark, data_dir, experiment, 0.0)[1].drop("in_holdout")


def uplift_model_holdout(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Predicted against observed uplift of users that the model was not trained on, by tenth."""
    s, scored = _scored_users(spark, data_dir, experiment, 0.2)
    return models.uplift_by_bin(scored.where("in_holdout").checkpoint(), s.exp.control_group, s.exp.treatment_group)
