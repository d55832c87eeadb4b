"""Propensity and uplift models trained with Spark MLlib.

Features describe a user before the test window (activity counts in the
shards before it) and the device and traffic source of their first window
row. Nothing observed later in the window, such as purchases or cart adds,
enters the features, so the models predict rather than restate the label.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitlens.functions.columns import safe_ratio
from splitlens.sources.events import traffic_source_medium

NUMERIC_FEATURES = ["pre_events", "pre_views", "pre_carts", "pre_purchases", "pre_days", "pre_sessions", "pre_revenue"]
CATEGORICAL_FEATURES = ["category", "source_medium"]


def user_features(events: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row per user active in [start, end]: pre-window activity and first-row dimensions."""
    window = events.where(F.col("event_date").between(F.lit(start), F.lit(end)))
    before = events.where(F.col("event_date") < F.lit(start))
    first = window.groupBy("user_pseudo_id").agg(
        F.min(F.struct("event_timestamp", F.col("device.category").alias("category"),
                       traffic_source_medium().alias("source_medium"))).alias("_first"),
        F.max(
            ((F.col("event_name") == "purchase") & F.col("ecommerce.transaction_id").isNotNull()).cast("int")
        ).alias("label"),
    )
    pre = before.groupBy("user_pseudo_id").agg(
        F.count(F.lit(1)).alias("pre_events"),
        F.count_if(F.col("event_name") == "view_item").alias("pre_views"),
        F.count_if(F.col("event_name") == "add_to_cart").alias("pre_carts"),
        F.count_if(F.col("event_name") == "purchase").alias("pre_purchases"),
        F.count_distinct("event_date").alias("pre_days"),
        F.count_if(F.col("event_name") == "session_start").alias("pre_sessions"),
        F.sum(F.when(F.col("event_name") == "purchase", F.coalesce("ecommerce.purchase_revenue", F.lit(0.0)))).alias(
            "pre_revenue"
        ),
    )
    joined = first.where(F.col("user_pseudo_id").isNotNull()).join(pre, "user_pseudo_id", "left")
    return joined.select(
        "user_pseudo_id",
        F.col("label").cast("int").alias("label"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC_FEATURES],
        *[F.coalesce(F.col(f"_first.{c}"), F.lit("(missing)")).alias(c) for c in CATEGORICAL_FEATURES],
    )


def holdout_flag(user: F.Column, seed: int, share: float) -> F.Column:
    """A fixed, disjoint split: a user is held out when its hash falls below ``share``."""
    return F.pmod(F.xxhash64(F.lit(seed), user), F.lit(10000)) < F.lit(int(share * 10000))


def _pipeline(label: str = "label") -> Pipeline:
    # Hashing needs no list of all categories, which may grow with the data.
    hasher = FeatureHasher(inputCols=[f"log_{c}" for c in NUMERIC_FEATURES] + CATEGORICAL_FEATURES, outputCol="features", numFeatures=1 << 12)
    return Pipeline(stages=[hasher, LogisticRegression(labelCol=label, featuresCol="features", maxIter=50, regParam=0.01)])


def _with_logs(df: DataFrame) -> DataFrame:
    return df.withColumns({f"log_{c}": F.log1p(F.col(c)) for c in NUMERIC_FEATURES})


def purchase_propensity(features: DataFrame, seed: int = 11, holdout_share: float = 0.2) -> tuple[DataFrame, float | None]:
    """Scores in [0, 1] for every user and the AUC on held-out users.

    The model is fitted on training users only; the AUC is None when the
    holdout has no buyer or no non-buyer.
    """
    data = _with_logs(features).withColumn("in_holdout", holdout_flag(F.col("user_pseudo_id"), seed, holdout_share))
    model = _pipeline().fit(data.where(~F.col("in_holdout")).withColumn("label", F.col("label").cast("double")))
    scored = model.transform(data.withColumn("label", F.col("label").cast("double")))
    scored = scored.withColumn("score", vector_to_array("probability")[1])
    holdout = scored.where(F.col("in_holdout"))
    classes = holdout.agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("n")).first()
    auc = None
    if classes["p"] > 0 and classes["n"] > 0:
        auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(holdout)
    out = scored.select("user_pseudo_id", "score", F.col("label").cast("int").alias("label"), "in_holdout")
    return out, auc


def uplift_model(features: DataFrame, exposed_rows: DataFrame, control: str, treatment: str, holdout_share: float = 0.0, seed: int = 7) -> DataFrame:
    """Per-user predicted uplift of conversion: a model per group (T-learner).

    Each group's exposed users train a conversion model, except for those held out; every exposed user
    is scored by both, and the uplift is the treatment minus the control probability. A group without
    training users is taken to never convert.
    """
    users = exposed_rows.where(F.col("user_group").isin(control, treatment)).select(
        "user_pseudo_id", "user_group", (F.col("user_orders") > 0).cast("double").alias("converted")
    )
    held_out = holdout_flag(F.col("user_pseudo_id"), seed, holdout_share).alias("in_holdout")
    data = _with_logs(features.drop("label")).join(users, "user_pseudo_id", "inner").select("*", held_out).checkpoint()
    scored = data.select("user_pseudo_id", "user_group", "converted", "in_holdout", *[f"log_{c}" for c in NUMERIC_FEATURES], *CATEGORICAL_FEATURES)
    for name, group in (("p_control", control), ("p_treatment", treatment)):
        training = data.where((F.col("user_group") == group) & ~F.col("in_holdout"))
        if training.isEmpty():
            scored = scored.withColumn(name, F.lit(0.0))
            continue
        scored = _pipeline("converted").fit(training).transform(scored).withColumn(name, vector_to_array("probability")[1])
        scored = scored.drop("features", "rawPrediction", "probability", "prediction")
    return scored.select(
        "user_pseudo_id", "user_group", "p_control", "p_treatment",
        (F.col("p_treatment") - F.col("p_control")).alias("uplift"),
        F.col("converted").cast("int").alias("converted"), "in_holdout",
    )


def with_rank(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their place ``rank``, from 0, in the given order.

    Rows are sorted over all partitions; each partition ranks its own, after as many as lie in those before it.
    """
    dealt = rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row a partition
    ahead = dealt.groupBy("_part").agg(F.count("*").alias("_rows")).select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_ahead"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    return dealt.withColumn("rank", place).join(ahead, "_part").withColumn("rank", F.col("rank") + F.col("_ahead")).drop("_part", "_ahead")


def uplift_by_bin(scored: DataFrame, control: str, treatment: str, bins: int = 10) -> DataFrame:
    """Predicted against observed uplift of scored users, in ``bins`` of equal size from the highest prediction down."""
    ranked = with_rank(scored, F.desc("uplift"), F.col("user_pseudo_id"))
    number = F.floor(F.col("rank") * bins / F.lit(max(scored.count(), 1))).cast("int") + 1
    counts = []
    for name, group in (("control", control), ("treatment", treatment)):
        of_group = F.col("user_group") == group
        counts += [F.count_if(of_group).alias(f"{name}_users"), F.count_if(of_group & (F.col("converted") == 1)).alias(f"{name}_converted")]
    rate = lambda name: safe_ratio(F.col(f"{name}_converted"), F.col(f"{name}_users"))
    binned = ranked.groupBy(number.alias("bin")).agg(*counts, F.avg("uplift").alias("predicted_uplift"))
    return binned.withColumn("observed_uplift", rate("treatment") - rate("control")).orderBy("bin")
