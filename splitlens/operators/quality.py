"""Data-quality checks and cleaning of the participant fact table.

Repeated-key checks count rows per key with an aggregation (combined
map-side) and join the keys back, instead of a window over the key: a
window would sort every row of one heavy cookie inside a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from splitlens.config import CANCELLED_STATUS, RECEIVED_STATUS
from splitlens.functions.columns import normalize_text
from splitlens.operators.joins import anti_join_keep_nulls


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Strip white space of every string column, turn missing spellings and
    NaN doubles into NULL. Idempotent."""
    changes = {}
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            changes[field.name] = normalize_text(F.col(field.name))
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.col(field.name)
            changes[field.name] = F.when(~F.isnan(c), c)
    return df.withColumns(changes)


def column_profile(df: DataFrame) -> DataFrame:
    """Type, non-null count and null count of every column, one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(df.schema.fields)
    ]
    totals = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null"),
            (F.col("_rows") - F.col(f"_nn{i}")).alias("nulls"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return totals.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-null values of ``key`` found in at least two rows."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .select(key)
    )


def rows_with_repeated_key(df: DataFrame, key: str) -> DataFrame:
    """All rows whose non-null ``key`` occurs in two or more rows, by key."""
    return (
        df.where(F.col(key).isNotNull())
        .join(repeated_keys(df, key), key, "left_semi")
        .select(*df.columns)
        .orderBy(F.asc_nulls_last(key))
    )


def surplus(df: DataFrame, name: str) -> DataFrame:
    """Rows beyond one per user; NULL users count as one value."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        (
            F.count_distinct("user_pseudo_id")
            + F.when(F.count_if(F.col("user_pseudo_id").isNull()) > 0, 1).otherwise(0)
        ).alias("distinct_users"),
    ).select(
        F.lit(name).alias("dataset"),
        "rows",
        F.col("distinct_users").cast("bigint").alias("distinct_users"),
        (F.col("rows") - F.col("distinct_users")).cast("bigint").alias("surplus"),
    )


def order_count_check(exposed_rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Orders from exposed behaviour next to distinct fact transactions."""
    left = exposed_rows.agg(F.coalesce(F.sum("user_orders"), F.lit(0)).cast("bigint").alias("exposed_orders"))
    right = facts.agg(F.count_distinct("transaction_id").alias("fact_transactions"))
    from splitlens.operators.stats import attach_one_row

    return attach_one_row(left, right).select(
        "exposed_orders",
        "fact_transactions",
        (F.col("fact_transactions") - F.col("exposed_orders")).alias("difference"),
    )


def duplicate_user_statuses(facts: DataFrame) -> DataFrame:
    """Status frequencies among the rows of users with two or more rows."""
    rows = facts.where(F.col("user_pseudo_id").isNotNull()).join(
        repeated_keys(facts, "user_pseudo_id"), "user_pseudo_id", "left_semi"
    )
    return (
        rows.groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.desc("rows"), F.asc_nulls_last("order_status"))
    )


def failed_attempt_ids(facts: DataFrame) -> DataFrame:
    """Transaction ids of failed checkout attempts.

    Groups are (user, first session); rows with a NULL session start are in
    no group. From a group of two or more rows with a received and a
    cancelled order, every cancelled id is picked. From a group of two or
    more rows that are all cancelled, every id but the newest row's (by
    purchase time, NULL oldest, ties to the greatest id) is picked; a newest
    id that appears on two rows of the group is picked as well.
    """
    grouped = facts.where(F.col("session_start").isNotNull())
    is_r = F.col("order_status") == F.lit(RECEIVED_STATUS)
    is_c = F.col("order_status") == F.lit(CANCELLED_STATUS)
    keys = ["user_pseudo_id", "session_start"]
    groups = grouped.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(is_r).alias("_r"),
        F.count_if(is_c).alias("_c"),
        F.max(F.struct(F.col("purchase_time"), F.col("transaction_id"))).alias("_newest"),
    ).where((F.col("_n") >= 2) & (F.col("_c") >= 1) & ((F.col("_r") >= 1) | (F.col("_c") == F.col("_n"))))
    per_id = grouped.groupBy(*keys, "transaction_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(is_c).alias("_crows")
    )
    joined = per_id.join(groups, keys, "inner")
    mixed = (F.col("_r") >= 1) & (F.col("_crows") >= 1)
    all_cancelled = (F.col("_c") == F.col("_n")) & (
        (F.col("transaction_id") != F.col("_newest.transaction_id"))
        | F.col("_newest.transaction_id").isNull()
        | (F.col("_rows") >= 2)
    )
    return (
        joined.where(F.col("transaction_id").isNotNull() & (mixed | all_cancelled))
        .select("transaction_id")
        .distinct()
    )


def resolve_session_orders(facts: DataFrame) -> DataFrame:
    """Fact rows without failed checkout attempts; NULL ids always stay."""
    return anti_join_keep_nulls(facts, failed_attempt_ids(facts), "transaction_id")


def city_value_counts(flat: DataFrame) -> DataFrame:
    """Events and users per normalised city value, NULL included."""
    return (
        flat.groupBy(normalize_text(F.col("city")).alias("city"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_pseudo_id").alias("users"))
        .orderBy(F.desc("events"), F.asc_nulls_last("city"))
    )
