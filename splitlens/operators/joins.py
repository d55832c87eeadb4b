"""Join helpers that keep NULL-keyed rows from piling up in one task.

Rows whose join key is NULL can never match, but a shuffle join still sends
all of them to the same partition. Participants without a purchase, for
example, reach the order join with a NULL transaction id and would all land
in a single task. These helpers give such rows a distinct stand-in key,
derived from a hash of the row, that starts with a NUL character and so can
never equal a real id; the rows then spread over all partitions and pass
through the join unmatched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SALT_PREFIX = "\u0000"


def spread_key(df: DataFrame, key: str) -> Column:
    """``key``, or for NULL keys a never-matching key unique to the row's content."""
    salt = F.concat(F.lit(_SALT_PREFIX), F.xxhash64(*[F.col(c) for c in df.columns]).cast("string"))
    return F.coalesce(F.col(key).cast("string"), salt)


def anti_join_keep_nulls(df: DataFrame, ids: DataFrame, key: str, id_col: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not listed in ``ids``; NULL keys stay."""
    id_col = id_col or key
    listed = ids.select(F.col(id_col).cast("string").alias("_id")).where(F.col("_id").isNotNull())
    keyed = df.withColumn("_join_key", spread_key(df, key))
    return keyed.join(listed, keyed["_join_key"] == listed["_id"], "left_anti").drop("_join_key")


def left_join_nullable_key(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON left_key = right_key.

    Left rows with a NULL key get NULL right columns. ``right`` should hold
    at most one row per key.
    """
    keyed = left.withColumn("_join_key", spread_key(left, left_key))
    return keyed.join(right, keyed["_join_key"] == F.col(right_key).cast("string"), "left").drop("_join_key")
