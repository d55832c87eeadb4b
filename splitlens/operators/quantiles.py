"""Exact medians without gathering a group in one task.

The median of an integer column is found by narrowing a value range in a
few passes. Each pass counts values per bucket (65,536 buckets per group and
target rank, aggregated map-side), keeps the bucket that holds the target
rank and refines it. Three passes resolve any range up to 2**48, e.g. every
microsecond difference within nine years, so the exact answer comes out of
bounded per-group state instead of a sort of the whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 65536
PASSES = 3


def exact_median(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per ``keys``: the median of the non-null bigint ``value`` (mean of the
    two middle values for an even count), as double; groups with no value
    are absent."""
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("bigint").alias("_v"))
    stats = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    )
    width0 = F.greatest(F.lit(1), F.ceil((F.col("_hi") - F.col("_lo") + 1) / F.lit(float(BUCKETS))))
    # Two target ranks per group (equal for odd counts), 1-based.
    targets = stats.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("_t"), F.floor((F.col("_n") + 1) / 2).alias("_rank")),
                F.struct(F.lit(1).alias("_t"), (F.floor(F.col("_n") / 2) + 1).alias("_rank")),
            )
        ).alias("_target"),
        F.col("_lo"),
        width0.cast("bigint").alias("_w"),
    ).select(*keys, "_target._t", "_target._rank", "_lo", "_w")
    for _ in range(PASSES):
        targets = _refine(vals, targets, keys)
    medians = targets.groupBy(*keys).agg(F.avg(F.col("_lo").cast("double")).alias("median"))
    return medians


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL matches NULL (NULL is a group too)."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def _refine(vals: DataFrame, targets: DataFrame, keys: list[str]) -> DataFrame:
    joined = _join_null_safe(vals, targets, keys).where(
        (F.col("_v") >= F.col("_lo")) & (F.col("_v") < F.col("_lo") + F.col("_w") * F.lit(BUCKETS))
    )
    counts = joined.groupBy(*keys, "_t", "_rank", "_lo", "_w", F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")).alias("_b")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    # At most BUCKETS rows per (group, target): a bounded window.
    w = Window.partitionBy(*keys, "_t").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_cum", F.sum("_c").over(w))
    hit = cum.where((F.col("_cum") - F.col("_c") < F.col("_rank")) & (F.col("_rank") <= F.col("_cum")))
    new_w = F.greatest(F.lit(1), F.ceil(F.col("_w") / F.lit(float(BUCKETS)))).cast("bigint")
    return hit.select(
        *keys,
        "_t",
        (F.col("_rank") - (F.col("_cum") - F.col("_c"))).alias("_rank"),
        (F.col("_lo") + F.col("_b") * F.col("_w")).alias("_lo"),
        F.when(F.col("_w") == 1, F.lit(1).cast("bigint")).otherwise(new_w).alias("_w"),
    )
