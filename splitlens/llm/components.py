"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.session import work_dir


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(id, component_id): each id of ``links`` (a, b) with the smallest id it can reach.

    Alternates two steps until nothing changes: every id hands the smallest id
    around it to its larger neighbours, then to itself and its smaller ones.
    Links turn into stars around the smallest ids, in a number of rounds near
    the logarithm of the longest chain. A step is one aggregation that combines
    before its shuffle and one join, so an id with very many links is never
    gathered in one place. ``max_rounds`` only guards against an endless loop:
    running out of rounds is an error.
    """
    work_dir(links.sparkSession)
    down = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    down = down.distinct().checkpoint()
    content = lambda x: x.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    was = content(down)
    for _ in range(max_rounds):
        least = down.select(F.explode(F.array("u", "v")).alias("x"), "v").groupBy("x").agg(F.min("v").alias("m"))
        down_next = down.join(least.withColumnRenamed("x", "v"), "v").select("u", F.col("m").alias("v")).distinct()
        least = down_next.groupBy("u").agg(F.min("v").alias("m"))
        down = (
            down_next.join(least, "u")
            .select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
            .where("u <> v")
            .distinct()
            .checkpoint()
        )
        # Stars stay as they are, so equal contents mean the end.
        was, before = content(down), was
        if was == before:
            stars = down.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
            return stars.union(stars.select("component_id", "component_id").distinct())
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")
