"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.sources.orders import document, json_text


def order_baskets(orders: DataFrame) -> DataFrame:
    """The distinct skus of each order document (raw_content), in code point order; orders without any are left out."""
    products = F.try_variant_get(document("raw_content"), "$.products", "array<variant>")
    skus = F.array_compact(F.transform(products, lambda p: json_text(p, "$.sku")))
    return orders.select(F.array_sort(F.array_distinct(skus)).alias("skus")).where(F.size("skus") > 0)


def products_bought_together(orders: DataFrame) -> DataFrame:
    """Each pair of products that some order holds both of, with support and lift.

    Pairs are made within each order's own list and counted before any shuffle, so a popular
    product is spread over all tasks.
    """
    baskets = order_baskets(orders).checkpoint()
    total = F.lit(baskets.count()).cast("double")
    later = lambda a, i: F.transform(F.slice("skus", i + 2, F.size("skus")), lambda b: F.struct(a.alias("sku_a"), b.alias("sku_b")))
    pairs = baskets.select(F.explode(F.flatten(F.transform("skus", later))).alias("pair")).groupBy("pair.sku_a", "pair.sku_b")
    pairs = pairs.agg(F.count("*").alias("orders_together"))
    single = baskets.select(F.explode("skus").alias("sku")).groupBy("sku").agg(F.count("*").alias("orders"))
    pairs = pairs.join(single.toDF("sku_a", "orders_a"), "sku_a").join(single.toDF("sku_b", "orders_b"), "sku_b")
    return pairs.select(
        "sku_a", "sku_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together") / total).alias("support"),
        (F.col("orders_together") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )
