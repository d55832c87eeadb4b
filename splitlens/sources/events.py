"""Web-analytics events: declared nested schema, shard-range scan, flattening.

Events are exported as daily shards (``event_date``). A scan always selects
shards by date, never by event time, so on a table partitioned by
``event_date`` Spark prunes whole folders and on plain files the date filter
is pushed into the Parquet reader.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from splitlens.functions.columns import event_time, kv_int, kv_string, source_medium

_KV = T.ArrayType(
    T.StructType(
        [
            T.StructField("key", T.StringType()),
            T.StructField(
                "value",
                T.StructType(
                    [
                        T.StructField("string_value", T.StringType()),
                        T.StructField("int_value", T.LongType()),
                    ]
                ),
            ),
        ]
    )
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("user_properties", _KV),
        T.StructField("event_params", _KV),
        T.StructField(
            "ecommerce",
            T.StructType(
                [
                    T.StructField("transaction_id", T.StringType()),
                    T.StructField("purchase_revenue", T.DoubleType()),
                ]
            ),
        ),
        T.StructField("device", T.StructType([T.StructField("category", T.StringType())])),
        T.StructField("geo", T.StructType([T.StructField("city", T.StringType())])),
        T.StructField(
            "session_traffic_source_last_click",
            T.StructType(
                [
                    T.StructField(
                        "manual_campaign",
                        T.StructType(
                            [
                                T.StructField("source", T.StringType()),
                                T.StructField("medium", T.StringType()),
                            ]
                        ),
                    )
                ]
            ),
        ),
    ]
)

EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

FLAT_COLUMNS = [
    "event_date",
    "event_time",
    "event_name",
    "user_pseudo_id",
    "user_group",
    "session_number",
    "transaction_id",
    "purchase_revenue",
    "category",
    "city",
    "source_medium",
]


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """All event shards at ``path`` with the declared nested schema."""
    return spark.read.schema(EVENT_SCHEMA).parquet(path)


def in_shards(events: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Rows of the shards from ``start`` to ``end`` inclusive (open ends allowed)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("event_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("event_date") <= F.lit(end))
    return events.where(cond)


def group_of(property_key: str | Column) -> Column:
    """The test group: string value of the first entry with the property key."""
    return kv_string("user_properties", property_key)


def session_number() -> Column:
    return kv_int("event_params", "ga_session_number")


def traffic_source_medium() -> Column:
    mc = F.col("session_traffic_source_last_click.manual_campaign")
    return source_medium(mc["source"], mc["medium"])


def flatten(events: DataFrame, property_key: str | Column, extra: dict[str, Column] | None = None) -> DataFrame:
    """The flat event columns every report reads; text is copied unchanged.

    ``extra`` adds further named columns computed from the raw event.
    """
    extra_cols = [c.alias(name) for name, c in (extra or {}).items()]
    return events.select(
        "event_date",
        event_time().alias("event_time"),
        "event_name",
        "user_pseudo_id",
        group_of(property_key).alias("user_group"),
        session_number().alias("session_number"),
        F.col("ecommerce.transaction_id").alias("transaction_id"),
        F.col("ecommerce.purchase_revenue").alias("purchase_revenue"),
        F.col("device.category").alias("category"),
        F.col("geo.city").alias("city"),
        traffic_source_medium().alias("source_medium"),
        *extra_cols,
    )


def scan_event_shards(
    spark: SparkSession, path: str, property_key: str, start: dt.date, end: dt.date
) -> DataFrame:
    """Flat events of the shards in ``[start, end]``; exact copies stay."""
    return flatten(in_shards(read_events(spark, path), start, end), property_key)
