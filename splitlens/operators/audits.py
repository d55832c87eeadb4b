"""Event-stream audits: late shards, heavy cookies, tagging gaps, purchase
anomalies, landing pages and inactivity sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitlens.functions.columns import event_time, kv_string, has_key, local_date, strip_whitespace
from splitlens.operators.stats import attach_one_row


def with_local_date(events: DataFrame, tz: str) -> DataFrame:
    return events.withColumn("local_date", local_date("event_timestamp", tz))


def late_events(events: DataFrame, tz: str) -> DataFrame:
    """Rows exported into a shard after the local date of their event time."""
    rows = with_local_date(events, tz)
    return rows.where(F.col("event_date") > F.col("local_date")).select(
        "user_pseudo_id",
        "event_name",
        event_time().alias("event_time"),
        "local_date",
        "event_date",
        F.datediff("event_date", "local_date").alias("days_late"),
    )


def shard_lateness_profile(events: DataFrame, tz: str) -> DataFrame:
    rows = with_local_date(events, tz)
    return rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("local_date") == F.col("event_date")).alias("on_time"),
        F.count_if(F.col("local_date") < F.col("event_date")).alias("late"),
        F.count_if(F.col("local_date") > F.col("event_date")).alias("early"),
        F.count_distinct("user_pseudo_id").alias("distinct_users"),
    ).select(
        "event_date", "rows", "on_time", "late", "early",
        (F.col("late") / F.col("rows")).alias("late_share"),
        "distinct_users",
    )


def approx_daily_users(events: DataFrame, tz: str, rsd: float = 0.01) -> DataFrame:
    """Exact event counts and HyperLogLog++ distinct users per local day and name.

    The sketch is insensitive to how often a cookie repeats, so one very
    active device cannot distort other rows.
    """
    rows = with_local_date(events, tz)
    return rows.groupBy("local_date", "event_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_pseudo_id", rsd).alias("users_estimate"),
    )


def purchase_event_anomalies(flat: DataFrame) -> DataFrame:
    """Purchase rows that lack an id or revenue, carry none, or fire again."""
    rows = flat.where(F.col("event_name") == "purchase")
    no_id = F.col("transaction_id").isNull() | (strip_whitespace(F.col("transaction_id")) == "")
    with_id = rows.where(~no_id)
    # Windows are per (user, transaction): a purchase fires only a few times.
    w = Window.partitionBy("user_pseudo_id", "transaction_id").orderBy(
        F.asc("event_time"), F.desc_nulls_last("purchase_revenue")
    )
    ranked = with_id.withColumn("_rn", F.row_number().over(w)).unionByName(
        rows.where(no_id).withColumn("_rn", F.lit(1))
    )
    reason = (
        F.when(no_id, "missing_transaction")
        .when(F.col("purchase_revenue").isNull(), "missing_revenue")
        .when(F.col("purchase_revenue") <= 0, "zero_revenue")
        .when(F.col("_rn") > 1, "repeat_fire")
    )
    return ranked.select(
        "user_pseudo_id", "transaction_id", "event_time", "purchase_revenue", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def conflicting_group_events(window_events: DataFrame, property_key: str) -> DataFrame:
    """Events carrying the group property twice or more with differing values."""
    entries = F.filter("user_properties", lambda e: e["key"] == F.lit(property_key))
    values = F.transform(entries, lambda e: e["value"]["string_value"])
    rows = window_events.select(
        "user_pseudo_id", "event_name", event_time().alias("event_time"), values.alias("group_values")
    )
    return rows.where((F.size("group_values") >= 2) & (F.size(F.array_distinct("group_values")) > 1))


def heaviest_users(flat: DataFrame, top: int = 20) -> DataFrame:
    """The cookies with the most rows in the window, ties at the cut kept.

    ``rank`` over the per-user counts with a ``rank <= top`` filter lets
    Spark keep only a top-k per partition before the single final sort.
    """
    per_user = flat.groupBy("user_pseudo_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_date").alias("active_days"),
        F.count_distinct("user_group").alias("groups"),
    )
    ranked = per_user.withColumn("rank", F.rank().over(Window.orderBy(F.desc("events")))).where(
        F.col("rank") <= top
    )
    total = flat.agg(F.count(F.lit(1)).alias("_all"))
    return attach_one_row(ranked, total).select(
        "user_pseudo_id", "events", "active_days", "groups",
        (F.col("events") / F.col("_all")).alias("share"),
        F.col("rank").cast("int").alias("rank"),
    )


def landing_path(page_location: F.Column) -> F.Column:
    """The page location cut before its first '?' or '#'."""
    return F.regexp_extract(page_location, r"^[^?#]*", 0)


def top_landing_pages(window_events: DataFrame, property_key: str, top: int = 10) -> DataFrame:
    """The most frequent landing paths of tagged session starts per group."""
    rows = window_events.where(F.col("event_name") == "session_start").select(
        kv_string("user_properties", property_key).alias("user_group"),
        "user_pseudo_id",
        F.when(
            kv_string("event_params", "page_location").isNotNull(),
            landing_path(kv_string("event_params", "page_location")),
        ).alias("page_path"),
    ).where(F.col("user_group").isNotNull())
    per_path = rows.groupBy("user_group", "page_path").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_pseudo_id").alias("users")
    )
    w = Window.partitionBy("user_group").orderBy(F.desc("sessions"))
    return per_path.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= top)


def group_property_coverage(window_events: DataFrame, assigned: DataFrame, property_key: str) -> DataFrame:
    """Share of participants' events tagged with the group property."""
    per_user = window_events.groupBy("user_pseudo_id", "event_name").agg(
        F.count(F.lit(1)).alias("_events"),
        F.count_if(has_key("user_properties", property_key)).alias("_tagged"),
    )
    joined = per_user.join(assigned, "user_pseudo_id", "inner")
    return joined.groupBy("user_group", "event_name").agg(
        F.sum("_events").cast("bigint").alias("events"),
        F.sum("_tagged").cast("bigint").alias("tagged"),
        F.count_distinct("user_pseudo_id").alias("users"),
    ).select(
        "user_group", "event_name", "events", "tagged",
        (F.col("tagged") / F.col("events")).alias("tagged_share"),
        "users",
    )


# Inactivity that closes a session: 30 minutes, in microseconds.
SESSION_GAP_MICROS = 30 * 60 * 1_000_000
# Width of the time chunks a user's events are split into: one hour.
CHUNK_MICROS = 60 * 60 * 1_000_000


def sessionize_by_inactivity(window_events: DataFrame, gap: int = SESSION_GAP_MICROS,
                             chunk: int = CHUNK_MICROS) -> DataFrame:
    """Sessions rebuilt from event times: a new one after ``gap`` of silence.

    A user's events are cut into hourly chunks, so even a cookie that
    produces a large share of all rows is spread over many tasks. Each chunk
    learns the last event time of the user's previous non-empty chunk from a
    small per-chunk summary; session numbers are then offsets of per-chunk
    start counts plus running counts inside each chunk.
    """
    rows = window_events.select(
        "user_pseudo_id",
        "event_timestamp",
        "event_name",
        F.col("ecommerce.transaction_id").alias("transaction_id"),
        F.floor(F.col("event_timestamp") / F.lit(chunk)).alias("_chunk"),
    )
    summary = rows.groupBy("user_pseudo_id", "_chunk").agg(F.max("event_timestamp").alias("_last"))
    by_chunk = Window.partitionBy("user_pseudo_id").orderBy("_chunk")
    summary = summary.withColumn("_prev_last", F.lag("_last").over(by_chunk))
    within = Window.partitionBy("user_pseudo_id", "_chunk").orderBy("event_timestamp")
    prev = F.coalesce(F.lag("event_timestamp").over(within), F.col("_prev_last"))
    marked = rows.join(summary.select("user_pseudo_id", "_chunk", "_prev_last"),
                       [rows["user_pseudo_id"].eqNullSafe(summary["user_pseudo_id"]), rows["_chunk"] == summary["_chunk"]],
                       "inner").select(rows["*"], "_prev_last")
    marked = marked.withColumn(
        "_start", (prev.isNull() | (F.col("event_timestamp") - prev > F.lit(gap))).cast("int")
    )
    marked = marked.withColumn(
        "_in_chunk", F.sum("_start").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    starts = marked.groupBy("user_pseudo_id", "_chunk").agg(F.sum("_start").alias("_n"))
    starts = starts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    indexed = marked.join(
        starts.select("user_pseudo_id", "_chunk", "_offset"),
        [marked["user_pseudo_id"].eqNullSafe(starts["user_pseudo_id"]), marked["_chunk"] == starts["_chunk"]],
        "inner",
    ).select(marked["*"], "_offset")
    sessions = indexed.withColumn("session_index", (F.col("_offset") + F.col("_in_chunk")).cast("bigint"))
    return sessions.groupBy("user_pseudo_id", "session_index").agg(
        F.timestamp_micros(F.min("event_timestamp")).alias("session_start"),
        F.timestamp_micros(F.max("event_timestamp")).alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.when(F.col("event_name") == "purchase", F.col("transaction_id"))).alias("purchases"),
    )
