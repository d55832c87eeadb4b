"""What orders bring: by buyers' first week, by traffic source, and as later CRM syncs restate them.

All three take every order of the CRM, not one test's window. Money is summed as
decimals where the sum must not depend on the order of rows; missing money counts as 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitlens.config import CANCELLED_STATUS, RECEIVED_STATUS
from splitlens.functions.columns import MONEY_DECIMAL, strip_whitespace, to_wall_clock
from splitlens.operators.history import typed_versions
from splitlens.sources.events import traffic_source_medium


def money(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(0.0)).cast(MONEY_DECIMAL)


def local_day(column: str, tz: str) -> Column:
    return F.to_date(to_wall_clock(F.col(column), tz))


def buyer_retention_cohorts(snapshot: DataFrame, tz: str) -> DataFrame:
    """Buyers by the week of their first order, and what they order in each week after it.

    A buyer is a phone number. Cancelled orders and orders without a phone or a creation
    time don't count. Orders are first summed per phone and week, so a phone with very many orders is one
    short list of weeks.
    """
    orders = snapshot.withColumns({"phone": strip_whitespace(F.col("phone")), "monday": F.date_trunc("week", local_day("created_at", tz)).cast("date")})
    orders = orders.where((F.col("phone") != "") & F.col("monday").isNotNull() & ~F.col("order_status").eqNullSafe(CANCELLED_STATUS))
    weekly = orders.groupBy("phone", "monday").agg(
        F.count("*").alias("orders"), F.sum(money("revenue")).alias("revenue"), F.sum(money("profit_margin")).alias("profit_margin")
    )
    weekly = weekly.withColumn("cohort_week", F.min("monday").over(Window.partitionBy("phone")))
    weeks = weekly.groupBy("cohort_week", (F.datediff("monday", "cohort_week") / 7).cast("int").alias("week")).agg(
        F.count("*").alias("active_buyers"), *[F.sum(c).alias(c) for c in ("orders", "revenue", "profit_margin")]
    )
    so_far = Window.partitionBy("cohort_week").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    buyers = F.first("active_buyers").over(so_far)
    return weeks.select(
        "cohort_week", "week", buyers.alias("buyers"), "active_buyers", "orders",
        F.col("revenue").cast("double").alias("revenue"), F.col("profit_margin").cast("double").alias("profit_margin"),
        (F.sum("profit_margin").over(so_far).cast("double") / buyers).alias("margin_per_buyer"),
    )


SETTLED = ["orders", "received", "cancelled", "revenue", "profit_margin", "received_margin"]


def order_settlement_curve(versions: DataFrame, tz: str) -> DataFrame:
    """Each creation day's orders and money as they stood after every sync day.

    An order's change on a sync day takes its former state away and adds the new one. The
    changes are summed per creation day and sync day, then added up over sync days, so the store
    isn't replayed once per night. ``versions`` has raw_content and updated_at.
    """
    received = F.col("s.order_status").eqNullSafe(RECEIVED_STATUS)
    daily = typed_versions(versions).groupBy("crm_order_id", F.to_date("updated_at").alias("sync_day")).agg(
        F.max(F.struct("updated_at", "raw_content", "created_at", "order_status", "revenue", "profit_margin")).alias("s")
    )
    state = F.struct(
        local_day("s.created_at", tz).alias("created_date"),
        F.lit(1).cast(MONEY_DECIMAL).alias("orders"),
        received.cast("int").cast(MONEY_DECIMAL).alias("received"),
        F.col("s.order_status").eqNullSafe(CANCELLED_STATUS).cast("int").cast(MONEY_DECIMAL).alias("cancelled"),
        money("s.revenue").alias("revenue"),
        money("s.profit_margin").alias("profit_margin"),
        F.when(received, money("s.profit_margin")).otherwise(0).cast(MONEY_DECIMAL).alias("received_margin"),
    )
    states = daily.select("crm_order_id", "sync_day", state.alias("new"))
    states = states.withColumn("old", F.lag("new").over(Window.partitionBy("crm_order_id").orderBy("sync_day")))
    signed = lambda side, sign: F.struct(F.col(f"{side}.created_date"), *[(F.col(f"{side}.{c}") * sign).alias(c) for c in SETTLED])
    changes = states.select("sync_day", F.explode(F.array(signed("new", 1), signed("old", -1))).alias("c")).select("sync_day", "c.*")
    changes = changes.groupBy("created_date", "sync_day").agg(*[F.sum(c).alias(c) for c in SETTLED]).checkpoint()

    days = changes.select("sync_day").distinct()
    last = days.agg(F.max("sync_day")).first()[0]
    spans = changes.where("created_date is not null").groupBy("created_date").agg(F.min("sync_day").alias("since"))
    grid = spans.select("created_date", F.explode(F.sequence("since", F.lit(last).cast("date"))).alias("sync_day")).join(days, "sync_day", "left_semi")
    so_far = Window.partitionBy("created_date").orderBy("sync_day").rowsBetween(Window.unboundedPreceding, 0)
    sums = grid.join(changes, ["created_date", "sync_day"], "left").select(
        "created_date", "sync_day",
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint" if c in SETTLED[:3] else "double").alias(c) for c in SETTLED],
    )
    return sums.where("orders > 0")


CREDIT = ["orders", "revenue", "profit_margin", "received_margin"]


def channel_attribution(events: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Orders and their money credited to the traffic sources of the buyer's sessions, by three rules.

    ``first`` and ``last`` credit the first or last session start up to the purchase, ``shared`` an equal part to each;
    a purchase without one is credited to its own source. Orders without a tracked purchase are left out.

    Sessions and purchases are never paired. Purchases look back through running totals
    of a user's days and then of the day; sessions collect their parts in the same way from what follows. So a user
    with very many of both is spread over tasks by day.
    """
    at = F.col("event_timestamp").alias("at")
    tracked = events.where((F.col("event_name") == "purchase") & F.col("user_pseudo_id").isNotNull())
    bought = tracked.groupBy(F.col("ecommerce.transaction_id").alias("site_order_id")).agg(
        F.min(F.struct(at, F.col("user_pseudo_id").alias("user"), traffic_source_medium().alias("source"))).alias("p")
    )
    received = F.col("order_status").eqNullSafe(RECEIVED_STATUS)
    purchases = snapshot.join(bought, "site_order_id").groupBy("p.user", "p.at", "p.source").agg(
        F.count("*").cast("double").alias("orders"), F.sum(money("revenue")).cast("double").alias("revenue"),
        F.sum(money("profit_margin")).cast("double").alias("profit_margin"),
        F.sum(F.when(received, money("profit_margin")).otherwise(0)).cast("double").alias("received_margin"),
    )
    starts = events.where(F.col("event_name") == "session_start")
    touches = starts.select(F.col("user_pseudo_id").alias("user"), at, traffic_source_medium().alias("source")).distinct()
    touches = touches.join(purchases.select("user").distinct(), "user", "left_semi")

    touch = F.when(F.col("touch"), F.struct("at", "source"))
    line = touches.withColumn("touch", F.lit(True)).unionByName(purchases.withColumn("touch", F.lit(False)), allowMissingColumns=True)
    line = line.withColumn("day", F.floor(F.col("at") / 86_400_000_000))
    seen = lambda w, n, first, last: {"n": F.sum(n).over(w), "first": F.min(first).over(w), "last": F.max(last).over(w)}

    earlier = Window.partitionBy("user").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = line.groupBy("user", "day").agg(F.count(touch).alias("n"), F.min(touch).alias("first"), F.max(touch).alias("last"))
    days = days.select("user", "day", F.struct(*[c.alias(k) for k, c in seen(earlier, "n", "first", "last").items()]).alias("past"))
    until = Window.partitionBy("user", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    today = seen(until, F.col("touch").cast("int"), touch, touch)
    line = line.withColumns({f"{k}_today": c for k, c in today.items()}).join(days, ["user", "day"]).select(
        "user", "day", "at", "source", "touch", *CREDIT,
        (F.coalesce("past.n", F.lit(0)) + F.col("n_today")).alias("n"),
        F.coalesce("past.first.source", "first_today.source", "source").alias("first"),
        F.coalesce("last_today.source", "past.last.source", "source").alias("last"),
    ).checkpoint()

    part = {c: F.when(~F.col("touch") & (F.col("n") > 0), F.col(c) / F.col("n")).otherwise(0.0) for c in CREDIT}
    later = Window.partitionBy("user").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    after = line.groupBy("user", "day").agg(*[F.sum(p).alias(c) for c, p in part.items()])
    after = after.select("user", "day", *[F.coalesce(F.sum(c).over(later), F.lit(0.0)).alias(f"{c}_later") for c in CREDIT])
    rest = Window.partitionBy("user", "day").orderBy("at").rangeBetween(0, Window.unboundedFollowing)
    shared = line.withColumns({f"{c}_today": F.sum(p).over(rest) for c, p in part.items()}).where("touch").join(after, ["user", "day"])
    shared = shared.select("source", *[(F.col(f"{c}_today") + F.col(f"{c}_later")).alias(c) for c in CREDIT]).where("orders > 0")

    ordered = line.where("not touch")
    credits = [
        ordered.select(F.lit("first").alias("rule"), F.col("first").alias("source_medium"), *CREDIT),
        ordered.select(F.lit("last"), "last", *CREDIT),
        ordered.where("n = 0").select(F.lit("shared"), "source", *CREDIT),
        shared.select(F.lit("shared"), "source", *CREDIT),
    ]
    credited = credits[0].union(credits[1]).union(credits[2]).union(credits[3])
    return credited.groupBy("rule", "source_medium").agg(*[F.sum(c).alias(c) for c in CREDIT])
