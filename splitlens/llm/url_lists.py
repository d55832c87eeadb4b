"""Judge captures of web pages by domain lists as they stood when each page was fetched.

List entries are dated: from ``listed_at`` on, a domain has a verdict, until its next entry. They
become validity intervals, and an as-of join finds for each capture the interval that was
active at its fetch time. An entry covers the domain's subdomains too; the longest listed domain
decides. Of entries for one domain at one time, the alphabetically last verdict holds.

Intervals are also cut by calendar month, as far as there are captures in it, and captures look only at their own
month, so neither a domain that changes often nor one with very many captures makes a join of all pairs.
Hosts are matched with listed domains before captures are, so captures never meet under a common ending like "com".

The columns added replace those of the same name. An empty table of captures gives an empty result, one of entries null
verdicts. A capture without a readable host, without a fetch time or without an active entry gets a null verdict.
Entries with a null in any column are ignored. Rows with equal ids are judged one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


ADDED = ("host", "verdict", "listed_domain", "listed_since")


def host(url: Column) -> Column:
    """The host of a URL in lower case, without user, port or a final dot; null if there is none."""
    found = F.regexp_extract(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*+://(?:[^/?#@]*+@)?([^/?#:@]++)", 1)
    return F.nullif(F.rtrim(F.lower(found), F.lit(".")), F.lit(""))


def intervals(entries: DataFrame) -> DataFrame:
    """(domain, verdict, valid_from, valid_until) from (domain, listed_at, verdict); open ends are null."""
    entries = entries.select(F.lower("domain").alias("domain"), "listed_at", "verdict").dropna()
    entries = entries.groupBy("domain", "listed_at").agg(F.max("verdict").alias("verdict"))
    following = F.lead("listed_at").over(Window.partitionBy("domain").orderBy("listed_at"))
    return entries.select("domain", "verdict", F.col("listed_at").alias("valid_from"), following.alias("valid_until"))


def judged(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (url, fetched_at and others) with host, verdict, listed_domain and listed_since."""
    month = lambda time: F.trunc(time, "month")
    rows = captures.select(F.struct(*captures.columns).alias("row"), "url", "fetched_at", host(F.col("url")).alias("host"))
    slim = rows.where("host is not null and fetched_at is not null").select("url", "fetched_at", "host").distinct()
    slim = slim.withColumn("month", month("fetched_at"))
    # There are no more months than the calendar has.
    captured = [x.month for x in slim.select("month").distinct().collect()]
    months = F.array(*map(F.lit, captured)) if captured else F.array().cast("array<date>")
    until = month(F.coalesce("valid_until", F.lit("9999-12-31").cast("timestamp")))
    active = intervals(entries).withColumn("month", F.explode(F.filter(months, lambda m: m.between(month("valid_from"), until))))

    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    hosts = slim.select("host").distinct().select("host", F.explode(parents).alias("domain"))
    hits = slim.join(hosts.join(active, "domain"), ["host", "month"]).where(
        (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_until").isNull() | (F.col("fetched_at") < F.col("valid_until")))
    )
    longest = F.max(F.struct(F.length("domain").alias("n"), "domain", "verdict", "valid_from")).alias("hit")
    hits = hits.groupBy("url", "fetched_at").agg(longest)
    kept = [f"row.{c}" for c in captures.columns if c not in ADDED]
    return rows.join(hits, ["url", "fetched_at"], "left").select(
        *kept, "host", F.col("hit.verdict").alias("verdict"), F.col("hit.domain").alias("listed_domain"), F.col("hit.valid_from").alias("listed_since")
    )
