"""Mix sources to target weights by temperature.

A source with share p of all tokens gets the weight p**a, divided by the sum over all sources.
At a = 1 the mix is the corpus itself; towards 0 all sources weigh the same and small ones repeat.
The exponent is the smallest one at which the mix's entropy stays within ``evenness`` (1: that of
equal weights, 0: that of the corpus) and no source repeats more than ``max_repeats`` times.

A token budget then gives each source a quota. Its documents are dealt in passes, each a new
permutation by hash; the last pass stops where the quota is used up, on a whole document. A row's
position says where in the training order it comes: passes of a source follow one another, spread
evenly over the whole order, and ``blocks`` cut that order into parts of nearly equal mix.

Tokens are words here: runs of characters other than white space. A null source counts as the
source "". Texts without words, null or empty, take no budget and are dealt with the others, or
once if their source has no others.
Rows with equal ids share their places. The columns added replace those of the same name. An empty table gives
an empty mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitlens.session import work_dir

MAX_BROADCAST_SOURCES = 10_000
ADDED = ("mix_pass", "mix_position", "mix_block")
HALVINGS = 5  # per job: 31 exponents are tried at once


def exponent(sources: DataFrame, budget: float, evenness: float, max_repeats: float) -> float:
    """Bisect the exponent over a table of (source, tokens), with tokens > 0."""
    sources = sources.withColumn("p", F.col("tokens") / sources.agg(F.sum("tokens")).first()[0])
    total = F.sum("tokens")

    def measured(exponents: list[float]) -> dict[float, tuple[float, float]]:
        power = F.pow("p", F.col("a"))
        rows = (
            sources.withColumn("a", F.explode(F.array(*map(F.lit, exponents))))
            .groupBy("a")
            .agg(
                (F.log(F.sum(power)) - F.sum(power * F.log(power)) / F.sum(power)).alias("entropy"),
                (budget / total * F.max(power / F.col("p")) / F.sum(power)).alias("repeats"),
            )
            .collect()
        )
        return {a: (entropy, repeats) for a, entropy, repeats in rows}

    ends = measured([0.0, 1.0])
    most = ends[1.0][0] + evenness * (ends[0.0][0] - ends[1.0][0])
    # The corpus itself repeats budget / total times, which no exponent undercuts.
    repeats = max(max_repeats, ends[1.0][1]) * (1 + 1e-9)
    fits = lambda found: found[0] <= most + 1e-12 and found[1] <= repeats
    if fits(ends[0.0]):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(4):
        step = (high - low) / 2**HALVINGS
        middle = measured([low + k * step for k in range(1, 2**HALVINGS)])
        high = min([high, *(a for a, found in middle.items() if fits(found))])
        low = high - step
    return high


def with_sources(rows: DataFrame, sources: DataFrame, count: int, how: str = "inner") -> DataFrame:
    """Join a table of sources, sent to all tasks only if it is small."""
    return rows.join(F.broadcast(sources) if count <= MAX_BROADCAST_SOURCES else sources, "_source", how)


def _place(pass_number: Column) -> Column:
    """Where a document comes in a pass, from 0 up to 1."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", pass_number), 11) / F.lit(float(2**53))


def mixed(docs: DataFrame, budget: int | None = None, evenness: float = 0.5, max_repeats: float = 4.0, blocks: int = 64) -> DataFrame:
    """``docs`` (doc_id, source, text and others) as often as the mix asks, with mix_pass, mix_position and mix_block.

    ``budget`` is a number of tokens, by default as many as ``docs`` has.
    """
    work_dir(docs.sparkSession)
    source = F.coalesce("source", F.lit(""))
    tokens = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), "\\s+"), lambda w: w != ""))
    slim = docs.select("doc_id", source.alias("_source"), tokens.cast("bigint").alias("tokens")).checkpoint()
    sources = slim.groupBy("_source").agg(F.sum("tokens").alias("tokens")).where("tokens > 0").checkpoint()
    count, total = sources.agg(F.count("*"), F.sum("tokens")).first()
    budget = total if budget is None else budget
    power = F.pow(F.col("tokens") / F.lit(total or 1), F.lit(exponent(sources, budget, evenness, max_repeats) if count else 1.0))
    whole = sources.agg(F.sum(power)).first()[0] or 1.0
    repeats = power / F.lit(whole) * F.lit(budget or 0) / F.col("tokens")
    plan = sources.select("_source", "tokens", repeats.alias("repeats"), F.floor(repeats + 1e-9).alias("passes"))
    plan = plan.select("_source", "repeats", "passes", ((F.col("repeats") - F.col("passes")) * F.col("tokens")).alias("rest"))

    # Where the last pass stops: first to a slice of its order, then to a document within that slice.
    slices = 2 ** math.ceil(math.log2(slim.count() + 1) / 2)
    last = with_sources(slim, plan, count).withColumn("place", _place(F.col("passes")))
    last = last.withColumn("slice", F.floor(F.col("place") * slices))
    up_to = Window.partitionBy("_source").orderBy("slice")
    sliced = last.groupBy("_source", "slice", "rest").agg(F.sum("tokens").alias("n"))
    sliced = sliced.withColumn("before", F.sum("n").over(up_to) - F.col("n")).where("before + n > rest and before <= rest")
    sliced = sliced.groupBy("_source").agg(F.min(F.struct("slice", "before")).alias("cut")).checkpoint()
    inside = with_sources(last, sliced, count).where("slice = cut.slice")
    used = F.col("cut.before") + F.sum("tokens").over(Window.partitionBy("_source").orderBy("place"))
    inside = inside.withColumn("used", used).where("used <= rest").groupBy("_source").agg(F.max("place").alias("stop"))
    start = F.col("cut.slice") / slices
    stops = sliced.join(inside, "_source", "left").select("_source", F.coalesce("stop", start - 2.0**-53).alias("stop"))
    plan = plan.join(stops, "_source", "left").select("_source", "repeats", "passes", F.coalesce("stop", F.lit(1.0)).alias("stop"))
    plan = plan.checkpoint()

    # A source without tokens has no plan and is dealt once.
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", source.alias("_source"))
    dealt = with_sources(rows, plan, count, "left")
    planned = {"repeats": 1.0, "passes": 1, "stop": -1.0}
    dealt = dealt.withColumns({name: F.coalesce(name, F.lit(x)) for name, x in planned.items()})
    dealt = dealt.withColumn("mix_pass", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("passes"))))
    dealt = dealt.withColumn("_place", _place(F.col("mix_pass")))
    dealt = dealt.where((F.col("mix_pass") < F.col("passes")) | (F.col("_place") <= F.col("stop")))
    position = F.least((F.col("mix_pass") + F.col("_place")) / F.col("repeats"), F.lit(1 - 2.0**-53))
    kept = [f"row.{c}" for c in docs.columns if c not in ADDED]
    return dealt.select(*kept, "mix_pass", position.alias("mix_position"), F.floor(position * blocks).alias("mix_block"))


def document_mix(spark, sf_dir: str) -> DataFrame:
    """The training order of ``documents`` after mixing: one row per document and pass."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return mixed(docs).drop("text")
