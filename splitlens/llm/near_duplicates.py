"""Exact similarity join of documents on their sets of word n-grams.

The join finds every pair of documents whose Jaccard similarity reaches a
threshold, and returns the connected components of these links. It is a prefix
join over groups:

1. Every n-gram has a place in one global order, rare ones first. Two similar
   sets must share one of their first few n-grams, their prefixes. How frequent
   an n-gram is comes from a table of counters of fixed size over all documents.
2. Documents with equal sets form a class, represented by its smallest id.
   Classes with equal prefixes and sizes form a group; only groups are looked up
   by prefix n-gram.
3. Groups that share an n-gram are paired if their sizes allow a link. Only then are they
   expanded into their members, which are compared by their full sets.

Step 3 runs twice, so that a large group of near copies isn't compared pair by
pair: first the groups of every list with one head, then groups with members in
different parts, which these links haven't yet joined, as far as sizes and
bitmaps allow a link. Both filters are exact: they never discard a link.

A document without words has an empty set and links with nothing. A null text
counts as empty. Repeated ids count as copies of one another only through their
texts. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitlens.llm import grams
from splitlens.llm.components import connected_components
from splitlens.llm.tallies import BITMAP_SLOTS, packed_bitmap, tally
from splitlens.session import work_dir

SLOTS = 1 << 20  # counters of n-gram frequency
BITMAP_LONGS = 8


def _set_of(text: np.ndarray, words: int) -> np.ndarray:
    return np.unique(grams.gram_hashes(grams.word_hashes(text), words))


def frequency_levels(docs: DataFrame, words: int) -> np.ndarray:
    """log2 of how many documents hold the n-grams of each slot, over all documents."""

    def count(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for text in grams.texts(batch.column(0)):
            np.add.at(total, (_set_of(text, words) >> np.uint64(44)).astype(np.int64), 1)

    return np.log2(tally(docs.select("text"), SLOTS, count) + 1).astype(np.uint8)


def signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: size and 128-bit digest of its set, its prefix, and two bitmaps.

    A bit tells whether an odd number of n-grams fall on it, so bits that differ between two sets count
    n-grams that only one of them has. ``wide`` has a bit for each n-gram or more, ``bits`` is
    the same folded to ``BITMAP_LONGS``.
    """
    levels = docs.sparkSession.sparkContext.broadcast(frequency_levels(docs, words))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in grams.slices(batches):
            sizes, digests, prefixes, bitmaps, wide = [], [], [], [], []
            for text in grams.texts(batch.column(1)):
                found = _set_of(text, words)
                n = len(found)
                level = levels.value[(found >> np.uint64(44)).astype(np.int64)].astype(np.uint64)
                places = (level << np.uint64(57)) | (grams.mix(found) >> np.uint64(7))
                k = n - -(-percent * n // 100) + 1 if n else 0
                prefixes.append(np.sort(np.partition(places, k - 1)[:k] if k else places))
                slots = max(64 * BITMAP_LONGS, 1 << n.bit_length())
                odd = np.bincount((found & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
                wide.append(np.packbits(odd.astype(bool)).view(np.int64))
                bitmaps.append(np.bitwise_xor.reduce(wide[-1].reshape(-1, BITMAP_LONGS)))
                sizes.append(n)
                digests.append((found.sum(), grams.mix(found + np.uint64(1)).sum()))
            digest = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digest[:, 0]), pa.array(digest[:, 1]),
                 grams.lists(prefixes, pa.int64()), grams.lists(bitmaps, pa.int64()), grams.lists(wide, pa.int64())],
                ["id", "n", "d0", "d1", "prefix", "bits", "wide"],
            )

    kind = "id bigint, n bigint, d0 bigint, d1 bigint, prefix array<bigint>, bits array<bigint>, wide array<bigint>"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(sign, kind)


def can_reach(percent: int, x: str, y: str, differing: Column) -> Column:
    """Whether two sets of sizes x.n and y.n can reach the threshold if at least ``differing`` n-grams are in one only."""
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (differing * (100 + percent) <= (100 - percent) * (n + m))


def differing_bits(x: str, y: str) -> Column:
    """Bits that differ between the short bitmaps."""
    return sum(F.bit_count(F.col(f"{x}.bits")[k].bitwiseXOR(F.col(f"{y}.bits")[k])) for k in range(BITMAP_LONGS))


def differing_wide_bits(x: str, y: str) -> Column:
    """Bits that differ between the wide bitmaps; the longer one is folded, as similar sets differ by one fold at most."""
    xor = lambda a, b: a.bitwiseXOR(b)

    def folded(longer: Column, other: Column) -> Column:
        half = F.size(other)
        halves = F.zip_with(F.slice(longer, 1, half), F.slice(longer, half + 1, half), xor)
        return F.when(F.size(longer) > half, halves).otherwise(longer)

    x, y = F.col(f"{x}.wide"), F.col(f"{y}.wide")
    return F.aggregate(F.zip_with(folded(x, y), folded(y, x), xor), F.lit(0), lambda total, bits: total + F.bit_count(bits))


def verified(pairs: DataFrame, signed: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole n-gram sets reach the threshold; wide bitmaps rule out most others first."""
    wide = signed.select("id", F.struct("n", "wide").alias("set"))
    pairs = pairs.distinct().join(wide.toDF("a", "x"), "a").join(wide.toDF("b", "y"), "b")
    pairs = pairs.where(can_reach(percent, "x", "y", F.lit(0))).where(can_reach(percent, "x", "y", differing_wide_bits("x", "y")))
    pairs = pairs.select("a", "b").distinct().checkpoint()
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    wanted = docs.sparkSession.sparkContext.broadcast(packed_bitmap(ids))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in grams.slices(batches):
            slot = batch.column(0).fill_null(0).to_numpy() & (BITMAP_SLOTS - 1)
            batch = batch.filter(pa.array((wanted.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)))
            found = [_set_of(text, words) for text in grams.texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), grams.lists(found, pa.int64())], ["id", "grams"])

    whole = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(sets, "id bigint, grams array<bigint>").checkpoint()
    both = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(whole.toDF("a", "x"), "a")
        .join(whole.toDF("b", "y"), "b")
        .where(100 * both >= percent * (F.size("x") + F.size("y") - both))
        .select("a", "b")
    )


def across_parts(postings: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of ``members`` (leader, id, set, part) in different parts that sizes and bitmaps allow.

    ``postings`` (gram, leader) lists groups by n-gram. Parts of a list are paired first, and expanded into their
    members afterwards, so members of one part never meet. A part of one member brings its set along and
    is judged where it meets the other part or its members.
    """
    groups = members.groupBy("leader", "part").agg(F.count("*").alias("members"), F.any_value("set").alias("set"))
    sizes = F.min("set.n").alias("least"), F.max("set.n").alias("most"), F.sum("members").alias("members")
    parts = postings.join(groups, "leader").groupBy("gram", "part").agg(*sizes, F.any_value("set").alias("set"))
    in_reach = (100 * F.col("x.most") >= percent * F.col("y.least")) & (100 * F.col("y.most") >= percent * F.col("x.least"))
    linkable = lambda x, y: can_reach(percent, x, y, differing_bits(x, y))
    # The larger part comes first.
    order = F.struct("x.members", "x.part") > F.struct("y.members", "y.part")
    pairs = parts.alias("x").join(parts.alias("y"), "gram").where((F.col("x.part") != F.col("y.part")) & order & in_reach)
    pairs = pairs.where((F.col("x.members") > 1) | linkable("x.set", "y.set"))
    lone = F.when(F.col("y.members") == 1, F.col("y.set")).alias("lone")
    pairs = pairs.select("gram", F.col("x.part").alias("x_part"), F.col("y.part").alias("y_part"), lone).checkpoint()
    met = pairs.select("gram", F.explode(F.array("x_part", "y_part")).alias("part")).distinct()
    listed = postings.join(members, "leader").join(met, ["gram", "part"], "left_semi").select("gram", "id", "set", "part").checkpoint()
    pairs = pairs.join(listed.toDF("gram", "a", "x", "x_part"), ["gram", "x_part"])
    pairs = pairs.where(F.col("lone").isNull() | linkable("x", "lone")).drop("lone")
    pairs = pairs.join(listed.toDF("gram", "b", "y", "y_part"), ["gram", "y_part"]).where(linkable("x", "y"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def near_duplicate_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text).

    Two documents link when their sets of ``words``-word n-grams share at least
    ``percent`` per cent of their union; component_id is the smallest doc_id
    reachable over links, the document's own if it has none.
    """
    grams.bound_batches(docs.sparkSession)
    work_dir(docs.sparkSession)
    signed = signatures(docs, words, percent).withColumn("key", F.xxhash64("n", "prefix")).checkpoint()
    equal = ["n", "d0", "d1"]
    classes = signed.where("n > 0").groupBy(*equal, "key").agg(F.min("id").alias("id")).checkpoint()
    groups = classes.groupBy("n", "key").agg(F.min("id").alias("leader"), F.count("*").alias("members"))
    members = classes.join(groups, ["n", "key"]).select("leader", "id").checkpoint()

    # Lists of the groups that hold an n-gram in their prefix; those of one document are of no use.
    postings = signed.select("id", "n", "prefix").join(groups.select(F.col("leader").alias("id"), "members"), "id")
    postings = postings.select(F.explode("prefix").alias("gram"), F.col("id").alias("leader"), "n", "members")
    heads = postings.groupBy("gram").agg(F.min(F.struct("leader", "n")).alias("head"), F.sum("members").alias("total"))
    heads = heads.where("total > 1").select("gram", F.col("head.leader").alias("head"), F.col("head.n").alias("head_n"))
    postings = postings.drop("members").join(heads, "gram").checkpoint()

    fits = 100 * F.least("n", "head_n") >= percent * F.greatest("n", "head_n")
    first = postings.where(fits).select("leader", F.col("head").alias("a")).distinct()
    first = first.join(members, "leader").where("a <> id").select("a", F.col("id").alias("b"))
    first = verified(first, signed, docs, words, percent).checkpoint()

    near = connected_components(first)
    bits = signed.join(classes, "id", "left_semi").select("id", F.struct("n", "bits").alias("set"))
    placed = members.join(postings.select("leader").distinct(), "leader", "left_semi").join(bits, "id")
    placed = placed.join(near.toDF("id", "part"), "id", "left").withColumn("part", F.coalesce("part", "id")).checkpoint()
    rest = verified(across_parts(postings.select("gram", "leader"), placed, percent), signed, docs, words, percent)

    parts = connected_components(near.toDF("a", "b").union(rest))
    classes = classes.join(parts, "id", "left").select(*equal, F.coalesce("component_id", "id").alias("component_id"))
    return signed.select("id", *equal).join(classes, equal, "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def shingle_components(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate components of ``documents``: 4-word shingles, 85 per cent in common."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicate_components(docs, words=4, percent=85)
