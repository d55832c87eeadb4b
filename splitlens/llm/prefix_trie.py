"""Trie of the openings that conversations share, for training on each shared turn once.

A conversation may be rebuilt from two parts: the first turns of a base conversation, then its own
turns after as many. Every distinct opening of d turns is a node at depth d. Each node tells how many conversations pass
through it, how many end there, and how many words are saved if its subtree is stored once.

Rebuilt texts are never put together. A run of turns has a fingerprint, and fingerprints form a monoid:
the one of two runs in a row is ``first + base**length(first) * second`` modulo a prime. Running
products over each original conversation are computed once; the fingerprint of any rebuilt opening follows from
the product of the base's head, that of the own turns, and a shift. Long conversations are summed
in chunks, whose products are combined in the same way.

Openings with equal fingerprints are one node only if they also agree in their parent and in the digest
of their last turn, a reference to its text. This is checked for every member, from the root down.

A null role or text counts as empty. Turns come by number, null first; those with equal numbers by role,
opening characters and digest, so repeated rows are repeated turns. Rows without a conv_id are left
out. An empty table gives no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitlens.session import work_dir

PRIME = 2**31 - 1
BASES = (1_103_515_245, 1_664_525_017, 1_812_433_253)  # three fingerprints side by side, 93 bits
CHUNK_TURNS = 1024
CHUNK_IDS = 4096
PARTS = range(len(BASES))
NO_IDS = hashlib.sha256(b"").hexdigest()


def power(base: int, exponent: Column) -> Column:
    """base ** exponent modulo the prime, for exponents from 0 up to 2**32, one hexadecimal digit at a time."""

    def times(product: Column, digit: int) -> Column:
        table = F.array(*(F.lit(pow(base, k << (4 * digit), PRIME)).cast("bigint") for k in range(16)))
        return product * table[F.shiftright(exponent, 4 * digit).bitwiseAND(15).cast("int")] % PRIME

    return reduce(times, range(8), F.lit(1).cast("bigint"))


def running_products(turns: DataFrame) -> DataFrame:
    """Per turn: its place ``at`` in the conversation, its term and the running product of each fingerprint, and running words."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"),
        F.col("turn").cast("bigint"),
        F.coalesce(F.expr(f"cast(turn as bigint) div {CHUNK_TURNS}"), F.lit(-(2**62))).alias("chunk"),
        role.alias("role"),
        F.left(text, F.lit(64)).alias("opening"),
        F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"),
    )
    order = Window.partitionBy("conv_id", "chunk").orderBy(F.asc_nulls_first("turn"), "role", "opening", "digest")
    value = lambda k: F.pmod(F.xxhash64("digest", F.lit(k)), F.lit(PRIME))
    rows = turns.withColumn("at", F.row_number().over(order).cast("bigint"))
    rows = rows.withColumns({f"t{k}": value(k) * power(BASES[k], F.col("at")) % PRIME for k in PARTS})
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({f"f{k}": F.sum(f"t{k}").over(so_far) % PRIME for k in PARTS} | {"read": F.sum("words").over(so_far)})
    rows = rows.drop("turn", "role", "opening").checkpoint()

    before = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = {f"f{k}": F.sum(f"t{k}") % PRIME for k in PARTS} | {"read": F.sum("words"), "turns": F.count("*")}
    chunks = rows.groupBy("conv_id", "chunk").agg(*(c.alias(name) for name, c in totals.items()))
    chunks = chunks.withColumn("skip", F.coalesce(F.sum("turns").over(before), F.lit(0)))
    chunks = chunks.withColumns({f"shift{k}": power(BASES[k], F.col("skip")) for k in PARTS})
    ahead = {f"g{k}": F.coalesce(F.sum(F.col(f"f{k}") * F.col(f"shift{k}") % PRIME).over(before), F.lit(0)) % PRIME for k in PARTS}
    chunks = chunks.withColumns(ahead | {"past": F.coalesce(F.sum("read").over(before), F.lit(0))})
    chunks = chunks.drop("read", "turns", *(f"f{k}" for k in PARTS))
    whole = rows.join(chunks, ["conv_id", "chunk"])
    return whole.select(
        "conv_id",
        (F.col("skip") + F.col("at")).alias("at"),
        "digest",
        "words",
        (F.col("past") + F.col("read")).alias("read"),
        *((F.col(f"t{k}") * F.col(f"shift{k}") % PRIME).alias(f"t{k}") for k in PARTS),
        *(((F.col(f"g{k}") + F.col(f"f{k}") * F.col(f"shift{k}")) % PRIME).alias(f"f{k}") for k in PARTS),
    ).checkpoint()


def openings(turns: DataFrame, splices: DataFrame) -> DataFrame:
    """Every opening of every rebuilt conversation: its node, parent node, last turn and words read before and in all.

    ``splices`` (conv_id, base_id, head) has one row per conversation, ``head`` at least 0.
    """
    products = running_products(turns).withColumnRenamed("conv_id", "source")
    own = splices.select("conv_id", "head", F.col("conv_id").alias("source"), F.lit(False).alias("lent"))
    lent = splices.select("conv_id", "head", F.col("base_id").alias("source"), F.lit(True).alias("lent"))
    pieces = own.union(lent).join(products, "source").where("not lent or at <= head").checkpoint()

    # Where the own turns go on: the product of the base's head, and that of the own turns it replaces.
    longest = lambda c: F.coalesce(F.max_by(c, F.when(F.col("lent"), F.col("at"))), F.lit(0))
    skipped = lambda c: F.coalesce(F.max(F.when(~F.col("lent") & (F.col("at") == F.col("head")), F.col(c))), F.lit(0))
    most = lambda c: F.max(F.when(~F.col("lent"), F.col(c)))
    seams = pieces.groupBy("conv_id", "head").agg(
        longest("at").alias("taken"),
        most("at").alias("own"),
        most("read").alias("own_read"),
        longest("read").alias("lent_read"),
        skipped("read").alias("skipped_read"),
        *(longest(f"f{k}").alias(f"lent{k}") for k in PARTS),
        *(skipped(f"f{k}").alias(f"skipped{k}") for k in PARTS),
    )
    goes_on = F.col("own") > F.col("head")
    seams = seams.select(
        "*",
        (F.col("taken") + F.greatest(F.col("own") - F.col("head"), F.lit(0))).alias("length"),
        (F.col("lent_read") + F.when(goes_on, F.col("own_read") - F.col("skipped_read")).otherwise(0)).alias("total"),
        # Moves own turns forward where the base has fewer turns than the head asks for.
        *(power(BASES[k], F.pmod(F.col("taken") - F.col("head"), F.lit(PRIME - 1))).alias(f"move{k}") for k in PARTS),
    ).drop("head").checkpoint()

    spliced = lambda k: (F.col(f"lent{k}") + F.pmod(F.col(f"f{k}") - F.col(f"skipped{k}"), F.lit(PRIME)) * F.col(f"move{k}")) % PRIME
    depth = F.when(F.col("lent"), F.col("at")).otherwise(F.col("taken") + F.col("at") - F.col("head"))
    read = F.when(F.col("lent"), F.col("read")).otherwise(F.col("lent_read") + F.col("read") - F.col("skipped_read"))
    later = pieces.where("lent or at > head").join(seams, "conv_id").select(
        "conv_id", "length", "total", "digest", "words", depth.alias("depth"), (read - F.col("words")).alias("before"),
        *(F.when(F.col("lent"), F.col(f"f{k}")).otherwise(spliced(k)).alias(f"f{k}") for k in PARTS),
        *(F.when(F.col("lent"), F.col(f"t{k}")).otherwise(F.col(f"t{k}") * F.col(f"move{k}") % PRIME).alias(f"t{k}") for k in PARTS),
    )
    zero = F.lit(0).cast("bigint")
    node = F.struct("depth", *(f"f{k}" for k in PARTS))
    parent = F.struct((F.col("depth") - 1).alias("depth"), *(F.pmod(F.col(f"f{k}") - F.col(f"t{k}"), F.lit(PRIME)).alias(f"f{k}") for k in PARTS))
    columns = ["conv_id", "length", "total", "before", "words"]
    roots = seams.select(
        "conv_id", "length", "total", zero.alias("before"), zero.alias("words"), F.lit("").alias("digest"),
        F.struct(zero.alias("depth"), *(zero.alias(f"f{k}") for k in PARTS)).alias("node"),
    ).withColumn("parent", F.lit(None).cast("struct<depth:bigint,f0:bigint,f1:bigint,f2:bigint>"))
    return later.select(*columns, "digest", node.alias("node"), parent.alias("parent")).union(roots.select(*columns, "digest", "node", "parent"))


def id_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) from (node, conv_id): SHA-256 of the ids in order, joined by commas.

    Ids are joined in chunks of bounded size first; a task then reads the chunks of a node one after another.
    """
    chunks = ends.groupBy("node", F.expr(f"conv_id div {CHUNK_IDS}").alias("chunk"))
    chunks = chunks.agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            nodes, digests = [], []
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key == node:
                    state.update(b",")
                else:
                    if node is not None:
                        nodes.append(node)
                        digests.append(state.hexdigest())
                    node, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, kind), pa.array(digests, pa.string())], ["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], kind), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    kind = pa.struct([("depth", pa.int64()), *((f"f{k}", pa.int64()) for k in PARTS)])
    ordered = chunks.repartition("node").sortWithinPartitions("node", "chunk").select("node", "ids")
    return ordered.mapInArrow(digest, "node struct<depth:bigint,f0:bigint,f1:bigint,f2:bigint>, ends_sha256 string")


def prefix_trie(turns: DataFrame, splices: DataFrame) -> DataFrame:
    """The nodes of the trie of ``turns`` (conv_id, turn, role, text), rebuilt as ``splices`` says.

    Per node: conv_id, its smallest member; depth; parent_conv_id, that of its parent; n_convs, its
    members; n_children; n_leaves, the childless nodes of its subtree; saved_tokens, the words that its subtree holds
    more than once; ends_sha256, a digest of the conversations that end there.
    """
    work_dir(turns.sparkSession)
    rows = openings(turns, splices).checkpoint()
    last = F.xxhash64("digest", "parent")
    nodes = rows.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("words").alias("words"), F.count("*").alias("n_convs"),
        F.count_if(F.col("node.depth") == F.col("length")).alias("n_ends"), F.min(last).alias("least"), F.max(last).alias("most"),
    )
    nodes = nodes.withColumn("same", F.assert_true(F.col("least") == F.col("most"), F.lit("different turns share a fingerprint")))
    nodes = nodes.where("same is null").drop("same", "least", "most").checkpoint()

    # A conversation that is the smallest member of a node is that of all nodes further down its way. A
    # subtree's texts are those of its members, less the words that each smallest member brings in first.
    first = nodes.groupBy("conv_id").agg(
        F.min("node.depth").alias("top"), F.sum("words").alias("brings"), F.max((F.col("n_ends") == F.col("n_convs")).cast("bigint")).alias("leaf")
    )
    repeated = F.when(F.col("top").isNull() | (F.col("node.depth") < F.col("top")), F.col("total") - F.col("before") - F.coalesce("brings", F.lit(0)))
    sums = rows.join(first, "conv_id", "left").groupBy("node").agg(
        F.any_value("parent").alias("parent"),
        F.sum(F.coalesce("leaf", F.lit(0))).alias("n_leaves"),
        F.sum(F.coalesce(repeated, F.lit(0))).alias("saved_tokens"),
    )
    nodes = nodes.join(sums, "node").checkpoint()
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.where("n_ends < n_convs").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = id_digests(rows.where("node.depth = length").select("node", "conv_id"))
    found = nodes.join(children, "node", "left").join(ends, "node", "left").join(parents, "parent", "left")
    return found.select(
        "conv_id", F.col("node.depth").alias("depth"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"),
    )


def conversation_trie(spark, sf_dir: str) -> DataFrame:
    """Trie of ``conversations`` in which each takes up to three opening turns from the first of its block of 20."""
    turns = spark.read.parquet(f"{sf_dir}/conversations.parquet")
    ids = turns.select(F.col("conv_id").cast("bigint")).dropna().distinct()
    head = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 4
    return prefix_trie(turns, ids.select("conv_id", (F.col("conv_id") - F.col("conv_id") % 20).alias("base_id"), head.alias("head")))
