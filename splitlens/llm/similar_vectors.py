"""Near-duplicate embeddings within a label: every pair whose cosine reaches a threshold, as components.

Equal vectors are compared once, as a class. Classes are dealt into tiles, and tiles of one label are compared in
pairs, so that neither a large label nor a large group of near copies meets in one task.

Axes are ordered by how much the vectors vary along them (principal components):

* Vectors within reach of each other differ by at most sqrt(2 - 2 * threshold) along any axis. Tiles
  are cells of that width along the leading axes, and only tiles of neighbouring cells are paired.
* Within a pair of tiles, products are summed axis by axis, leading axes first. What the remaining axes
  can add is at most the product of both vectors' remaining norms; a pair that cannot reach the
  threshold any more is given up, and the tiles are left as soon as few pairs are still open.

The axes come from ``SAMPLE`` vectors. They only set the order of work: any axes give the same result.

Vectors link with nothing if the vector or its label is null, if it is zero or empty, or if it holds a null or
non-finite number. Vectors of different lengths don't link. Rows that repeat an id are vectors of their
own. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.llm.components import connected_components
from splitlens.session import work_dir

SAMPLE = 4096
TILE = 2048
FIRST_AXES = 16
SLACK = 1e-9  # rounding of rotated vectors; pairs this close to the threshold are judged by the original ones
SLICE = 1 << 16


def vectors_of(column: pa.Array) -> np.ndarray:
    """Rows of equal length as doubles, scaled by powers of two so that norms neither overflow nor vanish."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(1))[1][:, None])


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def principal_axes(sample: list[np.ndarray]) -> np.ndarray:
    """Orthonormal axes as columns, the one with the largest variance first, for vectors of the commonest length."""
    lengths = [len(x) for x in sample]
    if not sample:
        return np.zeros((0, 0))
    length = max(set(lengths), key=lengths.count)
    rows = np.array([x for x in sample if len(x) == length], float)
    rows = unit(np.ldexp(rows, -np.frexp(np.abs(rows).max(1))[1][:, None]))
    return np.linalg.eigh(np.cov(rows.T, bias=True).reshape(length, length))[1][:, ::-1]


def rotated(rows: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return unit(rows) @ axes if rows.shape[1] == len(axes) else unit(rows)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``."""
    return np.einsum("ij,ij->i", a, b) / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1))


def similar_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Places i in ``a`` and j in ``b`` of all pairs whose cosine reaches the threshold."""
    x, y = rotated(a, axes), rotated(b, axes)
    rest = lambda rows: np.sqrt(np.cumsum((rows**2)[:, ::-1], 1)[:, ::-1])
    x_rest, y_rest = rest(x), rest(y)
    n = x.shape[1]
    products, done, step = np.zeros((len(x), len(y))), 0, FIRST_AXES
    while done < n:
        products += x[:, done:step] @ y[:, done:step].T
        done, step = min(step, n), 2 * step
        reach = products + np.outer(x_rest[:, done], y_rest[:, done]) if done < n else products
        i, j = np.nonzero(reach >= threshold - SLACK)
        if len(i) * 64 < products.size:
            break
    unsure = products[i, j] < threshold + SLACK if done == n else np.ones(len(i), bool)
    found = ~unsure
    for part in np.array_split(np.flatnonzero(unsure), max(1, -(-int(unsure.sum()) // SLICE))):
        found[part] = cosines(a[i[part]], b[j[part]]) >= threshold
    return i[found], j[found]


def smallest_reachable(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` places the smallest one that links (i, j) lead to."""
    roots = np.arange(n)
    while True:
        least = np.minimum(roots[i], roots[j])
        lower = roots.copy()
        np.minimum.at(lower, i, least)
        np.minimum.at(lower, j, least)
        lower = lower[lower]
        if (lower == roots).all():
            return roots
        roots = lower


def place(classes: DataFrame, axes: Broadcast, width: float) -> DataFrame:
    """``classes`` with the cell (x, y) of each vector along the two leading axes."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"]).to_numpy()
            at = np.zeros((len(lengths), 2), np.int64)
            for length in np.unique(lengths):
                rows = vectors_of(batch["embedding"].filter(pa.array(lengths == length)))
                leading = np.floor(rotated(rows, axes.value)[:, :2] / width).astype(np.int64)
                at[lengths == length, : leading.shape[1]] = leading
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at[:, 0]), pa.array(at[:, 1])], [*batch.schema.names, "x", "y"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in classes.dtypes)
    return classes.mapInArrow(cells, f"{kinds}, x bigint, y bigint")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors`` (vec_id, embedding, label).

    n_links counts the other vectors that a vector links with, component_id is the smallest id reachable
    over links, and a vector is kept if that is its own.
    """
    work_dir(vectors.sparkSession)
    vectors = vectors.select(F.col("vec_id").cast("bigint"), "embedding", "label")
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    usable = vectors.where(F.col("label").isNotNull() & finite & F.exists("embedding", lambda v: v != 0))
    classes = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"))
    classes = classes.withColumn("id", F.monotonically_increasing_id()).checkpoint()

    sample = classes.select("id", "embedding").orderBy(F.xxhash64("id")).limit(SAMPLE).toArrow()
    axes = principal_axes([np.array(x) for x in sample["embedding"].to_pylist()])
    axes = vectors.sparkSession.sparkContext.broadcast(axes)
    # Classes of one cell are dealt into tiles by hash.
    placed = place(classes.drop("least_id"), axes, math.sqrt(2 - 2 * threshold) + SLACK).checkpoint()
    cell = ["label", "length", "x", "y"]
    placed = placed.withColumn("length", F.size("embedding"))
    tiles = placed.groupBy(*cell).agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    tiled = placed.join(tiles, cell).withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")))
    tiles = tiles.select(*cell, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1)).alias("tile"))

    # Each pair of neighbouring tiles once: from a cell to itself and to half of the cells around it.
    near = F.explode(F.array(*(F.struct(F.lit(x).alias("dx"), F.lit(y).alias("dy")) for x, y in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1)))))
    first = tiles.withColumnRenamed("tile", "first").select("*", near.alias("step"))
    first = first.select("label", "length", "first", F.col("x").alias("x1"), F.col("y").alias("y1"), (F.col("x") + F.col("step.dx")).alias("x"), (F.col("y") + F.col("step.dy")).alias("y"))
    pairs = first.join(tiles.withColumnRenamed("tile", "second"), cell)
    pairs = pairs.where((F.col("x") != F.col("x1")) | (F.col("y") != F.col("y1")) | (F.col("first") <= F.col("second")))
    same = (F.col("x") == F.col("x1")) & (F.col("y") == F.col("y1")) & (F.col("first") == F.col("second"))
    pairs = pairs.withColumn("pair", F.struct("label", "length", "x1", "y1", "first", "x", "y", "second")).withColumn("same", same)
    side = lambda x, y, tile, right: pairs.select("label", "length", F.col(x).alias("x"), F.col(y).alias("y"), F.col(tile).alias("tile"), "pair", F.lit(right).alias("right"), "same")
    sides = side("x1", "y1", "first", False).union(side("x", "y", "second", True).where("not same"))
    sides = sides.join(tiled, [*cell, "tile"]).select(F.xxhash64("pair").alias("deal"), "pair", "same", "right", "id", "copies", "embedding")

    def compare(table: pa.Table) -> pa.Table:
        right, ids, copies = (table[name].to_numpy() for name in ("right", "id", "copies"))
        rows, same = vectors_of(table["embedding"]), table["same"][0].as_py()
        left = np.flatnonzero(~right)
        other = left if same else np.flatnonzero(right)
        i, j = similar_pairs(rows[left], rows[other], axes.value, threshold)
        i, j = left[i], other[j]
        if same:
            i, j = i[i < j], j[i < j]
        partners = np.zeros(len(ids), np.int64)
        np.add.at(partners, i, copies[j])
        np.add.at(partners, j, copies[i])
        linked = np.flatnonzero(partners)
        roots = smallest_reachable(len(ids), i, j)
        return pa.table({"id": ids[linked], "partners": partners[linked], "root": ids[roots[linked]]})

    found = sides.groupBy("deal", "pair").applyInArrow(compare, "id bigint, partners bigint, root bigint").checkpoint()
    partners = found.groupBy("id").agg(F.sum("partners").alias("partners"))
    parts = connected_components(found.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = classes.join(partners, "id", "left").join(parts, "id", "left").withColumn("part", F.coalesce("component_id", "id"))
    least = classes.groupBy("part").agg(F.min("least_id").alias("component"))
    classes = classes.join(least, "part").select(
        "label", "embedding", "component", (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links")
    )
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component"))
    return vectors.join(classes, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def embedding_components(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate components of ``embeddings`` within each label, from a cosine of 0.98."""
    return near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
