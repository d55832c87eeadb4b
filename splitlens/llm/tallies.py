"""Summaries of a whole table that have a fixed size, whatever the number of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1 << 14
BITMAP_SLOTS = 1 << 24


def tally(rows: DataFrame, size: int, add: Callable[[pa.RecordBatch, np.ndarray], None]) -> np.ndarray:
    """Sum of ``size`` counters that ``add`` raises for each Arrow batch of ``rows``.

    Each task sends its counters once, in blocks, and the tasks that sum the blocks hold one copy of
    them. The result has ``size`` numbers whatever the input. Less than 2**31 may be added to a
    counter in one task.
    """
    blocks = -(-size // BLOCK)
    kind = "block bigint, counts binary"

    def packed(counts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for block, values in counts.items():
            yield pa.RecordBatch.from_pydict({"block": [block], "counts": [values.tobytes()]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(blocks * BLOCK, np.int32)
        for batch in batches:
            add(batch, total)
        yield from packed(dict(enumerate(total.reshape(-1, BLOCK))))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, values in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[block] = total.get(block, 0) + np.frombuffer(values.as_buffer(), np.int32).astype(np.int64)
        yield from packed(total)

    total = np.zeros((blocks, BLOCK), np.int64)
    for block, values in rows.mapInArrow(count, kind).repartition("block").mapInArrow(merge, kind).collect():
        total[block] = np.frombuffer(values, np.int64)
    return total.ravel()[:size]


def packed_bitmap(values: DataFrame) -> np.ndarray:
    """The values of ``bitmap`` as bytes of eight, the first in the lowest bit."""
    slots = values.select(F.col(values.columns[0]).bitwiseAND(BITMAP_SLOTS - 1).alias("slot"))
    bits = F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")
    found = slots.groupBy(F.expr("slot div 64").alias("at")).agg(bits).toArrow()
    words = np.zeros(BITMAP_SLOTS // 64, np.int64)
    words[found["at"].to_numpy()] = found["bits"].to_numpy()
    return words.view(np.uint8)


def bitmap(values: DataFrame) -> np.ndarray:
    """Which values of the low bits occur in a table of one bigint column.

    ``bitmap(x)[v & (BITMAP_SLOTS - 1)]`` holds for every v in the table and for few others, as long as
    the table has fewer rows than slots. It lets tasks drop most rows before an exact join.
    """
    return np.unpackbits(packed_bitmap(values), bitorder="little").view(bool)
