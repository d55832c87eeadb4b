"""Hashes of words and word n-grams, taken from the UTF-8 bytes of Arrow columns.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Terms are runs of letters and digits,
where every character beyond ASCII counts as a letter. Hashing takes numpy some 25
times the size of what it is given, so long texts are hashed in pieces. Hashes have 64
bits and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(20240611).integers(0, 2**64, 256, np.uint64)[_LOWER]
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, 0xD6E8FEB86659FD93, np.uint64))


_POWERS = _powers(256)
PIECE = 1 << 20
BATCH_ROWS = 2000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (one to one)."""
    x = (x ^ (x >> np.uint64(32))) * _ODD
    x = (x ^ (x >> np.uint64(29))) * _ODD
    return x ^ (x >> np.uint64(32))


def texts(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each value of a string column, without copies; a null gives none."""
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    for start, end in zip(offsets[:-1], offsets[1:]):
        yield data[start:end]


def bound_batches(spark: SparkSession) -> None:
    """Let the session send tasks at most ``BATCH_ROWS`` rows at a time: by default it is 10,000, whatever the texts' size."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in parts, so that what is made of a part can be passed on before the next."""
    for batch in batches:
        for start in range(0, max(len(batch), 1), rows):
            yield batch.slice(start, rows)


def word_spans(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of each word, in bytes."""
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = ~_SPACE[text]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def pieces(text: np.ndarray) -> Iterator[np.ndarray]:
    """The text in parts of about ``PIECE`` bytes, cut at white space; a longer word stays whole."""
    while len(text) > PIECE:
        end = PIECE
        while end < len(text) and not _SPACE[text[end : end + PIECE]].any():
            end += PIECE
        end += int(_SPACE[text[end : end + PIECE]].argmax()) if end < len(text) else 0
        yield text[:end]
        text = text[end:]
    yield text


def word_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, in order."""
    return _hashes(text) if len(text) <= PIECE else np.concatenate([_hashes(x) for x in pieces(text)])


def term_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of each term, in order."""
    return word_hashes(np.where(_LETTER[text], text, np.uint8(32)))


def _hashes(text: np.ndarray) -> np.ndarray:
    global _POWERS
    starts, ends = word_spans(text)
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    if lengths.max() > len(_POWERS):
        _POWERS = _powers(2 * int(lengths.max()))
    firsts = np.cumsum(lengths) - lengths
    within = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
    codes = _BYTE_CODES[text[np.repeat(starts, lengths) + within]] * _POWERS[within]
    return mix(np.add.reduceat(codes, firsts) + lengths.astype(np.uint64))


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words; fewer words count as one run, none as none."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        out = mix(out * _ODD + words[k : k + len(out)])
    return out


def lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column of numpy arrays."""
    offsets = np.zeros(len(values) + 1, np.int32)
    np.cumsum([len(v) for v in values], out=offsets[1:])
    flat = np.concatenate(values) if values else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64), kind))


class Vocabulary:
    """Numbers for a set of words given by their hashes."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = np.unique(words)
        self.first = np.zeros(1 << 20, bool)
        self.first[(self.words >> np.uint64(44)).astype(np.int64)] = True

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of known words in a text, and their numbers."""
        at = np.flatnonzero(self.first[(words >> np.uint64(44)).astype(np.int64)])
        number = np.minimum(np.searchsorted(self.words, words[at]), len(self.words) - 1)
        known = self.words[number] == words[at]
        return at[known], number[known]


def blocks(items: Iterable[tuple], most: int) -> Iterator[list[tuple]]:
    """Lists of items (id, words, ...) of at most ``most`` words together, or of one longer item."""
    block, size = [], 0
    for item in items:
        if block and size + len(item[1]) > most:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item[1])
    if block:
        yield block
