"""Token counts of texts under a unigram vocabulary.

A text is cut into pre-tokens, and each pre-token into the pieces with the largest sum of log
probabilities. Distinct pre-tokens go into a trie of bytes: a node keeps the best score and piece
count of the bytes up to it, so words with a common beginning compute that part once, and the end
of a word keeps its count. The trie belongs to a task and starts anew when it reaches
``MAX_NODES``; counts don't depend on that.

Vocabulary files of byte pairs list pieces by rank and carry no probabilities. Ranks fall with
frequency, so the piece of rank r gets -log(r + 2), after Zipf's law. Every single byte is a
piece, which covers any text. A null or empty text has 0 tokens.
"""

from __future__ import annotations

import base64
import math
import os
import re

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How public byte-pair vocabularies cut a text before looking for pieces.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_PRE_TOKEN = regex.compile(PRE_TOKEN)
# White space as the pattern above sees it, which leaves out four separators that re counts as such.
_CHUNK = re.compile(r"[^\S\x1c-\x1f]*+[\S\x1c-\x1f]++|[^\S\x1c-\x1f]++")
MAX_NODES = 400_000


def read_ranks(path: str) -> dict[bytes, float]:
    """Log probabilities of the pieces in a file of base64 pieces and ranks."""
    with open(path, "rb") as lines:
        ranks = dict(line.split() for line in lines if line.strip())
    return {base64.b64decode(piece): -math.log(int(rank) + 2) for piece, rank in ranks.items()}


class PieceTrie:
    """Piece counts of words, computed once per shared beginning."""

    def __init__(self, pieces: dict[bytes, float]) -> None:
        self.pieces = pieces
        self.beginnings = {piece[:k] for piece in pieces for k in range(len(piece) + 1)}
        self.ending: dict[bytes, list[tuple[int, float]]] = {}
        self.clear()

    def clear(self) -> None:
        self.children: dict[int, int] = {}
        self.scores, self.lengths = [0.0], [0]
        # The longest ending of a node's bytes that begins a piece: it holds all pieces that end here.
        self.tails = [b""]

    def count(self, word: str) -> int:
        """Pieces of the best cut; of equally good ones, the one with fewer."""
        if len(self.scores) > MAX_NODES:
            self.clear()
        children, path = self.children, [0]
        for byte in word.encode("utf-8", "replace"):
            key = path[-1] << 8 | byte
            node = children.get(key)
            if node is None:
                node = children[key] = self._add(path, byte)
            path.append(node)
        return self.lengths[path[-1]]

    def _add(self, path: list[int], byte: int) -> int:
        tail = self.tails[path[-1]] + bytes((byte,))
        while tail not in self.beginnings:
            tail = tail[1:]
        ending = self.ending.get(tail)
        if ending is None:
            starts = (tail[k:] for k in range(len(tail)))
            ending = self.ending[tail] = [(len(x), self.pieces[x]) for x in starts if x in self.pieces]
        best, fewest = -math.inf, 0
        for size, score in ending:
            before = path[-size]
            score += self.scores[before]
            if score > best or score == best and self.lengths[before] + 1 < fewest:
                best, fewest = score, self.lengths[before] + 1
        self.scores.append(best)
        self.lengths.append(fewest)
        self.tails.append(tail)
        return len(self.scores) - 1


class TextCounter:
    """Token counts of texts. White space and the characters after it make up a chunk, which no
    pre-token leaves, so a chunk that comes again is looked up as a whole."""

    def __init__(self, pieces: dict[bytes, float]) -> None:
        self.trie = PieceTrie(pieces)
        self.chunks: dict[str, int] = {}

    def __call__(self, text: str) -> int:
        if len(self.chunks) > MAX_NODES:
            self.chunks.clear()
        chunks, total = self.chunks, 0
        for chunk in _CHUNK.findall(text):
            found = chunks.get(chunk)
            if found is None:
                found = chunks[chunk] = sum(map(self.trie.count, _PRE_TOKEN.findall(chunk)))
            total += found
        return total


def token_count(text: Column, pieces: dict[bytes, float]) -> Column:
    """The number of tokens of a text column. ``pieces`` must hold every single byte."""
    if missing := [b for b in range(256) if bytes([b]) not in pieces]:
        raise ValueError(f"the vocabulary lacks the single bytes {missing}")
    counters: list[TextCounter] = []

    def count(column: pa.Array) -> pa.Array:
        if not counters:
            counters.append(TextCounter(pieces))
        return pa.array([counters[0](text.as_py() or "") for text in column], pa.int64())

    return F.arrow_udf(count, "bigint")(text)


def document_tokens(spark, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, by default with the byte-pair ranks in TOKENIZER_DIR."""
    pieces = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return docs.select("doc_id", token_count(F.col("text"), pieces).alias("n_tokens"))
