"""Find passages of benchmark items in documents, reworded ones included.

1. All documents are read once to count in how many each word of the benchmark occurs and to
   project their passages' word counts at random onto ``SKETCH_ROWS`` rows. With the counts
   as inverse document frequencies, the singular vectors of this small matrix are those of
   the corpus's TF-IDF passages, up to the error of a randomised decomposition: the latent space.
2. All documents are read again in windows about as long as the items. Windows whose latent vector
   has a high cosine with an item's are candidates.
3. A candidate counts if the longest common subsequence of its words and the item's, weighted by
   inverse document frequency, makes up ``SURE`` of the item, or ``LIKELY`` if the answer is
   there too. The answer is the item's ``answer``, or else its last sentence.

Only words of the benchmark matter, and of these only the ones in less than ``COMMON`` of the
documents; an item with few of these is judged by all its words. A window whose words weigh too little for step 3
is passed over before step 2. Items are taken in blocks of ``BLOCK_WORDS`` words, so what the tasks
count and are sent is bounded; a larger benchmark means more passes.

Case and punctuation don't count. Null and empty texts and items match nothing. Repeated items
each give their own rows; repeated documents with one id give one row per item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.llm import grams
from splitlens.llm.tallies import tally

BLOCK_WORDS = 40_000
SKETCH_ROWS, RANK = 256, 128
PASSAGE = 32
LEAST_COSINE = 0.5
COMMON = 0.05
FEW_WORDS = 5
LIKELY, SURE = 0.5, 0.7


def common_share(item: np.ndarray, text: np.ndarray, weights: np.ndarray) -> float:
    """Weight of the longest common subsequence as a share of the item's weight."""
    best = np.zeros(len(text) + 1)
    for word in item:
        taken = best[:-1] + np.where(text == word, weights[word], 0.0)
        best[1:] = np.maximum.accumulate(np.maximum(best[1:], taken))
    return float(best[-1] / weights[item].sum())


class Space:
    """Some items, the words that count for them, and the latent space of these words."""

    def __init__(self, items: dict[int, np.ndarray], answers: dict[int, np.ndarray], counted: np.ndarray, weights: np.ndarray, sketch: np.ndarray) -> None:
        self.counted, self.weights = counted, np.where(counted, weights, 0)
        self.items, self.answers = ({i: x[counted[x]] for i, x in texts.items()} for texts in (items, answers))
        # Right singular vectors from the small side of the sketch.
        scaled = sketch * self.weights
        values, left = np.linalg.eigh(scaled @ scaled.T)
        kept = np.flatnonzero(values > 1e-9 * max(values[-1], 1e-300))[-RANK:]
        self.latent = ((left[:, kept].T @ scaled) / np.sqrt(values[kept])[:, None] * self.weights).T.astype(np.float32)
        width = {i: max(8, 1 << (len(x) - 1).bit_length()) for i, x in items.items()}
        self.sizes = {size: np.array([i for i in items if width[i] == size]) for size in sorted(set(width.values()))}
        self.mass = {size: np.array([self.weights[self.items[i]].sum() for i in found]) for size, found in self.sizes.items()}
        self.vectors = {size: np.array([self._unit(self.items[i]) for i in found]) for size, found in self.sizes.items()}

    def _unit(self, numbers: np.ndarray) -> np.ndarray:
        vector = self.latent[numbers].sum(0)
        return vector / max(float(np.linalg.norm(vector)), 1e-12)

    def matches(self, n_words: int, at: np.ndarray, number: np.ndarray) -> dict[int, tuple[float, float]]:
        """Items found in a text of ``n_words``, given the places and numbers of its known words."""
        at, number = at[self.counted[number]], number[self.counted[number]]
        found: dict[int, tuple[float, float]] = {}
        if not len(at):
            return found
        mass = np.append(0, np.cumsum(self.weights[number]))
        summed = None
        for size, items in self.sizes.items():
            starts = np.arange(0, n_words, size // 4)
            low, high = np.searchsorted(at, starts), np.searchsorted(at, starts + size)
            # A window holds at least three quarters of an item that it is laid over best.
            held = mass[high] - mass[low]
            heavy = np.flatnonzero(held >= 0.75 * LIKELY * self.mass[size].min())
            if not len(heavy):
                continue
            if summed is None:
                summed = np.zeros((len(at) + 1, self.latent.shape[1]))
                np.cumsum(self.latent[number], 0, out=summed[1:])
            vectors = (summed[high[heavy]] - summed[low[heavy]]).astype(np.float32)
            lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors)) + np.float32(1e-12)
            cosines = vectors @ self.vectors[size].T
            window, k = np.nonzero(cosines >= LEAST_COSINE * lengths[:, None])
            enough = held[heavy[window]] >= 0.75 * LIKELY * self.mass[size][k]
            for window, k in zip(window[enough].tolist(), k[enough].tolist()):
                item, start = int(items[k]), starts[heavy[window]]
                words_near = number[slice(*np.searchsorted(at, (start - size, start + 2 * size)))]
                share = self._share(self.items[item], words_near)
                if share >= SURE or share >= LIKELY and self._share(self.answers[item], words_near) >= SURE:
                    found[item] = max(found.get(item, (0.0, 0.0)), (share, float(cosines[window, k] / lengths[window])))
        return found

    def _share(self, item: np.ndarray, text: np.ndarray) -> float:
        """The common share, or 0 if even without regard to order too few words are common."""
        present = np.zeros(len(self.weights), bool)
        present[text] = True
        both = self.weights[item[present[item]]].sum()
        return common_share(item, text, self.weights) if both >= LIKELY * self.weights[item].sum() > 0 else 0.0


class Matcher:
    """One block of the benchmark, to be looked for in documents."""

    def __init__(self, ids: list, items: list[np.ndarray], answers: list[np.ndarray], docs: DataFrame) -> None:
        self.ids, self.vocabulary = ids, grams.Vocabulary(np.concatenate(items + answers))
        items, answers = ([self.vocabulary.find(x)[1] for x in texts] for texts in (items, answers))
        found, sketch, total = self._read(docs)
        weights = np.log((total + 1) / (found + 1)) + 1e-3
        rare = found < COMMON * total
        # Items with few rare words are judged by all of theirs, in a space of their own.
        telling = np.array([rare[x].sum() >= FEW_WORDS for x in items])
        others = np.isin(np.arange(len(rare)), np.concatenate([[], *(x for x, told in zip(items, telling) if not told)]))
        self.spaces = [
            Space({i: items[i] for i in chosen}, {i: answers[i] for i in chosen}, counted, weights, sketch)
            for chosen, counted in ((np.flatnonzero(telling), rare), (np.flatnonzero(~telling), others))
            if len(chosen)
        ]

    def _read(self, docs: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
        """Documents per word, the random projection of all passages, and the number of documents."""
        vocabulary, n = self.vocabulary, len(self.vocabulary.words)

        def count(batch: pa.RecordBatch, total: np.ndarray) -> None:
            random = np.random.default_rng([TaskContext.get().partitionId(), int(total[0])])
            for text in grams.texts(batch.column(0)):
                total[0] += 1
                at, number = vocabulary.find(grams.term_hashes(text))
                if len(at):
                    total[1 + np.unique(number)] += 1
                    passage = at // PASSAGE
                    row = random.integers(1, SKETCH_ROWS + 1, passage[-1] + 1)[passage]
                    sign = random.choice(np.array([-1, 1], np.int32), passage[-1] + 1)[passage]
                    np.add.at(total, 1 + row * n + number, sign)

        total = tally(docs.select("text"), 1 + (SKETCH_ROWS + 1) * n, count)
        return total[1 : 1 + n], total[1 + n :].reshape(SKETCH_ROWS, n).astype(float), int(total[0])

    def matches(self, text: np.ndarray) -> dict[int, tuple[float, float]]:
        """Per item found in a text: common share and cosine of its best window."""
        words = grams.term_hashes(text)
        at, number = self.vocabulary.find(words)
        return {i: best for space in self.spaces for i, best in space.matches(len(words), at, number).items()}


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, common_share, cosine) for each item of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text)."""
    grams.bound_batches(docs.sparkSession)
    kind = "doc_id bigint, item_id bigint, common_share double, cosine double"
    result = docs.sparkSession.createDataFrame([], kind)
    last_sentence = F.regexp_extract("text", r"([^.!?\n]+)[.!?\s]*$", 1)
    answer = F.col("answer") if "answer" in benchmark.columns else last_sentence
    rows = benchmark.select(F.col("item_id").cast("bigint"), "text", answer.alias("answer")).toLocalIterator()
    hashed = lambda text: grams.term_hashes(np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8))
    items = ((item_id, hashed(text), hashed(answer)) for item_id, text, answer in rows)
    for block in grams.blocks((x for x in items if len(x[1])), BLOCK_WORDS):
        matcher = docs.sparkSession.sparkContext.broadcast(Matcher(*map(list, zip(*block)), docs))

        def search(batches: Iterator[pa.RecordBatch], matcher=matcher) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for doc_id, text in zip(batch.column(0).to_pylist(), grams.texts(batch.column(1))):
                    found += [(doc_id, matcher.value.ids[k], *best) for k, best in matcher.value.matches(text).items()]
                columns = zip(*found) if found else [()] * 4
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "item_id", "common_share", "cosine"])

        result = result.union(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(search, kind))
    best = F.max(F.struct("common_share", "cosine")).alias("best")
    return result.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def document_contamination(spark, sf_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    docs, benchmark = (spark.read.parquet(f"{sf_dir}/{x}.parquet") for x in ("documents", "benchmark"))
    return contaminated(docs, benchmark)
