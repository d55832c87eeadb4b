"""The best-ranked documents for each of many keyword queries, exactly, without scoring every document.

The documents are read once, into postings of the queries' terms. Each task then turns its share of the postings into
lists by term and looks for every query's best documents in them:

* The largest impact that a term has on any document bounds what it can add. For pairs of terms that
  are neighbours in some query, the lists are intersected beforehand, and the largest impact of both on one
  document is stored. Terms rarely peak together, so this is less than the sum of their own.
* A query takes its weakest terms together as long as they cannot lift a document among the best, by the lower
  of both kinds of bounds. Only documents with one of its other terms are scored, and each is given
  up as soon as the terms left cannot lift it there.

Each task passes on as many documents a query as asked for, and these are ranked.

Scores are integers. A term's weight falls with the number of documents that hold it; its impact grows with its
occurrences, less and less, and falls with the length of the document. Equal scores rank by doc_id.

Null and empty texts have no terms. Repeated documents rank one by one; rows without a doc_id are left out.
Queries that repeat an id count as one with the terms of all. Without documents or queries there are no results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitlens.llm import grams
from splitlens.llm.tallies import tally
from splitlens.session import work_dir

BLOCK_WORDS = 1_000_000  # of the queries taken together in one pass over the documents


def postings(docs: DataFrame, vocabulary: grams.Vocabulary) -> DataFrame:
    """(doc_id, n_terms, terms, counts) of each document with a term; ``terms`` are known ones, by number."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in grams.texts(batch.column(1)):
                words = grams.term_hashes(text)
                number, times = np.unique(known.value.find(words)[1], return_counts=True)
                lengths.append(len(words))
                terms.append(number)
                counts.append(times)
            columns = [batch.column(0), pa.array(lengths, pa.int64()), grams.lists(terms, pa.int64()), grams.lists(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "counts"])

    kind = "doc_id bigint, n_terms bigint, terms array<bigint>, counts array<bigint>"
    rows = docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id is not null")
    return rows.mapInArrow(count, kind).where("n_terms > 0")


class Lists:
    """Postings of some documents by term, with the largest impacts of terms and of pairs of terms."""

    def __init__(self, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_docs: int, n_terms: int) -> None:
        order = np.argsort(terms, kind="stable")
        self.docs, self.impacts, self.n_docs = docs[order], impacts[order], n_docs
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.most = np.zeros(n_terms, np.int64)
        np.maximum.at(self.most, terms, impacts)
        self.pairs: dict[tuple[int, int], int] = {}

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.starts[term], self.starts[term + 1])
        return self.docs[part], self.impacts[part]

    def impacts_on(self, docs: np.ndarray, term: int) -> np.ndarray:
        """Impact of a term on each of ``docs``, 0 without it."""
        held, impacts = self.of(term)
        at = np.minimum(np.searchsorted(held, docs), len(held) - 1)
        return np.where(held[at] == docs, impacts[at], 0)

    def ordered(self, query: np.ndarray) -> list[int]:
        """The query's terms that matter here, the weakest first."""
        query = query[self.most[query] > 0]
        return query[np.lexsort((query, self.most[query]))].tolist()

    def intersect(self, queries: list[np.ndarray]) -> None:
        """Store the largest joint impact of all pairs of neighbours in ``queries``."""
        for query in queries:
            terms = self.ordered(query)
            for pair in zip(terms, terms[1:]):
                if pair not in self.pairs:
                    short, long = sorted(pair, key=lambda t: self.starts[t + 1] - self.starts[t])
                    docs, impacts = self.of(short)
                    self.pairs[pair] = max(int((impacts + self.impacts_on(docs, long)).max()), int(self.most[long]))

    def search(self, query: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """All documents that score ``least`` (above 0) or more, and their scores."""
        terms = self.ordered(query)
        bounds = [0]  # what the k weakest terms can add up to on one document
        for k, term in enumerate(terms):
            alone = bounds[k] + int(self.most[term])
            bounds.append(min(alone, bounds[k - 1] + self.pairs[terms[k - 1], term]) if k else alone)
        weak = int(np.searchsorted(bounds, least)) - 1
        scores = np.zeros(self.n_docs, np.int64)
        for term in terms[weak:]:
            docs, impacts = self.of(term)
            scores[docs] += impacts
        open_docs = np.flatnonzero(scores)
        for k in range(weak, 0, -1):
            open_docs = open_docs[scores[open_docs] + bounds[k] >= least]
            scores[open_docs] += self.impacts_on(open_docs, terms[k - 1])
        open_docs = open_docs[scores[open_docs] >= least]
        return open_docs, scores[open_docs]


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``k`` best of ``docs`` (doc_id, text) for each of ``queries`` (item_id, text)."""
    grams.bound_batches(docs.sparkSession)
    work_dir(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    kind = "item_id bigint, doc_id bigint, score bigint"
    result = docs.sparkSession.createDataFrame([], kind)
    merged = queries.groupBy(F.col("item_id").cast("bigint")).agg(F.array_join(F.collect_set("text"), " "))
    hashed = lambda text: np.unique(grams.term_hashes(np.frombuffer(text.encode("utf-8", "replace"), np.uint8)))
    items = ((item_id, hashed(text)) for item_id, text in merged.toLocalIterator())
    for block in grams.blocks((x for x in items if len(x[1])), BLOCK_WORDS):
        ids = [item_id for item_id, _ in block]
        vocabulary = grams.Vocabulary(np.concatenate([words for _, words in block]))
        wanted = [vocabulary.find(words)[1] for _, words in block]
        n_terms = len(vocabulary.words)
        posted = postings(docs, vocabulary).checkpoint()
        n_docs, all_terms = posted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()

        def hold(batch: pa.RecordBatch, total: np.ndarray) -> None:
            np.add.at(total, batch.column(0).flatten().to_numpy(), 1)

        holders = tally(posted.select("terms"), n_terms, hold)
        weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(np.int64)
        shared = context.broadcast((wanted, weights))

        def search(batches: Iterator[pa.RecordBatch], ids=ids, shared=shared, n_docs=n_docs, all_terms=all_terms) -> Iterator[pa.RecordBatch]:
            wanted, weights = shared.value
            best = [np.zeros((2, 0), np.int64)] * len(wanted)  # scores and documents
            for batch in batches:
                doc_ids, lengths = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                terms, counts = (batch.column(c).flatten().to_numpy() for c in (2, 3))
                docs = np.repeat(np.arange(len(doc_ids)), pc.list_value_length(batch.column(2)).to_numpy())
                length = 50 + 50 * lengths * n_docs // all_terms
                impacts = weights[terms] * (10**9 * counts // (1000 * counts + 20 * length[docs]))
                lists = Lists(docs, terms, impacts, len(doc_ids), len(weights))
                lists.intersect(wanted)
                for i, query in enumerate(wanted):
                    least = int(best[i][0, -1]) if best[i].shape[1] == k else 1
                    found, scores = lists.search(query, least)
                    both = np.concatenate([best[i], [scores, doc_ids[found]]], 1)
                    best[i] = both[:, np.lexsort((both[1], -both[0]))[:k]]
            for item_id, (scores, doc_ids) in zip(ids, best):
                yield pa.RecordBatch.from_arrays([pa.array([item_id] * len(scores), pa.int64()), pa.array(doc_ids), pa.array(scores)], ["item_id", "doc_id", "score"])

        result = result.union(posted.mapInArrow(search, kind))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark, sf_dir: str) -> DataFrame:
    """The 50 best-ranked of ``documents`` for each item of ``benchmark``."""
    docs, queries = (spark.read.parquet(f"{sf_dir}/{x}.parquet") for x in ("documents", "benchmark"))
    return best_documents(docs, queries)
