"""Ordinal quality model: grades of text from hashed features.

A cumulative-link model: one weight per feature gives a text its score, and the
chance of at least grade k is ``sigmoid(score - threshold_k)``, with one threshold
per grade above the lowest. The weights are shared by all grades, and the
thresholds come out in order. The sum of the chances is the expected grade; the
chance of the highest grade, the tail probability, decides on selection.

Features of a text, each hashed to one of ``SLOTS``: its words without case and
punctuation, the words' beginnings, and, by how large a share of the words they
make up, the words' last two characters and words that repeat the one before.

Only fitting gathers anything: features of at most ``max_rows`` rated texts, chosen by a
hash of their id from all ratings. Scoring is a column expression over whole texts.
A null or empty text has no features and gets the score 0, which the thresholds judge like
any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitlens.llm import grams

SLOTS = 1 << 18
MAX_ROWS = 12_000
PART_ROWS = 1000
MAX_FEATURES = 512
SHARES = (0.02, 0.1, 0.4)

_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_PLACE = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def features(text: np.ndarray) -> np.ndarray:
    """The distinct feature slots of a text given as UTF-8 bytes."""
    letters = np.where(_LETTER[text], text, 32).astype(np.uint8)
    words = grams.word_hashes(letters)
    if not len(words):
        return np.zeros(0, np.int64)
    starts, ends = grams.word_spans(letters)
    at = starts[:, None] + np.arange(5)
    begin = np.where(at < ends[:, None], letters[np.minimum(at, len(text) - 1)] | 32, 0).astype(np.uint64)
    _, ends = grams.word_spans(text)
    last = text[ends - 1].astype(np.int64) * 256 + text[np.maximum(ends - 2, 0)]
    raw = grams.word_hashes(text)
    last = np.append(last, np.full((raw[1:] == raw[:-1]).sum(), 65536))
    kinds, counts = np.unique(last, return_counts=True)
    share = np.searchsorted(SHARES, counts / len(raw)).astype(np.uint64)
    shapes = grams.mix(kinds.astype(np.uint64) * np.uint64(8) + share + np.uint64(1 << 40))
    return np.unique(np.concatenate([words, grams.mix((begin * _PLACE).sum(1)), shapes]) % np.uint64(SLOTS)).astype(np.int64)


@dataclass(frozen=True)
class QualityModel:
    """Weights by feature slot, and the ordered thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, slots: list[np.ndarray]) -> np.ndarray:
        """Per text, the chance of at least each grade above the lowest."""
        scores = np.array([self.weights[x].sum() for x in slots])
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def fit(slots: list[np.ndarray], grades: np.ndarray, max_features: int = MAX_FEATURES, ridge: float = 1.0) -> QualityModel:
    """Newton's method on the likelihoods of all events "at least grade k".

    Only the ``max_features`` features that differ most with the grade, in standard errors,
    get a weight. Without ratings of at least two grades the model accepts every text.
    """
    levels = int(grades.max(initial=0))
    if not len(grades) or grades.min() == levels:
        return QualityModel(np.zeros(SLOTS), np.full(max(levels, 1), -50.0))

    def parts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Row and slot of every feature, some texts at a time: all at once would take many times their size."""
        for start in range(0, len(slots), PART_ROWS):
            part = slots[start : start + PART_ROWS]
            yield np.repeat(np.arange(start, start + len(part)), [len(x) for x in part]), np.concatenate(part)

    centred = grades - grades.mean()
    found, summed = np.zeros(SLOTS), np.zeros(SLOTS)
    for rows, flat in parts():
        found += np.bincount(flat, minlength=SLOTS)
        summed += np.bincount(flat, centred[rows], SLOTS)
    strength = np.abs(summed) / np.sqrt(np.maximum(found, 1))
    strength[found < 5] = 0
    chosen = np.argsort(-strength, kind="stable")[:max_features]
    column = np.full(SLOTS, -1)
    column[chosen] = np.arange(len(chosen))
    x = np.zeros((len(slots), len(chosen) + levels), np.float32)
    for rows, flat in parts():
        kept = column[flat] >= 0
        x[rows[kept], column[flat[kept]]] = 1

    beta = np.zeros(x.shape[1])
    penalty = np.append(np.full(len(chosen), ridge), np.full(levels, 1e-3))
    for _ in range(25):
        slope, curve = penalty * beta, np.diag(penalty)
        for k in range(levels):
            x[:, len(chosen) :] = 0
            x[:, len(chosen) + k] = -1
            chance = 1 / (1 + np.exp(-np.clip(x @ beta, -50, 50)))
            slope = slope + (chance - (grades > k)) @ x
            curve = curve + (x * (chance * (1 - chance)).astype(np.float32)[:, None]).T @ x
        step = np.linalg.solve(curve, slope)
        beta -= step * min(1, 4 / np.abs(step).max())
        if np.abs(step).max() < 1e-4:
            break
    weights = np.zeros(SLOTS)
    weights[chosen] = beta[: len(chosen)]
    return QualityModel(weights, np.sort(beta[len(chosen) :]))


def fit_ratings(docs: DataFrame, ratings: DataFrame, max_rows: int = MAX_ROWS) -> QualityModel:
    """Fit on the texts of ``docs`` (doc_id, text) rated in ``ratings`` (doc_id, grade from 0)."""

    @F.arrow_udf("array<int>")
    def slots_of(text: pa.Array) -> pa.Array:
        return grams.lists([features(x) for x in grams.texts(text)], pa.int64()).cast(pa.list_(pa.int32()))

    chosen = ratings.select("doc_id", "grade").dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", slots_of("text").alias("slots"))
    rows = rows.toArrow()
    slots = rows["slots"].combine_chunks()
    flat, ends = slots.values.to_numpy(), slots.offsets.to_numpy()
    return fit(np.split(flat, ends[1:-1]) if len(rows) else [], rows["grade"].to_numpy().astype(int))


def quality(model: QualityModel, text: Column) -> Column:
    """A struct of expected_grade and tail_probability for a text column."""

    @F.arrow_udf("struct<expected_grade: double, tail_probability: double>")
    def score(text: pa.Array) -> pa.Array:
        chances = model.chances([features(x) for x in grams.texts(text)])
        return pa.StructArray.from_arrays(
            [pa.array(chances.sum(1)), pa.array(chances[:, -1])], ["expected_grade", "tail_probability"]
        )

    return score(text)


def document_grades(labels: DataFrame) -> DataFrame:
    """Grades from two labels: 0 for toxic texts, 1 for others of poor quality, 2 for good ones."""
    grade = F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality") + 1)
    return labels.select("doc_id", grade.alias("grade"))


def scored_documents(docs: DataFrame, labels: DataFrame, least: float = 0.25) -> DataFrame:
    """``docs`` with the columns quality_score (the struct of ``quality``) and quality_kept."""
    model = fit_ratings(docs, document_grades(labels))
    scored = docs.withColumn("quality_score", quality(model, F.col("text")))
    return scored.withColumn("quality_kept", F.col("quality_score.tail_probability") >= least)


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Expected grade, chance of the best grade and decision for every document."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{x}.parquet") for x in ("documents", "labels"))
    return scored_documents(docs.select("doc_id", "text"), labels).select(
        "doc_id", "quality_score.*", F.col("quality_kept").alias("kept")
    )
