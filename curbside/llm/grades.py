"""Grade texts with an ordinal cumulative-link regression.

A text's score is a sum of hashed word weights, shared by all grades. Ordered
thresholds cut the score into grades: the chance of a grade above ``k`` is
``sigmoid(score - threshold[k])``. From that follow the expected grade and the
chance of the top grade, by which texts are selected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.scratch import Scratch, stored
from curbside.llm.text_arrays import TextBlock, owners, run_bounds, span_codes, text_blocks, word_bounds

BUCKETS = 1 << 18
FITTED_TEXTS = 20_000
EPOCHS = 12
# Buckets met in fewer of the fitted texts carry no weight.
LEAST_TEXTS = 10
RATE = 0.5
DECAY = 1e-5
# The top grade must be at least this likely for a text to be kept.
KEEP_FROM = 0.7

GRADES = "doc_id long, expected_grade double, top_grade_chance double, kept boolean"


_LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])


def _features(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, bucket, weight) of words and word shapes: weights are square roots of counts, each text of length 1."""
    starts, ends, first = word_bounds(block)
    text_of = owners(first)
    shapes = block.data.copy()
    shapes[(shapes >= 97) & (shapes <= 122) | (shapes >= 128)] = 97
    shapes[(shapes >= 65) & (shapes <= 90)] = 65
    shapes[(shapes >= 48) & (shapes <= 57)] = 48
    edge = np.maximum(starts, ends - 4)
    shape_codes = span_codes(TextBlock(block.rows, shapes, block.bounds), edge, ends)
    letters, letters_end, letters_first = run_bounds(block, ~_LETTERS[block.data])
    codes = np.concatenate((span_codes(block, letters, letters_end, lower=True), shape_codes ^ np.uint64(0xABCDEF)))
    keys = np.concatenate((owners(letters_first), text_of)) * BUCKETS + (codes % np.uint64(BUCKETS)).astype(np.int64)
    keys, counts = np.unique(keys, return_counts=True)
    texts, weights = keys // BUCKETS, np.sqrt(counts)
    norms = np.sqrt(np.bincount(texts, weights ** 2, minlength=len(first) - 1))
    return texts, keys % BUCKETS, weights / norms[texts] if len(texts) else weights


def least_texts(fitted: int) -> float:
    """How many of the fitted texts a bucket must be met in to carry weight."""
    return min(LEAST_TEXTS, fitted / 10)


class OrdinalModel:
    """Shared weights and ordered thresholds, fitted by stochastic gradient descent with adaptive steps."""

    def __init__(self, grades: int):
        self.weights = np.zeros(BUCKETS)
        self.first = -1.0
        self.gaps = np.ones(max(grades - 2, 0))

    @property
    def thresholds(self) -> np.ndarray:
        return self.first + np.concatenate(([0.0], np.cumsum(self.gaps)))

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, seed: int = 1) -> "OrdinalModel":
        random = np.random.RandomState(seed)
        steps = np.full(BUCKETS, 1e-3)
        known = np.bincount(np.concatenate([at for at, _ in rows]), minlength=BUCKETS) >= least_texts(len(rows))
        rows = [(at[known[at]], x[known[at]]) for at, x in rows]
        for epoch in range(EPOCHS):
            for i in random.permutation(len(rows)):
                at, x = rows[i]
                score, cuts, grade = self.weights[at] @ x, self.thresholds, grades[i]
                above = 1 / (1 + np.exp(np.clip(cuts - score, -30, 30)))
                bounds = np.concatenate(([1.0], above, [0.0]))
                slopes = np.concatenate(([0.0], above * (1 - above), [0.0]))
                chance = max(bounds[grade] - bounds[grade + 1], 1e-9)
                pull = (slopes[grade] - slopes[grade + 1]) / chance
                gradient = pull * x - DECAY * self.weights[at]
                steps[at] += gradient ** 2
                self.weights[at] += RATE * gradient / np.sqrt(steps[at])
                rate = 0.05 / (1 + epoch)
                by_cut = np.zeros(len(cuts))
                if grade > 0:
                    by_cut[grade - 1] -= slopes[grade] / chance
                if grade < len(cuts):
                    by_cut[grade] += slopes[grade + 1] / chance
                self.first += rate * by_cut.sum()
                self.gaps = np.maximum(self.gaps + rate * np.cumsum(by_cut[::-1])[::-1][1:], 0.05)
        return self

    def chances_above(self, scores: np.ndarray) -> np.ndarray:
        """For each text, the chance of a grade above each threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -30, 30)))


def fit_grades(rated: DataFrame) -> OrdinalModel | None:
    """Fit on ``text`` and integer ``grade`` (from 0), at most ``FITTED_TEXTS`` rows chosen by a hash of the text.

    Rows with a null in either column are left out. None without two different grades.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                texts, buckets, weights = _features(block)
                part = batch.column(1).slice(block.rows.start, block.rows.stop - block.rows.start)
                yield _rated(part, np.searchsorted(texts, np.arange(len(part) + 1)), buckets, weights)

    chosen = rated.where(F.col("text").isNotNull() & F.col("grade").isNotNull()).select("text", F.col("grade").cast("int"))
    chosen = chosen.orderBy(F.xxhash64("text", "grade")).limit(FITTED_TEXTS)
    with Scratch(rated.sparkSession) as scratch:
        described = scratch.keep(chosen.mapInArrow(describe, _RATED))
        # Most buckets are met in few texts and will carry no weight; they stay behind.
        counts = described.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count()
        known = np.zeros(BUCKETS, bool)
        known[[r.bucket for r in counts.where(F.col("count") >= least_texts(described.count())).select("bucket").toLocalIterator()]] = True
        shared = rated.sparkSession.sparkContext.broadcast(known)

        def keep_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                buckets = np.asarray(batch.column(1).flatten())
                kept = shared.value[buckets]
                bounds = np.concatenate(([0], np.cumsum(batch.column(1).value_lengths())))
                yield _rated(batch.column(0), np.concatenate(([0], np.cumsum(kept)))[bounds], buckets[kept], np.asarray(batch.column(2).flatten())[kept])

        found = described.mapInArrow(keep_known, _RATED).toArrow().combine_chunks()
    grades = found["grade"].to_numpy()
    if len(np.unique(grades)) < 2:
        return None
    bounds = np.cumsum(found["buckets"].combine_chunks().value_lengths())[:-1]
    rows = list(zip(*(np.split(found[c].combine_chunks().flatten().to_numpy(), bounds) for c in ("buckets", "weights"))))
    return OrdinalModel(int(grades.max()) + 1).fit(rows, grades)


_RATED = "grade int, buckets array<int>, weights array<float>"


def _rated(grades: pa.Array, bounds: np.ndarray, buckets: np.ndarray, weights: np.ndarray) -> pa.RecordBatch:
    offsets = pa.array(bounds, pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x, kind)) for x, kind in ((buckets, pa.int32()), (weights.astype(np.float32), pa.float32()))]
    return pa.RecordBatch.from_arrays([grades, *lists], ["grade", "buckets", "weights"])


def graded(docs: DataFrame, rated: DataFrame) -> DataFrame:
    """(doc_id, expected_grade, top_grade_chance, kept) for each row of ``docs`` (``doc_id``, ``text``).

    The model is fitted on ``rated``. A text is kept if its top grade is at least
    ``KEEP_FROM`` likely. Null text is graded as empty. Without two different
    grades to learn from, both numbers are null and everything is kept.
    """
    held = docs.sparkSession.sparkContext.broadcast(fit_grades(rated))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, names = held.value, [x.split()[0] for x in GRADES.split(", ")]
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                ids = batch.column(0).slice(block.rows.start, block.rows.stop - block.rows.start)
                if model is None:
                    nothing = pa.nulls(len(ids), pa.float64())
                    yield pa.RecordBatch.from_arrays([ids, nothing, nothing, pa.array([True] * len(ids))], names)
                    continue
                texts, buckets, weights = _features(block)
                above = model.chances_above(np.bincount(texts, model.weights[buckets] * weights, minlength=len(ids)))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(above.sum(axis=1)), pa.array(above[:, -1]), pa.array(above[:, -1] >= KEEP_FROM)], names)

    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, GRADES), "grades")


def rated_texts(docs: DataFrame, grades: DataFrame) -> DataFrame:
    """(text, grade) of ``FITTED_TEXTS`` graded documents at most, chosen by a hash of their id.

    Only the chosen ids and grades travel to the documents, so no other text is moved.
    """
    chosen = grades.select("doc_id", "grade").orderBy(F.xxhash64("doc_id"), "doc_id").limit(FITTED_TEXTS)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "grade")


def document_grades(labels: DataFrame) -> DataFrame:
    """(doc_id, grade) from ``quality`` and ``toxic``: 0 toxic, 1 neither toxic nor good, 2 good.

    A null in either column, or a null ``doc_id``, gives no grade; of several ratings of a document the lowest counts.
    """
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    usable = F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & F.col("quality").isNotNull()
    return labels.where(usable).groupBy("doc_id").agg(F.min(grade).alias("grade")).where(F.col("grade").isNotNull())
