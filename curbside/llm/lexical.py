"""Rank all documents for every item of a query set by the terms they share.

A term is a longest run of ASCII letters and digits and of characters outside
ASCII; A-Z count as a-z. Items are taken in blocks whose terms form a small
vocabulary. For each block the documents are reduced to counts of those terms.
The scores of a tile of documents are then one matrix product: the item counts
times the documents' term impacts. Impacts are whole numbers, and the vocabulary
is cut into tiles whose sums stay below 2**53, so float64 holds every sum exactly.

Terms are compared by 64-bit codes; two different ones share a code with a
chance of about 2**-64.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.scratch import Scratch, stored
from curbside.llm.text_arrays import owners, run_bounds, span_codes, text_blocks

ITEMS_AT_ONCE = 1024
TILE_DOCUMENTS = 1024
# Length normalisation: this many hundredths of a document's length count relative to the mean.
LENGTH_WEIGHT = 75
_TILE_SUM = 2 ** 52
_APART = np.array([not (chr(b).isalnum() or b >= 0x80) for b in range(256)])


def term_codes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For blocks of texts: the codes of all terms, and where each text's terms begin and the last ones end."""
    for block in text_blocks(texts):
        starts, ends, first = run_bounds(block, _APART[block.data])
        yield span_codes(block, starts, ends, lower=True), first


def _counted(texts: pa.Array, vocabulary: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of texts: terms in each text, then text, place in ``vocabulary`` and count of the terms found there."""
    for codes, first in term_codes(texts):
        at = np.minimum(np.searchsorted(vocabulary, codes), len(vocabulary) - 1)
        hit = vocabulary[at] == codes
        keys, counts = np.unique(owners(first)[hit] * len(vocabulary) + at[hit], return_counts=True)
        yield np.diff(first), keys // len(vocabulary), keys % len(vocabulary), counts


def _term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for n_terms, text, term, times in _counted(batch.column(1), shared.value):
                rows = batch.column(0).slice(at, len(n_terms))
                at += len(n_terms)
                offsets = pa.array(np.searchsorted(text, np.arange(len(n_terms) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (term, times)]
                yield pa.RecordBatch.from_arrays([rows, pa.array(n_terms), *lists], ["doc_id", "n_terms", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_terms long, terms array<int>, times array<int>").where("n_terms > 0")


def length_factors(n_terms: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """100 for a document of mean length, and proportionally more or less for ``LENGTH_WEIGHT`` hundredths of it."""
    scale = LENGTH_WEIGHT * documents
    if int(n_terms.max(initial=0)) * scale < 2 ** 63:
        return 100 - LENGTH_WEIGHT + n_terms * scale // all_terms
    return np.array([100 - LENGTH_WEIGHT + int(n) * scale // all_terms for n in n_terms], np.int64)


class ItemScores:
    """Scores of document tiles for a block of items (``counts``: items by vocabulary)."""

    def __init__(self, counts: np.ndarray, weights: np.ndarray):
        self._counts, self._weights = counts, weights
        # The most that each term can add to an item's score: an impact is below a million weights.
        most = [int(c) * int(w) * 1_000_000 for c, w in zip(counts.max(axis=0, initial=0), weights)]
        self._exact = np.array([m < _TILE_SUM for m in most], bool)
        self._tile, total = np.zeros(len(most), np.int64), 0
        for k, m in enumerate(most):
            self._tile[k] = total // _TILE_SUM
            total += m if m < _TILE_SUM else 0

    def of(self, documents: int, doc: np.ndarray, term: np.ndarray, times: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Items by documents, as whole numbers; ``doc``, ``term`` and ``times`` list the terms of the tile."""
        impact = self._weights[term] * (1_000_000_000 * times // (1000 * times + 8 * factors[doc]))
        scores = np.zeros((len(self._counts), documents), np.int64)
        for exact in (True, False):
            for tile in np.unique(self._tile[term[self._exact[term] == exact]]):
                part = np.flatnonzero((self._exact[term] == exact) & (self._tile[term] == tile))
                used, place = np.unique(term[part], return_inverse=True)
                kind = np.float64 if exact else np.int64
                impacts = np.zeros((len(used), documents), kind)
                impacts[place, doc[part]] = impact[part]
                scores += (self._counts[:, used].astype(kind) @ impacts).astype(np.int64)
        return scores


class Leaders:
    """The best ``k`` documents of each item so far; equal scores go to the smaller id, missing ids last."""

    def __init__(self, items: int, k: int):
        self._k = k
        self._least = np.ones(items, np.int64)
        self.item, self.doc, self.score = (np.empty(0, np.int64) for _ in range(3))
        self.missing = np.empty(0, bool)

    def add(self, scores: np.ndarray, doc: np.ndarray, missing: np.ndarray) -> None:
        item, at = np.nonzero(scores >= self._least[:, None])
        if not len(item):
            return
        item, score = np.concatenate((self.item, item)), np.concatenate((self.score, scores[item, at]))
        doc, missing = np.concatenate((self.doc, doc[at])), np.concatenate((self.missing, missing[at]))
        order = np.lexsort((doc, missing, -score, item))
        first = np.searchsorted(item[order], item[order])
        rank = np.arange(len(order)) - first
        last = order[rank == self._k - 1]
        self._least[item[last]] = score[last]
        order = order[rank < self._k]
        self.item, self.doc, self.missing, self.score = item[order], doc[order], missing[order], score[order]


def _best(counts: DataFrame, scores: ItemScores, items: int, documents: int, all_terms: int, k: int) -> DataFrame:
    """Each task's ``k`` best documents of every item."""
    shared = counts.sparkSession.sparkContext.broadcast(scores)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaders = Leaders(items, k)
        for batch in batches:
            for at in range(0, batch.num_rows, TILE_DOCUMENTS):
                ids, n_terms, terms, times = batch.slice(at, TILE_DOCUMENTS).columns
                doc = np.repeat(np.arange(len(ids)), np.diff(np.asarray(terms.offsets)))
                factors = length_factors(np.asarray(n_terms), documents, all_terms)
                found = shared.value.of(len(ids), doc, np.asarray(terms.flatten()), np.asarray(times.flatten()).astype(np.int64), factors)
                leaders.add(found, np.asarray(ids.fill_null(0)), np.asarray(ids.is_null()))
        doc = pa.array(leaders.doc, mask=leaders.missing)
        yield pa.RecordBatch.from_arrays([pa.array(leaders.item), doc, pa.array(leaders.score)], ["item", "doc_id", "score"])

    return counts.mapInArrow(best, "item long, doc_id long, score long")


def _blocks(rows: Iterator, size: int) -> Iterator[list]:
    while block := list(islice(rows, size)):
        yield block


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10, items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents with a score above 0 for each row of ``items``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns
    are ignored. Equal scores go to the smaller ``doc_id``, missing ids last. Null
    and empty texts have no terms: such items get no rows, and such documents count nowhere.
    Repeated documents are ranked one by one, and repeated items each get their own
    ranks. Empty tables give no rows. The documents are read once per ``items_at_once`` items.
    """
    spark = docs.sparkSession
    found = []
    with Scratch(spark) as scratch:
        for block in _blocks(items.select("item_id", "text").toLocalIterator(), items_at_once):
            codes = list(term_codes(pa.array([r.text for r in block], pa.string())))
            item = np.repeat(np.arange(len(block)), np.concatenate([np.diff(first) for _, first in codes]))
            vocabulary, term = np.unique(np.concatenate([c for c, _ in codes]), return_inverse=True)
            if not len(vocabulary):
                continue
            counts = scratch.keep(_term_counts(docs, vocabulary))
            documents, all_terms = counts.agg(F.count(F.lit(1)), F.sum("n_terms")).first()
            if not documents:
                continue
            holding = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
            weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(vocabulary))]
            per_item = np.zeros((len(block), len(vocabulary)), np.int32)
            np.add.at(per_item, (item, term), 1)
            best = _best(counts, ItemScores(per_item, np.array(weights, np.int64)), len(block), documents, all_terms, k)
            names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(block)], f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
            place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
            top = best.withColumn("rank", place).where(F.col("rank") <= k)
            # names holds at most items_at_once rows.
            found.append(stored(top.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"), "ranked_documents"))
    if not found:
        kind = items.schema["item_id"].dataType.simpleString()
        return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionAll, found)
