"""Remove passages that repeat an earlier document, found by hashing lines and sentences.

Texts are cut into units at line ends and after sentences. Units are compared by
a digest of their lower-case words. The earliest occurrence of a unit stays.
Later ones are removed where repeated units follow each other for at least
``MIN_WORDS`` words, so a stock phrase in an otherwise new text is left alone.
Any unit that is new, however short, ends such a run and stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.scratch import Scratch, stored
from curbside.llm.text_arrays import owners, span_codes, text_blocks, window_codes, word_bounds

MIN_WORDS = 25

_UNITS = "doc_id long, unit long, start long, end long, n_words long, digest long, digest_2 long"
_STOPS = np.isin(np.arange(256), list(b".!?"))


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places (in characters) and digests of the units of each text, numbered from 0."""
    names = [x.split()[0] for x in _UNITS.split(", ")]
    for batch in batches:
        doc_ids = batch.column(0)
        for block in text_blocks(batch.column(1)):
            starts, ends, first = word_bounds(block)
            if not len(starts):
                continue
            text_of = owners(first)
            lines = np.cumsum(block.data == 10)
            opens = np.ones(len(starts), bool)
            opens[1:] = (text_of[1:] != text_of[:-1]) | (lines[starts[1:]] != lines[starts[:-1]]) | _STOPS[block.data[ends[:-1] - 1]]
            begin = np.flatnonzero(opens)
            stop = np.append(begin[1:], len(starts))
            codes = span_codes(block, starts, ends, lower=True)
            digests = [_sequence_codes(codes ^ np.uint64(seed), begin, stop) for seed in (0, 0x5DEECE66D)]
            chars = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
            origin = chars[block.bounds[:-1]][text_of[begin]]
            number = np.arange(len(begin)) - np.searchsorted(begin, first[:-1])[text_of[begin]]
            rows = doc_ids.slice(block.rows.start).take(pa.array(text_of[begin]))
            columns = [number, chars[starts[begin]] - origin, chars[ends[stop - 1]] - origin, stop - begin,
                       *(d.view(np.int64) for d in digests)]
            yield pa.RecordBatch.from_arrays([rows, *map(pa.array, columns)], names)


def _sequence_codes(codes: np.ndarray, begin: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """One code for the words of each unit, in their order."""
    out = np.zeros(len(begin), np.uint64)
    sizes = stop - begin
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        words = codes[begin[at][:, None] + np.arange(size)].ravel()
        out[at] = window_codes(words, np.arange(0, len(words) + 1, size), int(size))[0]
    return out


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages to remove: (doc_id, start, end, n_words, kept_doc_id), places in characters of the original text.

    ``docs`` has ``doc_id`` and ``text``. ``kept_doc_id`` is the document with the
    earliest occurrence, by ``doc_id`` and then by place; where neighbouring units
    come from different documents, each has a passage of its own. A null ``doc_id`` is
    later than any other. Null and empty texts have no passages, and an empty table has none. Passages of one
    document do not overlap. Rows that repeat both ``doc_id`` and text count as one.
    """
    with Scratch(docs.sparkSession) as scratch:
        units = scratch.keep(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_units, _UNITS))
        same = ["digest", "digest_2"]
        place = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "unit")
        firsts = (units.groupBy(*same).agg(F.min(place).alias("kept"), F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") > 1).drop("n"))
        later = scratch.keep(units.join(firsts, same).where(~place.eqNullSafe(F.col("kept")))
                             .select("doc_id", "unit", "start", "end", "n_words", F.col("kept.doc_id").alias("kept_doc_id")).distinct())
        in_text = Window.partitionBy("doc_id").orderBy("unit")
        source = F.col("kept_doc_id")
        follows = F.coalesce(F.col("unit") - F.lag("unit").over(in_text) == 1, F.lit(False))
        same_source = source.eqNullSafe(F.lag(source).over(in_text))
        parts = later.withColumns({"opens_run": (~follows).cast("int"), "opens": (~follows | ~same_source).cast("int")})
        parts = parts.withColumns({"run": F.sum("opens_run").over(in_text), "passage": F.sum("opens").over(in_text)})
        parts = parts.withColumn("run_words", F.sum("n_words").over(Window.partitionBy("doc_id", "run")))
        passages = parts.where(F.col("run_words") >= MIN_WORDS).groupBy("doc_id", "passage").agg(
            F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n_words").alias("n_words"), F.first("kept_doc_id").alias("kept_doc_id"))
        return stored(passages.drop("passage"), "repeated_passages")
