"""Align the tokens of two tokenizers, and count which ids overlap across a corpus.

Both tokenizers cut the same bytes. For each text the shorter list of token ends
searches the longer one, by steps that double and then by bisection. Ends found in
both lists cut the tokens into groups. Between them, the places found for neighbouring
ends bound the tokens that each token overlaps.

Overlapping ids are counted in two steps. Texts are gathered in blocks of bounded size, and
each block sends its distinct id pairs once. Totals return to the blocks in the
same form, where each document adds up those of its own pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.byte_pairs import BytePairs, with_space
from curbside.llm.merges import gather
from curbside.llm.pieces import Pieces
from curbside.llm.scratch import Scratch, stored
from curbside.llm.text_arrays import owners, text_blocks

LINKS_IN_BLOCK = 1 << 20
_TEXT_BYTES = 1 << 18
_SECOND_IDS = 1 << 20


def galloping_search(values: np.ndarray, within: np.ndarray, guess: np.ndarray) -> np.ndarray:
    """For each value the first place in ascending ``within`` that is not below it.

    The search for a value starts at its ``guess``, doubles its steps until the value lies
    between two places, and bisects between them. No value may exceed the last of ``within``.
    """
    high = np.clip(guess, 0, len(within) - 1)
    low = high - 1
    step = 1
    behind = np.flatnonzero(within[high] < values)
    while len(behind):
        low[behind] = high[behind]
        high[behind] = np.minimum(high[behind] + step, len(within) - 1)
        behind = behind[within[high[behind]] < values[behind]]
        step *= 2
    step = 1
    ahead = np.flatnonzero((low >= 0) & (within[low] >= values))
    while len(ahead):
        high[ahead] = low[ahead]
        low[ahead] = np.maximum(low[ahead] - step, -1)
        ahead = ahead[(low[ahead] >= 0) & (within[low[ahead]] >= values[ahead])]
        step *= 2
    open_ = np.flatnonzero(high - low > 1)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        below = within[middle] < values[open_]
        low[open_[below]] = middle[below]
        high[open_[~below]] = middle[~below]
        open_ = open_[high[open_] - low[open_] > 1]
    return high


class TokenLists:
    """Token ids of several texts end to end, where each text's ids begin, and the byte at which each token ends."""

    def __init__(self, ids: np.ndarray, first: np.ndarray, sizes: np.ndarray):
        self.ids, self.first = ids, first
        self.ends = np.cumsum(sizes[ids])
        self._sizes = sizes

    def of(self, texts: np.ndarray) -> "TokenLists":
        """The lists of some of the texts."""
        counts = np.diff(self.first)[texts]
        return TokenLists(gather(self.ids, self.first[:-1][texts], counts), np.concatenate(([0], np.cumsum(counts))), self._sizes)


class Alignment:
    """Groups and overlaps of texts whose tokens ``short`` and ``long`` cover the same bytes, text by text."""

    def __init__(self, short: TokenLists, long: TokenLists):
        text = owners(short.first)
        rank = np.arange(len(short.ids)) - short.first[text]
        share = np.diff(long.first) / np.maximum(np.diff(short.first), 1)
        self.reach = galloping_search(short.ends, long.ends, long.first[text] + (rank * share[text]).astype(np.int64))
        #: Tokens of each list at which a group ends.
        self.short_cuts = np.flatnonzero(long.ends[self.reach] == short.ends)
        self.long_cuts = self.reach[self.short_cuts]
        shared = np.zeros(len(short.ids), bool)
        shared[self.short_cuts] = True
        # A token overlaps the other list from where the one before it ended, or from the next token if both ended there.
        begin = np.concatenate(([0], (self.reach + shared)[:-1])) if len(shared) else self.reach
        self.overlaps = self.reach - begin + 1
        self.short_links = np.repeat(np.arange(len(short.ids)), self.overlaps)
        self.long_links = np.arange(len(self.short_links)) - np.repeat(np.cumsum(self.overlaps) - self.overlaps - begin, self.overlaps)


class _GroupText:
    """Writes groups as text: ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, ids: int):
        names = [str(i).encode() + mark for i in range(ids) for mark in (b",", b"|", b";")]
        self._bytes = np.frombuffer(b"".join(names), np.uint8)
        self._counts = np.fromiter(map(len, names), np.int64, len(names))
        self._starts = np.cumsum(self._counts) - self._counts

    def digests(self, a: TokenLists, b: TokenLists, a_cuts: np.ndarray, b_cuts: np.ndarray) -> list[str]:
        """The SHA-256 of each text's groups; '' without tokens."""
        names = np.empty(len(a.ids) + len(b.ids), np.int64)
        a_marks, b_marks = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
        a_marks[a_cuts], b_marks[b_cuts] = 1, 2
        # Within a group all tokens of the first list come before those of the second.
        a_sizes, b_sizes = np.diff(a_cuts, prepend=-1), np.diff(b_cuts, prepend=-1)
        names[np.arange(len(a.ids)) + np.repeat(np.cumsum(b_sizes) - b_sizes, a_sizes)] = 3 * a.ids.astype(np.int64) + a_marks
        names[np.arange(len(b.ids)) + np.repeat(np.cumsum(a_sizes), b_sizes)] = 3 * b.ids.astype(np.int64) + b_marks
        counts = self._counts[names]
        text = gather(self._bytes, self._starts[names], counts).tobytes()
        bounds = np.concatenate(([0], np.cumsum(counts)))[a.first + b.first]
        return [hashlib.sha256(text[s:e - 1]).hexdigest() if e > s else "" for s, e in zip(bounds[:-1], bounds[1:])]


class _Tokenizers:
    """Two tokenizers that put a space before each text, with the bytes of their ids."""

    def __init__(self, byte_pairs: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor

        self._encoders = BytePairs(byte_pairs), Pieces(pieces)
        table = SentencePieceProcessor(model_proto=pieces)
        names = [table.id_to_piece(i) for i in range(table.get_piece_size())]
        second = [bytes([int(t[3:5], 16)]) if table.is_byte(i) else t.replace("▁", " ").encode() for i, t in enumerate(names)]
        self._tables = []
        for table in (self._encoders[0].bytes_of_ids(), second):
            counts = np.fromiter(map(len, table), np.int64, len(table))
            self._tables.append((np.frombuffer(b"".join(table), np.uint8), np.cumsum(counts) - counts, counts))
        self.group_text = _GroupText(max(len(t[2]) for t in self._tables))

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, TokenLists, TokenLists]]:
        """For blocks of texts: their rows and both token lists, empty for texts whose tokens do not give the text back."""
        for block in text_blocks(texts, _TEXT_BYTES):
            part = texts.slice(block.rows.start, block.rows.stop - block.rows.start)
            both = [[np.concatenate(x) for x in zip(*((ids, np.diff(first)) for ids, first in e.encode(part)))] for e in self._encoders]
            block = with_space(block)
            good = np.ones(len(part), bool)
            for (ids, per_text), (data, starts, counts) in zip(both, self._tables):
                first = np.concatenate(([0], np.cumsum(per_text)))
                ends = np.concatenate(([0], np.cumsum(counts[ids])))[first]
                good &= np.diff(ends) == np.diff(block.bounds)
                if ends[-1] == len(block.data):
                    good &= block.per_text(gather(data, starts[ids], counts[ids]) != block.data) == 0
                else:
                    joined = gather(data, starts[ids], counts[ids]).tobytes()
                    raw = block.data.tobytes()
                    good &= [joined[s:e] == raw[t:u] for s, e, t, u in zip(ends, ends[1:], block.bounds, block.bounds[1:])]
            kept = np.flatnonzero(good)
            lists = []
            for (ids, per_text), (_, _, counts) in zip(both, self._tables):
                whole = TokenLists(ids, np.concatenate(([0], np.cumsum(per_text))), counts).of(kept)
                lists.append(TokenLists(whole.ids, np.concatenate(([0], np.cumsum(np.where(good, per_text, 0)))), counts))
            yield block.rows, *lists


@lru_cache(maxsize=1)
def _tokenizers(byte_pairs: str, pieces: bytes) -> _Tokenizers:
    """One pair of tokenizers per Python worker."""
    return _Tokenizers(byte_pairs, pieces)


_COUNTS = {"n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups_sha256": pa.string()}
#: Rows of a block are either documents or stretches of its distinct id pairs, which begin at place ``start``.
_ROW = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), *_COUNTS.items(), ("links", pa.list_(pa.int32())),
                  ("start", pa.int32()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])
_ROW_TYPE = "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<int>, start int, pairs array<long>, times array<long>"
_STRETCH = 4096


class _Block:
    """Documents whose linked id pairs are counted together; ``links`` name pairs by their place among the block's."""

    def __init__(self) -> None:
        self.parts: list[tuple[pa.Array, dict[str, np.ndarray], np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, ids: pa.Array, counts: dict[str, np.ndarray], pairs: np.ndarray, per_text: np.ndarray) -> None:
        self.parts.append((ids, counts, pairs, per_text))
        self.size += len(pairs)

    def rows(self, number: int) -> Iterator[pa.RecordBatch]:
        pairs, links, times = np.unique(np.concatenate([p[2] for p in self.parts]), return_inverse=True, return_counts=True)
        offsets = np.concatenate(([0], np.cumsum(np.concatenate([p[3] for p in self.parts]))))
        columns = {"doc_id": pa.concat_arrays([p[0] for p in self.parts])}
        columns |= {c: pa.array(np.concatenate([p[1][c] for p in self.parts]), kind) for c, kind in _COUNTS.items()}
        columns["links"] = _lists(links.astype(np.int32), offsets)
        yield _batch(number, columns)
        starts = np.arange(0, len(pairs), _STRETCH)
        if len(starts):
            bounds = np.append(starts, len(pairs))
            yield _batch(number, {"start": pa.array(starts, pa.int32()), "pairs": _lists(pairs, bounds), "times": _lists(times, bounds)})


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def _batch(number: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    columns["block"] = pa.array(np.full(n, number))
    return pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else pa.nulls(n, f.type) for f in _ROW], schema=_ROW)


def _with_totals(documents: pa.Table, known: pa.Table) -> pa.Table:
    """The documents of a block with the totals of their links; ``known`` has one row per pair of the block."""
    totals = np.zeros((2, known.num_rows + 1), np.int64)
    at = known["at"].to_numpy()
    totals[0, at], totals[1, at] = known["best"].to_numpy(), known["total"].to_numpy()
    lists = documents["links"].combine_chunks()
    bounds = np.concatenate(([0], np.cumsum(lists.value_lengths())))
    links = lists.flatten().to_numpy()
    sums = [np.diff(np.concatenate(([0], np.cumsum(t[links])))[bounds]) for t in totals]
    return documents.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"]).append_column("n_best", pa.array(sums[0])) \
        .append_column("count_sum", pa.array(sums[1])).append_column("groups_sha256", documents["groups_sha256"])


def _aligned(tokenizers: _Tokenizers, texts: pa.Array) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray], np.ndarray, np.ndarray]]:
    """For parts of ``texts``: their rows, counts and digests per text, linked id pairs end to end, and links per text."""
    for rows, a, b in tokenizers.encode(texts):
        fewer = np.diff(a.first) <= np.diff(b.first)
        for a_drives in (True, False):
            chosen = np.flatnonzero(fewer == a_drives)
            if not len(chosen):
                continue
            one, two = a.of(chosen), b.of(chosen)
            found = Alignment(one, two) if a_drives else Alignment(two, one)
            cuts = (found.short_cuts, found.long_cuts) if a_drives else (found.long_cuts, found.short_cuts)
            links = (found.short_links, found.long_links) if a_drives else (found.long_links, found.short_links)
            driving = one if a_drives else two
            per_text = np.diff(np.concatenate(([0], np.cumsum(found.overlaps)))[driving.first])
            counts = {"n_a": np.diff(one.first), "n_b": np.diff(two.first), "n_links": per_text,
                      "n_groups": np.diff(np.searchsorted(cuts[0], one.first)),
                      "groups_sha256": np.array(tokenizers.group_text.digests(one, two, *cuts), object)}
            yield rows.start + chosen, counts, one.ids[links[0]].astype(np.int64) * _SECOND_IDS + two.ids[links[1]], per_text


def aligned_tokens(docs: DataFrame, byte_pairs_path: str, pieces_path: str) -> DataFrame:
    """How two tokenizers cut each row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``byte_pairs_path`` is the file of a byte-level tokenizer of ``tokenizers``, ``pieces_path`` a
    SentencePiece byte-pair model; both are read where the job is started. Returns
    (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256): tokens, groups between
    common ends, overlapping token pairs, those whose ids overlap most often in the corpus for their
    second id (ties included), the sum of these corpus-wide counts, and a digest of the groups.

    Null and empty texts, and texts that tokens do not give back byte for byte, count as without tokens.
    Repeated rows each count and each return a row; an empty table returns none.
    """
    spark = docs.sparkSession
    with open(byte_pairs_path, encoding="utf-8") as f, open(pieces_path, "rb") as g:
        files = spark.sparkContext.broadcast((f.read(), g.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(*files.value)
        number = TaskContext.get().partitionId() << 32
        block = _Block()
        for batch in batches:
            for rows, *found in _aligned(tokenizers, batch.column(1)):
                block.add(batch.column(0).take(pa.array(rows)), *found)
                if block.size >= LINKS_IN_BLOCK:
                    yield from block.rows(number)
                    number, block = number + 1, _Block()
        if block.parts:
            yield from block.rows(number)

    with Scratch(spark) as scratch:
        rows = scratch.keep(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, _ROW_TYPE))
        pairs = rows.where(F.col("pairs").isNotNull()).select("block", "start", F.posexplode(F.arrays_zip("pairs", "times")).alias("at", "p")) \
            .select("block", (F.col("start") + F.col("at")).alias("at"), F.col("p.pairs").alias("pair"), "p.times")
        totals = scratch.keep(pairs.groupBy("pair").agg(F.sum("times").alias("total")))
        second = F.col("pair") % _SECOND_IDS
        # One row per id of the second tokenizer.
        most = F.broadcast(totals.groupBy(second.alias("second")).agg(F.max("total").alias("most")))
        known = pairs.join(totals, "pair").join(most, second == F.col("second")) \
            .select(F.col("block").alias("of_block"), "at", "total", (F.col("total") == F.col("most")).cast("long").alias("best"))
        documents = rows.where(F.col("pairs").isNull()).select("block", "doc_id", *_COUNTS, "links")
        return stored(documents.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(
            _with_totals, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"), "aligned_tokens")
