"""Encode texts as SentencePiece ids, and decode ids to texts.

Texts are cut at spaces and line ends, which no piece spans. Each distinct word is
merged once: of all neighbouring pieces that together form a piece, the one with
the best score is joined first, until none is left. That is how byte-pair
models encode, so ids equal those of the ``sentencepiece`` library. Characters
without a piece become the pieces of their bytes, so every text can be decoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.merges import MergeTable, WordStore, gather
from curbside.llm.text_arrays import TextBlock, span_codes, text_blocks

WORDS_HELD = 2_000_000
_SPACE_PIECE = "▁"


class Pieces:
    """A byte-pair piece table that adds a space before each text and changes no character."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        table = SentencePieceProcessor(model_proto=model)
        texts = [table.id_to_piece(i) for i in range(table.get_piece_size())]
        special = [table.is_control(i) or table.is_unknown(i) or table.is_byte(i) for i in range(len(texts))]
        ids = {t: i for i, t in enumerate(texts) if not special[i]}
        order = {i: rank for rank, i in enumerate(sorted(ids.values(), key=lambda i: -table.get_score(i)))}
        pairs = [(ids[t[:k]], ids[t[k:]], i, order[i]) for t, i in ids.items() for k in range(1, len(t)) if t[:k] in ids and t[k:] in ids]
        self._merges = MergeTable(*np.array(pairs, np.int64).reshape(-1, 4).T)
        self._of_char = np.full(0x110000, -1, np.int32)
        for t, i in ids.items():
            if len(t) == 1:
                self._of_char[ord(t)] = i
        self._of_char[32] = self._of_char[ord(_SPACE_PIECE)]
        self._of_byte = np.array([table.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        plain = [b"" if s else t.replace(_SPACE_PIECE, " ").encode() for t, s in zip(texts, special)]
        for b, i in enumerate(self._of_byte):
            plain[i] = bytes([b])
        self._bytes = np.frombuffer(b"".join(plain), np.uint8)
        self._byte_counts = np.fromiter(map(len, plain), np.int64, len(plain))
        self._byte_starts = np.cumsum(self._byte_counts) - self._byte_counts
        self._known = WordStore()

    def _learn(self, data: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> None:
        points = np.frombuffer(data.tobytes().decode(errors="replace").encode("utf-32-le"), np.uint32)
        leads = (data & 0xC0) != 0x80
        found = np.full(len(data), -1, np.int32)
        found[leads] = self._of_char[points]
        whole = found[np.maximum.accumulate(np.where(leads, np.arange(len(data)), 0))] >= 0
        symbols = np.where(whole, found, self._of_byte[data])
        used = leads | ~whole
        counts = np.add.reduceat(used.astype(np.int64), np.cumsum(lengths) - lengths)
        self._known.add(codes, *self._merges.apply(symbols[used], counts))

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For blocks of texts: all ids end to end, and where each text's ids begin and the last ones end."""
        for block in text_blocks(texts):
            if len(self._known) > WORDS_HELD:
                self._known = WordStore()
            sizes = np.diff(block.bounds)
            filled = sizes > 0
            if not filled.any():
                yield np.empty(0, np.int32), np.zeros(len(sizes) + 1, np.int64)
                continue
            data = np.insert(block.data, block.bounds[:-1][filled], 32)
            bounds = np.concatenate(([0], np.cumsum(sizes + filled)))
            space, line = data == 32, data == 10
            opens = space | line
            opens[1:] &= ~(space[1:] & space[:-1])
            opens[1:] |= line[:-1]
            opens[bounds[:-1][filled]] = True
            starts = np.flatnonzero(opens)
            ends = np.append(starts[1:], len(data))
            codes, sample, word = np.unique(span_codes(TextBlock(block.rows, data, bounds), starts, ends),
                                            return_index=True, return_inverse=True)
            new = self._known.lacks(codes)
            if new.any():
                at = sample[new]
                self._learn(gather(data, starts[at], ends[at] - starts[at]), ends[at] - starts[at], codes[new])
            begins, counts = (x[word] for x in self._known.spans(codes))
            stops = np.concatenate(([0], np.cumsum(counts)))
            yield self._known.symbols(begins, counts), stops[np.searchsorted(starts, bounds)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Texts of runs of ids, without the space that encoding puts first."""
        counts = self._byte_counts[ids]
        data = gather(self._bytes, self._byte_starts[ids], counts)
        bounds = np.concatenate(([0], np.cumsum(counts)))[offsets]
        keep = np.ones(len(data), bool)
        first = bounds[:-1][np.diff(bounds) > 0]
        keep[first] = data[first] != 32
        bounds = np.concatenate(([0], np.cumsum(keep)))[bounds]
        return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data[keep]))


@lru_cache(maxsize=1)
def _pieces(model: bytes) -> Pieces:
    """One table and word store per Python worker."""
    return Pieces(model)


def _model(df: DataFrame, model_path: str):
    with open(model_path, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, n_pieces, pieces) for each row of ``docs`` (``doc_id``, ``text``).

    ``model_path`` is a SentencePiece byte-pair model without normalization; it
    is read where the job is started. Null and empty texts have no pieces.
    """
    model = _model(docs, model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _pieces(model.value)
        for batch in batches:
            at = 0
            for ids, offsets in table.encode(batch.column(1)):
                rows = batch.column(0).slice(at, len(offsets) - 1)
                at += len(rows)
                pieces = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([rows, pa.array(np.diff(offsets)), pieces], ["doc_id", "n_pieces", "pieces"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, n_pieces long, pieces array<int>")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``n_pieces``, ``pieces``) with the decoded ``text``; no pieces give an empty text."""
    model = _model(encoded, model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _pieces(model.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                lists = part.column(2).fill_null([]) if part.column(2).null_count else part.column(2)
                offsets = np.asarray(lists.offsets)
                ids = np.asarray(lists.values)[offsets[0]:offsets[-1]]
                text = table.decode(ids, offsets - offsets[0]).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, text], ["doc_id", "n_pieces", "pieces", "text"])

    return encoded.select("doc_id", "n_pieces", "pieces").mapInArrow(
        decode, "doc_id long, n_pieces long, pieces array<int>, text string")
