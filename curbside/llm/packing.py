"""Pack tokenized documents into training sequences with best-fit decreasing.

Each task tokenizes and packs the documents it reads, in groups of about
``GROUP_TOKENS`` tokens, so nothing is shuffled and memory stays bounded
however many documents there are. Overlong documents are cut into full windows
first. What remains goes, longest first, into the tightest window that still
has room; a segment tree over remaining capacities finds it. A group's emptiest
window is stored as sequences of power-of-two lengths, which need no padding.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.merges import MergeTable, WordStore, gather
from curbside.llm.text_arrays import span_codes, text_blocks, word_bounds

WINDOW = 4096
END_ID = 2
GROUP_TOKENS = 1 << 23
WORDS_HELD = 2_000_000
# Text that is tokenized at once; the working arrays are many times as large.
_BLOCK_BYTES = 1 << 20

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, sequence_length long")


class OpenWindows:
    """Windows by remaining capacity; the tree marks the capacities that have one."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = bytearray(2 * self._leaves)
        self._at: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, window: int) -> None:
        if not room:
            return
        self._at[room].append(window)
        node = room + self._leaves
        while node and not self._tree[node]:
            self._tree[node] = 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, window) with the least room of at least ``need``."""
        node = need + self._leaves
        if not self._tree[node]:
            while node > 1 and (node & 1 or not self._tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._tree[2 * node] else 2 * node + 1
        room = node - self._leaves
        window = self._at[room].pop()
        if not self._at[room]:
            while node and not (node < self._leaves and (self._tree[2 * node] or self._tree[2 * node + 1])):
                self._tree[node] = 0
                node >>= 1
        return room, window


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Items of each window, longest items placed first, each where it leaves the least room."""
    windows: list[list[int]] = []
    free = OpenWindows(capacity)
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = free.take(lengths[item])
        if found is None:
            found = capacity, len(windows)
            windows.append([])
        windows[found[1]].append(item)
        free.add(found[0] - lengths[item], found[1])
    return windows


def plan_sequences(doc_tokens: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) that hold every token of the documents once."""
    sequences, rest = [], []
    for doc, n in enumerate(doc_tokens):
        full = n - n % capacity
        sequences += [[(doc, at, capacity)] for at in range(0, full, capacity)]
        if n > full:
            rest.append((doc, full, n - full))
    packed = [[rest[i] for i in items] for items in best_fit([x[2] for x in rest], capacity)]
    if packed:
        emptiest = min(range(len(packed)), key=lambda w: sum(x[2] for x in packed[w]))
        packed[emptiest:emptiest + 1] = _powers_of_two(packed[emptiest])
    return sequences + packed


def _powers_of_two(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    left, out, queue = sum(x[2] for x in pieces), [], list(pieces)[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        out.append([])
        while room:
            doc, start, n = queue.pop()
            out[-1].append((doc, start, min(n, room)))
            if n > room:
                queue.append((doc, start + room, n - room))
            room -= min(n, room)
    return out


class WordTokens:
    """Token ids of texts, equal to those of the ``tokenizers`` library for the same file.

    Each distinct word is tokenized once per Python worker. Plain words, that is Latin
    letters with or without punctuation after them, are merged here, all new
    words of a batch together, which takes a fraction of the library's time;
    the library tokenizes every other word.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        model = json.loads(tokenizer_json)["model"]
        ids, ending = model["vocab"], model["end_of_word_suffix"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self._merges = MergeTable(
            *(np.array([ids[x] for x in side]) for side in (*zip(*pairs), [a + b for a, b in pairs])),
            np.arange(len(pairs)))
        shown = _byte_letters()
        self._inside = np.array([ids[c] for c in shown], np.int32)
        self._last = np.array([ids[c + ending] for c in shown], np.int32)
        self._known = WordStore()
        # Two bytes an id, if the vocabulary allows it: a task holds the ids of a whole group.
        self._id_type = np.min_scalar_type(max(END_ID, *self._tokenizer.get_vocab().values()))

    def _learn(self, data: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> None:
        """Tokenize new words, given as their bytes end to end."""
        ends = np.cumsum(lengths)
        starts = ends - lengths
        kind, lowered = _kinds(data)
        word_end = np.zeros(len(data), bool)
        word_end[ends - 1] = True
        turn = np.zeros(len(data), bool)
        turn[:-1] = (kind[:-1] != kind[1:]) & ~word_end[:-1]
        back = np.zeros(len(data), bool)
        back[1:] = turn[:-1] & (kind[1:] == _LETTER)
        odd = np.logical_or.reduceat((kind == _OTHER) | back, starts)
        if not odd.all():
            inside, last = np.repeat(~odd, lengths), word_end | turn
            symbols = np.where(last, self._last[lowered], self._inside[lowered])[inside]
            stops = np.flatnonzero(last[inside]) + 1
            ids, counts = self._merges.apply(symbols, np.diff(stops, prepend=0))
            owner = np.repeat(np.arange(len(lengths)), lengths)[inside][stops - 1]
            self._known.add(codes[~odd], ids, np.bincount(owner, counts, len(lengths)).astype(np.int64)[~odd])
        if odd.any():
            texts = [data[a:b].tobytes().decode(errors="replace") for a, b in zip(starts[odd], ends[odd])]
            found = [x.ids for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            self._known.add(codes[odd], np.array([i for x in found for i in x], np.int32),
                            np.fromiter(map(len, found), np.int64, len(found)))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text followed by the end id; null and empty texts have the end id alone."""
        out = []
        for block in text_blocks(texts, _BLOCK_BYTES):
            if len(self._known) > WORDS_HELD:
                self._known = WordStore()
            starts, ends, first = word_bounds(block)
            codes, sample, word = np.unique(span_codes(block, starts, ends), return_index=True, return_inverse=True)
            new = self._known.lacks(codes)
            if new.any():
                at = sample[new]
                lengths = ends[at] - starts[at]
                self._learn(gather(block.data, starts[at], lengths), lengths, codes[new])
            starts, lengths = (x[word] for x in self._known.spans(codes))
            ids = self._known.symbols(starts, lengths).astype(self._id_type)
            stops = np.concatenate(([0], np.cumsum(lengths)))[first]
            out += [np.append(ids[a:b], self._id_type.type(END_ID)) for a, b in zip(stops[:-1], stops[1:])]
        return out


@lru_cache(maxsize=1)
def _word_tokens(tokenizer_json: str) -> WordTokens:
    """One store of words per Python worker, which later tasks go on using."""
    return WordTokens(tokenizer_json)


_OTHER, _LETTER, _MARK = 0, 1, 2
_ASCII_KINDS = np.zeros(256, np.uint8)
_ASCII_KINDS[33:127] = _MARK
_ASCII_KINDS[[*range(48, 58), ord("'")]] = _OTHER
_ASCII_KINDS[[*range(65, 91), *range(97, 123)]] = _LETTER


def _kinds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kind of each UTF-8 byte, and the bytes in lower case; letters are those of Latin-1, the sign of times and division apart."""
    kind = _ASCII_KINDS[data]
    lowered = data + np.where((data >= 65) & (data <= 90), 32, 0).astype(np.uint8)
    accented = np.flatnonzero(data[:-1] == 0xC3)
    follow = data[accented + 1]
    accented, follow = accented[(follow & 0xDF) != 0x97], follow[(follow & 0xDF) != 0x97]
    kind[accented] = kind[accented + 1] = _LETTER
    lowered[accented + 1] += np.where(follow < 0x9F, 32, 0).astype(np.uint8)
    return kind, lowered


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it prints, else the next from 256 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in prints]
    return [chr(b if b in prints else 256 + hidden.index(b)) for b in range(256)]


def _emit(doc_ids: list[int | None], tokens: list[np.ndarray], capacity: int, first_id: int) -> tuple[pa.RecordBatch, int]:
    rows: list[tuple] = []
    sequences = plan_sequences([len(t) for t in tokens], capacity)
    for k, pieces in enumerate(sequences):
        offset, length = 0, sum(x[2] for x in pieces)
        for doc, start, n in pieces:
            rows.append((doc_ids[doc], start, n, zlib.crc32(tokens[doc][start:start + n].astype("<u4")), len(tokens[doc]),
                         first_id + k, offset, length))
            offset += n
    names = [x.split()[0] for x in PIECES.split(", ")]
    columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
    return pa.RecordBatch.from_arrays(columns, names), first_id + len(sequences)


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW) -> DataFrame:
    """One row per piece of a document: where its tokens lie in the packed sequences.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Null and
    empty texts hold the end id alone. Repeated rows are packed once each.
    ``tokenizer_path`` is a ``tokenizers`` JSON file whose words never span
    white space; it is read where the job is started and sent to the tasks.
    Sequence ids are unique but not gapless. An empty table gives no rows.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_tokens(model.value)
        next_id = TaskContext.get().partitionId() << 40
        ids: list[int | None] = []
        tokens: list[np.ndarray] = []
        held = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                encoded = words.encode(part.column(1))
                ids += part.column(0).to_pylist()
                tokens += encoded
                held += sum(map(len, encoded))
                if held >= GROUP_TOKENS:
                    out, next_id = _emit(ids, tokens, window, next_id)
                    yield out
                    ids, tokens, held = [], [], 0
        if ids:
            yield _emit(ids, tokens, window, next_id)[0]

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)
