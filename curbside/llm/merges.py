"""Byte-pair merges for many words at once.

A merge table says which two neighbouring symbols become one and in which
order of preference. All words of a batch take their next merge together, as
numpy operations over one flat array of symbols; a word leaves the batch when
none of its neighbours can merge.
"""

from __future__ import annotations

import numpy as np

_NONE = np.int32(2**31 - 1)


class MergeTable:
    """``left[i], right[i] -> merged[i]``; lower ``rank`` first, and equal ranks give equal symbols."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray, rank: np.ndarray):
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._rank = np.append(rank[order].astype(np.int32), _NONE)
        self._merged = np.zeros(int(rank.max(initial=0)) + 1, np.int32)
        self._merged[rank] = merged

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self._keys, keys)
        return np.where(self._keys[at] == keys, self._rank[at], _NONE)

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Final symbols of all words, end to end, and how many each word has.

        ``lengths`` are the words' first symbol counts, each at least 1.
        """
        word = np.repeat(np.arange(len(lengths)), lengths)
        symbols = symbols.astype(np.int32)
        rank = np.full(len(symbols), _NONE)
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner] = self._ranks(symbols[inner], symbols[inner + 1])
        done_symbols, done_words = [], []
        while len(symbols):
            first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            sizes = np.diff(np.append(first, len(word)))
            best = np.repeat(np.minimum.reduceat(rank, first), sizes)
            live = best < _NONE
            if not live.all():
                done_symbols.append(symbols[~live])
                done_words.append(word[~live])
                symbols, word, rank, best = symbols[live], word[live], rank[live], best[live]
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == best)
            hits = hits[np.concatenate(([True], word[hits[1:]] != word[hits[:-1]]))]
            symbols[hits] = self._merged[rank[hits]]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            hits -= np.arange(len(hits))
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            ahead = hits[:-1] if len(hits) and hits[-1] == len(word) - 1 else hits
            rank[hits] = _NONE
            ahead = ahead[word[ahead] == word[ahead + 1]]
            rank[ahead] = self._ranks(symbols[ahead], symbols[ahead + 1])
            behind = hits[hits > 0] - 1
            behind = behind[word[behind] == word[behind + 1]]
            rank[behind] = self._ranks(symbols[behind], symbols[behind + 1])
        if not done_words:
            return np.empty(0, np.int32), np.zeros(len(lengths), np.int64)
        word = np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return np.concatenate(done_symbols)[order], np.bincount(word, minlength=len(lengths))


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[starts[i]:starts[i] + lengths[i]]`` for all i, end to end."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(total)]


class WordStore:
    """Symbols of distinct words by 64-bit word code, so that each word is worked out once."""

    def __init__(self) -> None:
        # Places and lengths take four bytes each, as every Python worker has a store of its own.
        self._codes, self._slots = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self._starts, self._lengths = np.empty(0, np.uint32), np.empty(0, np.uint32)
        self._values, self._used = np.empty(1 << 16, np.int32), 0

    def __len__(self) -> int:
        return len(self._codes)

    def lacks(self, codes: np.ndarray) -> np.ndarray:
        """True for each code that is not yet held."""
        if not len(self._codes):
            return np.ones(len(codes), bool)
        at = np.minimum(np.searchsorted(self._codes, codes), len(self._codes) - 1)
        return self._codes[at] != codes

    def add(self, codes: np.ndarray, values: np.ndarray, lengths: np.ndarray) -> None:
        """Hold new words: their codes, and their symbols end to end."""
        need = self._used + len(values)
        if need > len(self._values):
            self._values = np.concatenate((self._values[:self._used], np.empty(len(values) + need // 4, np.int32)))
        self._values[self._used:need] = values
        order = np.argsort(codes)
        at = np.searchsorted(self._codes, codes[order])
        self._codes = np.insert(self._codes, at, codes[order])
        self._slots = np.insert(self._slots, at, len(self._starts) + order)
        self._starts = np.concatenate((self._starts, (self._used + np.cumsum(lengths) - lengths).astype(np.uint32)))
        self._lengths = np.concatenate((self._lengths, lengths.astype(np.uint32)))
        self._used = need

    def spans(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the symbols of held words start, and how many there are."""
        slots = self._slots[np.searchsorted(self._codes, codes)]
        return self._starts[slots].astype(np.int64), self._lengths[slots].astype(np.int64)

    def symbols(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return gather(self._values, starts, lengths)
