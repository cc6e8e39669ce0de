"""Encode texts with a byte-level byte-pair tokenizer, each distinct piece of text once.

Such a tokenizer cuts a text into words before it merges bytes, and always cuts
where white space follows a character that is none. Texts are therefore cut there, the
tokenizer encodes each distinct part, and the ids of a text are those of its parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from curbside.llm.merges import WordStore, gather
from curbside.llm.text_arrays import TextBlock, span_codes, text_blocks

PARTS_HELD = 300_000


def byte_of_character() -> dict[str, int]:
    """The bytes that characters of a byte-level vocabulary stand for: printable ones themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


def with_space(block: TextBlock) -> TextBlock:
    """The block with one space before each text that is not empty."""
    filled = np.diff(block.bounds) > 0
    return TextBlock(block.rows, np.insert(block.data, block.bounds[:-1][filled], 32), np.concatenate(([0], np.cumsum(np.diff(block.bounds) + filled))))


def _part_starts(block: TextBlock) -> np.ndarray:
    """Where white space follows a character that surely is none, and where such a character follows a single line end."""
    data = block.data
    solid = (data > 0x20) & (data < 0x7F) | (data >= 0x80)
    # White space beyond ASCII has two or three bytes and begins with one of these.
    for back, leads in ((1, [0xC2]), (2, [0xE1, 0xE2, 0xE3])):
        solid[back:] &= ~((data[back:] >= 0x80) & np.isin(data[:-back], leads))
    cut = np.zeros(len(data), bool)
    cut[1:] = solid[:-1] & ((data[1:] == 32) | (data[1:] == 10))
    cut[2:] |= solid[2:] & (data[1:-1] == 10) & solid[:-2]
    cut[block.bounds[:-1][np.diff(block.bounds) > 0]] = True
    return np.flatnonzero(cut)


class BytePairs:
    """The tokenizer in ``definition`` (the JSON of a ``tokenizers`` file); special tokens inside texts are plain text."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._known = WordStore()

    def bytes_of_ids(self) -> list[bytes]:
        """The bytes that each id stands for."""
        of = byte_of_character()
        pieces = self._tokenizer.get_vocab(with_added_tokens=False)
        out = [b""] * (max(pieces.values(), default=-1) + 1)
        for piece, i in pieces.items():
            out[i] = bytes(of[c] for c in piece) if all(c in of for c in piece) else piece.encode()
        return out

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For blocks of texts, each after a space: all ids end to end, and where each text's ids begin and the last ones end."""
        for block in map(with_space, text_blocks(texts)):
            if len(self._known) > PARTS_HELD:
                self._known = WordStore()
            starts = _part_starts(block)
            ends = np.append(starts[1:], len(block.data))
            codes, sample, part = np.unique(span_codes(block, starts, ends[:len(starts)]), return_index=True, return_inverse=True)
            new = self._known.lacks(codes)
            if new.any():
                raw = block.data.tobytes()
                parts = [raw[starts[i]:ends[i]].decode(errors="replace") for i in sample[new]]
                ids = [self._tokenizer.encode(p, add_special_tokens=False).ids for p in parts]
                lengths = np.fromiter(map(len, ids), np.int64, len(ids))
                self._known.add(codes[new], np.fromiter((i for x in ids for i in x), np.int32, int(lengths.sum())), lengths)
            begins, counts = (x[part] for x in self._known.spans(codes))
            stops = np.concatenate(([0], np.cumsum(counts)))
            yield self._known.symbols(begins, counts), stops[np.searchsorted(starts, block.bounds)]
