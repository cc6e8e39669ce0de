"""Fingerprints of texts from prefix polynomial hashes.

For every prefix of a text, ``PrefixHashes`` holds the sum of its code points times
powers of a base, modulo two primes. Differences of two entries tell whether any
two spans are equal, and a binary search over them finds how far two texts agree
from given places on.

A fingerprint keeps the entries at a few places only: both ends of the text, and the
places where the hash of the next characters is smallest. Texts that share a
passage choose the same places in it, wherever it lies, so two fingerprints
still tell which spans agree. Different texts share a fingerprint with a chance
of about 2**-62.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 16
PLACES = 32

_PRIMES = (2 ** 31 - 1, 2 ** 31 - 19)
_BASES = (1_234_567_891, 987_654_323)
_NO_TAG = 2 ** 32 - 1
_ENTRY = np.dtype([("place", "<u4"), ("tag", "<u4"), ("sums", "<u8")])
_HELD_POWERS = 1 << 20
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_table(k: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``size`` - 1 of base ``k`` and of its inverse, modulo its prime."""
    if k not in _powers or len(_powers[k][0]) < size:
        p = _PRIMES[k]
        tables = []
        for base in (_BASES[k], pow(_BASES[k], -1, p)):
            table = np.ones(1, np.uint64)
            while len(table) < max(size, 1 << 14):
                table = np.concatenate((table, table * np.uint64(pow(base, len(table), p)) % np.uint64(p)))
            tables.append(table)
        if size > _HELD_POWERS:
            return tables[0][:size], tables[1][:size]
        _powers[k] = tables[0], tables[1]
    up, down = _powers[k]
    return up[:size], down[:size]


class PrefixHashes:
    """Hashes of all prefixes of a text; places are counted in code points."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.length = len(points)
        self.sums = []
        self._down = []
        for k, p in enumerate(_PRIMES):
            up, down = _power_table(k, self.length + 1)
            sums = np.zeros(self.length + 1, np.uint64)
            np.cumsum(points * up[:-1] % np.uint64(p), out=sums[1:])
            self.sums.append(sums % np.uint64(p))
            self._down.append(down)

    def spans(self, starts: np.ndarray, ends: np.ndarray, k: int = 0) -> np.ndarray:
        """Hashes modulo prime ``k`` of the spans from ``starts`` up to ``ends``; equal spans have equal ones."""
        p = np.uint64(_PRIMES[k])
        return (self.sums[k][ends] + p - self.sums[k][starts]) % p * self._down[k][starts] % p

    def same(self, start: int, other: "PrefixHashes", at: int, length: int) -> bool:
        """Whether ``length`` characters from ``start`` on equal those of ``other`` from ``at`` on."""
        return all(self.spans(start, start + length, k) == other.spans(at, at + length, k) for k in range(len(_PRIMES)))

    def common_extension(self, start: int, other: "PrefixHashes", at: int) -> int:
        """How many characters from ``start`` on equal those of ``other`` from ``at`` on."""
        return bisect_left(range(1, min(self.length - start, other.length - at) + 1), True,
                           key=lambda n: not self.same(start, other, at, n))


def fingerprint(text: str | None) -> str:
    """The fingerprint of a text; null counts as empty."""
    hashes = PrefixHashes(text or "")
    n = hashes.length
    starts = np.arange(n)
    tags = hashes.spans(starts, np.minimum(starts + WINDOW, n))
    few = np.flatnonzero(tags < np.uint64(_PRIMES[0] * 4 * PLACES // (n + 1) + 1))
    chosen, first = np.unique(tags[few], return_index=True)
    if len(chosen) < PLACES and len(few) < n:
        chosen, first = np.unique(tags, return_index=True)
        few = starts
    places = {0: _NO_TAG, n: _NO_TAG} | dict(zip(few[first[:PLACES]].tolist(), chosen[:PLACES].tolist()))
    entries = np.empty(len(places), _ENTRY)
    entries["place"] = at = sorted(places)
    entries["tag"] = [places[i] for i in at]
    entries["sums"] = hashes.sums[0][at] << np.uint64(31) | hashes.sums[1][at]
    return base64.b64encode(entries.tobytes()).decode()


class _Print:
    """A fingerprint's places, and its hash sums for both primes."""

    def __init__(self, text: str):
        entries = np.frombuffer(base64.b64decode(text), _ENTRY)
        self.places = entries["place"].tolist()
        sums = entries["sums"]
        self.sums = (sums >> np.uint64(31)).tolist(), (sums & np.uint64(2 ** 31 - 1)).tolist()
        self.tags = {t: i for i, t in enumerate(entries["tag"].tolist()) if t != _NO_TAG}

    def common_extension(self, i: int, other: "_Print", j: int) -> int:
        """How far the texts agree from entries ``i`` and ``j`` on, in steps of places that both hold."""
        start, at = self.places[i], other.places[j]
        if start > at:
            return other.common_extension(j, self, i)
        theirs = {p - at: k for k, p in enumerate(other.places[j + 1:], j + 1)}
        steps = [(p - start, k, theirs[p - start]) for k, p in enumerate(self.places[i + 1:], i + 1) if p - start in theirs]
        shifts = [pow(b, at - start, p) for b, p in zip(_BASES, _PRIMES)]

        def differs(step: tuple[int, int, int]) -> bool:
            return any(((mine[step[1]] - mine[i]) * shift - yours[step[2]] + yours[j]) % p
                       for mine, yours, shift, p in zip(self.sums, other.sums, shifts, _PRIMES))

        n = bisect_left(steps, True, key=differs)
        return steps[n - 1][0] if n else 0


def likeness(one: str, two: str) -> float:
    """The share of two texts' characters that lie in passages common to both, told from their fingerprints.

    1 for equal texts, and 0 if nothing is shared. Passages are taken in the order of the
    text, and measured between places that the fingerprints hold.
    """
    if one == two:
        return 1.0
    a, b = (_Print(x) for x in sorted((one, two)))
    pairs = [(0, 0), *sorted((i, b.tags[t]) for t, i in a.tags.items() if t in b.tags)]
    shared = a_done = b_done = 0
    for i, j in pairs:
        if a.places[i] >= a_done and b.places[j] >= b_done:
            length = a.common_extension(i, b, j)
            if length:
                shared += length
                a_done, b_done = a.places[i] + length, b.places[j] + length
    total = a.places[-1] + b.places[-1]
    return 2 * shared / total


def fingerprinted(docs: DataFrame) -> DataFrame:
    """(doc_id, n_chars, fingerprint) for each row of ``docs``; null texts count as empty."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(map(fingerprint, texts), pa.string())],
                                             ["doc_id", "n_chars", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(mark, "doc_id long, n_chars long, fingerprint string")


def _in_ranges(docs: DataFrame) -> DataFrame:
    """Rows by descending ``doc_id`` in ranges that one task each reads, each followed by the row that comes next.

    Adds ``part`` and ``ahead``; rows with ``ahead`` belong to the next range, and the first
    range follows the last. Ranges begin at ids that occur, so only their number is bounded, not
    their place. Rows without id come last.
    """
    spark = docs.sparkSession
    n = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = docs.agg(F.max("doc_id"), F.percentile_approx("doc_id", [i / n for i in range(1, n)], 20 * n)).first()
    tops = np.unique([x for x in (found[0], *(found[1] or [])) if x is not None]).astype(np.int64)

    @F.arrow_udf("long")
    def part_of(ids: pa.Array) -> pa.Array:
        """Twice the range's number, and one more for the id it begins with; -1 in a table without ids."""
        if not len(tops):
            return pa.array(np.full(len(ids), -1))
        known = np.asarray(ids.fill_null(int(tops[0])))
        at = np.searchsorted(tops, known)
        return pa.array(2 * (len(tops) - 1 - at) + ((tops[at] == known) & ~np.asarray(ids.is_null())))

    parts = F.col("part_and_top")
    part = F.floor(parts / 2)
    copies = F.when(parts % 2 == 1, F.array(F.struct(part.alias("part"), F.lit(False).alias("ahead")),
                                            F.struct(F.pmod(part - 1, F.lit(max(1, len(tops)))).alias("part"), F.lit(True).alias("ahead")))) \
        .otherwise(F.array(F.struct(part.alias("part"), F.lit(False).alias("ahead"))))
    rows = docs.withColumn("part_and_top", part_of("doc_id")).select("doc_id", "text", F.inline(copies).alias("part", "ahead"))
    return rows.repartition("part").sortWithinPartitions("part", "ahead", F.desc_nulls_last("doc_id"), F.xxhash64("text"))


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the beginning of ``following``, or by all of it."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def compared_with_edits(docs: DataFrame) -> DataFrame:
    """Every document's fingerprint beside those of an edited copy and of the next document.

    Documents follow each other by descending ``doc_id``, and the first follows the last. The
    edited copy ends with the beginning of the next document (see ``edited``). Returns (doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next), one row per row of ``docs``
    (``doc_id``, ``text``; other columns are ignored). Null texts count as empty; rows with one id
    follow each other by a hash of their text, and rows without id come last.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = first = last = None
        done: list[tuple] = []

        def follow(row: tuple) -> None:
            doc_id, text, mark = last
            changed = edited(text, row[1])
            changed_mark = fingerprint(changed)
            done.append((doc_id, len(text), hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(), mark, changed_mark,
                         likeness(mark, changed_mark), likeness(mark, row[2])))

        for batch in batches:
            for doc_id, text, of, ahead in zip(*(c.to_pylist() for c in batch.columns)):
                if of != part:
                    if last:
                        follow(first)
                    part, first, last = of, None, None
                elif ahead and not last:
                    continue
                row = doc_id, text or "", fingerprint(text)
                if last:
                    follow(row)
                first, last = first or row, None if ahead else row
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in done], schema)
            done.clear()
        if last:
            follow(first)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in done], schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])
    rows = _in_ranges(docs.select(F.col("doc_id").cast("long"), "text"))
    return rows.mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                                    "near_edited double, near_next double")
