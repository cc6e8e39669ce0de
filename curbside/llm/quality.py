"""Quality rules: text statistics, and n-gram perplexity bands for each language.

The language model is a modified Kneser-Ney model of characters. Spark counts
the five-character sequences of every distinct sentence, so that copied text does
not make itself likely, and from them how many different characters come before
each shorter sequence. Every sequence of the table gets its probability from these counts.

Broadcast bound: texts are scored with the ``MAX_HELD_SEQUENCES`` most frequent
sequences as a sorted array of hashes. Where a text has others, these are joined to
their probabilities by shuffle, so the array's size never changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.scratch import Scratch, stored
from curbside.llm.text_arrays import (TextBlock, mixed, owners, repeated, run_bounds, span_codes, text_blocks,
                                      window_codes, word_bounds)
from curbside.operators.joins import bounded_broadcast

ORDER = 5
MAX_HELD_SEQUENCES = 1 << 22
BAND_WIDTH = 2.0
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_BROADCAST_IDS = 1_000_000

# A character is 12 bits of a sequence: code points up to U+07FF as they are, others folded above them.
_BITS = 12
_ALPHABET = 1 << _BITS
_START = 10
_STOPS = np.isin(np.arange(256), list(b".!?\n"))

# Bytes of text that are scored at once, kept by a task before sentences are sent on, and counted as one bucket.
_SCORED_BYTES = 1 << 18
_HELD_BYTES = 1 << 24
_BUCKET_BYTES = 1 << 25

STATISTICS = ("row long, doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
              "n_repeat_words long, n_chars long, log_prob double, others array<long>")


def _sequences(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Every character with the four before it, packed into 60 bits, and where each text begins."""
    points = np.frombuffer(block.data.tobytes().decode(errors="replace").encode("utf-32-le"), np.uint32).astype(np.int64)
    if len(points) != int(np.count_nonzero((block.data & 0xC0) != 0x80)):
        raise ValueError("text is not valid UTF-8")
    bounds = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))[block.bounds]
    points = np.where(points < 2048, points, 2048 + points % 2048)
    points[(points >= 48) & (points <= 57)] = 48
    sequences = points.copy()
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    begin = bounds[:-1][text_of]
    place = np.arange(len(points)) - begin
    for back in range(1, ORDER):
        before = np.full(len(points), _START, np.int64)
        before[back:] = points[:-back] if back else points
        before[place < back] = _START
        sequences |= before << (_BITS * back)
    return sequences, bounds


def _language_spans(langs: list[str | None], bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Which characters belong to each language; null is a language of its own, named ''."""
    names = np.array([x or "" for x in langs], object)
    kinds, at = np.unique(names, return_inverse=True) if len(names) else (names, np.empty(0, int))
    spread = np.repeat(at, np.diff(bounds))
    return {str(k): spread == i for i, k in enumerate(kinds)} if len(kinds) > 1 else {str(k): slice(None) for k in kinds}


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))[:len(keys)])
    return (keys[first], np.add.reduceat(counts, first)) if len(keys) else (keys, counts)


def _sentences(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of each sentence with the characters before it, how many those are, and its text.

    A sentence ends after a stop or line end that follows three other bytes.
    """
    data, bounds = block.data, block.bounds
    stop = _STOPS[data]
    last = stop.copy()
    for back in (1, 2, 3):
        last[back:] &= ~stop[:-back]
    after = np.flatnonzero(last) + 1
    after = after[after - bounds[np.searchsorted(bounds, after - 1, "right") - 1] > 3]
    starts = np.union1d(bounds[:-1], after)
    starts = starts[starts < len(data)]
    text_of = np.searchsorted(bounds[1:], starts, "right")
    chars = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.searchsorted(chars, starts)
    context = np.minimum(ORDER - 1, first - np.searchsorted(chars, bounds[:-1])[text_of])
    return chars[first - context] if len(starts) else starts, np.append(starts[1:], len(data))[:len(starts)], context, text_of


def _cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes of all spans, one after the other."""
    sizes = ends - starts
    return data[np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)]


def _packed_sentences(docs: DataFrame, buckets: int) -> DataFrame:
    """Sentences as compressed rows of many, dealt to ``buckets`` by their digest; each once per language and ``_HELD_BYTES`` of text."""
    schema = "bucket long, lang string, n_bytes long, n_sizes long, texts binary, sizes binary"

    def packed(lang: str, parts: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        data, sizes, context, codes = map(np.concatenate, zip(*parts))
        codes, at = np.unique(codes, return_index=True)
        ends = np.cumsum(sizes)[at]
        bucket = (codes % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        for some in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            texts = _cut(data, ends[some] - sizes[at[some]], ends[some])
            size_and_context = sizes[at[some]] * 8 + context[at[some]]
            row = {"bucket": bucket[some[0]], "lang": lang, "n_bytes": len(texts), "n_sizes": len(some),
                   "texts": pa.compress(texts, "zstd", asbytes=True), "sizes": pa.compress(size_and_context, "zstd", asbytes=True)}
            yield pa.RecordBatch.from_pydict({name: [value] for name, value in row.items()})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, ...]]] = {}
        n = 0
        for batch in batches:
            langs = np.array([x or "" for x in batch.column(1).to_pylist()], object)
            for block in text_blocks(batch.column(0), _SCORED_BYTES):
                starts, ends, context, text_of = _sentences(block)
                codes = span_codes(block, starts, ends) + context.astype(np.uint64)
                of = langs[block.rows][text_of]
                for lang in set(of):
                    at = np.flatnonzero(of == lang)
                    at = at[np.unique(codes[at], return_index=True)[1]]
                    held.setdefault(lang, []).append((_cut(block.data, starts[at], ends[at]), ends[at] - starts[at], context[at], codes[at]))
                    n += len(held[lang][-1][0])
                if n > _HELD_BYTES:
                    for lang in held:
                        yield from packed(lang, held[lang])
                    held, n = {}, 0
        for lang in held:
            yield from packed(lang, held[lang])

    return docs.select("text", "lang").mapInArrow(pack, schema)


def _count_sequences(bucket: pa.Table) -> pa.Table:
    """(lang, seq, n) over the distinct sentences of one bucket."""
    out = [pa.table({"lang": pa.array([], pa.string()), "seq": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})]
    for lang in bucket.column("lang").unique().to_pylist():
        rows, seen, parts, waiting, n = bucket.filter(pc.equal(bucket.column("lang"), lang)), set(), [], [], 0
        for i in range(len(rows)):
            n_bytes, n_sizes, texts, sizes = (rows.column(c)[i].as_py() for c in ("n_bytes", "n_sizes", "texts", "sizes"))
            data = np.frombuffer(pa.decompress(texts, n_bytes, "zstd", asbytes=True), np.uint8)
            packed = np.frombuffer(pa.decompress(sizes, n_sizes * 8, "zstd", asbytes=True), np.int64)
            size, context = packed >> 3, packed & 7
            bounds = np.concatenate(([0], np.cumsum(size)))
            codes = (span_codes(TextBlock(slice(0, len(size)), data, bounds), bounds[:-1], bounds[1:]) + context.astype(np.uint64)).tolist()
            new = np.flatnonzero([c not in seen for c in codes])
            seen.update(codes)
            waiting.append((_cut(data, bounds[new], bounds[new + 1]), size[new], context[new]))
            n += len(waiting[-1][0])
            if n > _SCORED_BYTES or i == len(rows) - 1:
                data, size, context = map(np.concatenate, zip(*waiting))
                sequences, chars = _sequences(TextBlock(slice(0, len(size)), data, np.concatenate(([0], np.cumsum(size)))))
                own = np.arange(len(sequences)) >= np.repeat(chars[:-1] + context, np.diff(chars))
                parts.append(np.unique(sequences[own], return_counts=True))
                waiting, n = [], 0
                if len(parts) > 16:
                    parts = [_summed(*map(np.concatenate, zip(*parts)))]
        keys, counts = _summed(*map(np.concatenate, zip(*parts)))
        out.append(pa.table({"lang": pa.repeat(pa.scalar(lang, pa.string()), len(keys)), "seq": keys, "n": counts}))
    return pa.concat_tables(out)


def sequence_counts(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Counts the model is built from: (lang, size, seq, n).

    ``n`` counts occurrences of five-character sequences in distinct sentences, and for shorter ones
    the different characters seen before them.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    sentences = _packed_sentences(docs, 1 + n_bytes // _BUCKET_BYTES)
    counted = sentences.groupBy("bucket").applyInArrow(_count_sequences, "lang string, seq long, n long")
    level = scratch.keep(counted.groupBy("lang", "seq").agg(F.sum("n").alias("n")))
    levels = level.withColumn("size", F.lit(ORDER))
    for size in range(ORDER - 1, 0, -1):
        suffix = F.col("seq").bitwiseAND(F.lit((1 << (_BITS * size)) - 1))
        level = level.groupBy("lang", suffix.alias("seq")).agg(F.count(F.lit(1)).alias("n"))
        levels = levels.unionByName(level.withColumn("size", F.lit(size)))
    return scratch.keep(levels.select("lang", "size", "seq", "n"))


def _discounts(counts: DataFrame) -> DataFrame:
    """What is taken from counts of 1, 2, and 3 or more per language and size; half each where the counts are too few to tell."""
    n = [F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]
    y = F.try_divide(n[0], n[0] + 2 * n[1])
    taken = [F.least(F.greatest(k - (k + 1) * y * F.try_divide(n[k], n[k - 1]), F.lit(0.05)), F.lit(k - 0.05)) for k in (1, 2, 3)]
    enough = (n[0] > 0) & (n[1] > 0) & (n[2] > 0)
    return counts.groupBy("lang", "size").agg(*[F.when(enough, d).otherwise(0.5).alias(f"taken{k}") for k, d in enumerate(taken, 1)])


def sequence_probabilities(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """(lang, seq, n, log_prob): how likely the last character of each five-character sequence in ``docs`` is after the others.

    What is taken from the counts of a context goes to the probability of the sequence without its first character.
    """
    counts = sequence_counts(docs, scratch)
    discounts = bounded_broadcast(scratch.keep(_discounts(counts)), MAX_BROADCAST_IDS)
    taken = F.when(F.col("n") == 1, F.col("taken1")).when(F.col("n") == 2, F.col("taken2")).otherwise(F.col("taken3"))
    # A context is followed by at most as many different characters as the alphabet has.
    context = Window.partitionBy("lang", "size", F.shiftright("seq", _BITS))
    all_n = F.sum("n").over(context)
    weights = scratch.keep(counts.join(discounts, ["lang", "size"]).withColumn("taken", taken).select(
        "lang", "size", "seq", "n", ((F.col("n") - F.col("taken")) / all_n).alias("share"), (F.sum("taken").over(context) / all_n).alias("rest")))
    level = weights.where("size = 1").withColumn("prob", F.col("share") + F.col("rest") / _ALPHABET)
    for size in range(2, ORDER + 1):
        shorter = level.select("lang", F.col("seq").alias("suffix"), F.col("prob").alias("shorter"))
        suffix = F.col("seq").bitwiseAND(F.lit((1 << (_BITS * (size - 1))) - 1))
        level = weights.where(F.col("size") == size).withColumn("suffix", suffix).join(shorter, ["lang", "suffix"])
        level = level.withColumn("prob", F.col("share") + F.col("rest") * F.col("shorter"))
    return scratch.keep(level.select("lang", "seq", "n", F.log("prob").cast("float").alias("log_prob")))


class HeldSequences:
    """Logarithms of probabilities in an array sorted by the sequences' hashes, and where each range of hashes begins in it."""

    def __init__(self, rows: pa.Table):
        langs = rows.column("lang").combine_chunks().dictionary_encode()
        codes = np.array([_language_code(x) for x in langs.dictionary.to_pylist()], np.uint64)
        keys = _hashed(rows.column("seq").to_numpy(), codes[langs.indices.to_numpy()])
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.uint64(2**64 - 1))
        self._values = np.append(rows.column("log_prob").to_numpy()[order], np.float32(0))
        bits = max(1, len(keys).bit_length())
        self._shift = np.uint64(64 - bits)
        self._first = np.searchsorted(self._keys, np.arange(1 << bits, dtype=np.uint64) << self._shift).astype(np.int32)

    def log_probs(self, sequences: np.ndarray, lang: str) -> tuple[np.ndarray, np.ndarray]:
        """Each sequence's value, 0 if it is not held, and whether it is."""
        wanted = _hashed(sequences, _language_code(lang))
        at = self._first[(wanted >> self._shift).astype(np.int64)].astype(np.int64)
        # A range holds one hash on average, so few steps lead to the wanted one.
        before = np.flatnonzero(self._keys[at] < wanted)
        while len(before):
            at[before] += 1
            before = before[self._keys[at[before]] < wanted[before]]
        found = self._keys[at] == wanted
        return np.where(found, self._values[at].astype(np.float64), 0.0), found


def _language_code(lang: str) -> np.uint64:
    data = np.frombuffer(lang.encode(), np.uint8)
    return span_codes(TextBlock(slice(0, 1), data, np.array([0, len(data)])), np.array([0]), np.array([len(data)]))[0]


def _hashed(seq: np.ndarray, lang: np.ndarray) -> np.ndarray:
    return mixed(seq.astype(np.uint64) + lang)


def _held_and_others(probabilities: DataFrame) -> tuple[HeldSequences, DataFrame | None]:
    """The most frequent sequences in memory, and the table of the others, if there are any."""
    n = probabilities.count()
    held, others = probabilities, None
    if n > MAX_HELD_SEQUENCES:
        limit = probabilities.agg(F.percentile_approx("n", 1 - MAX_HELD_SEQUENCES / n, 10_000)).first()[0]
        held, others = probabilities.where(F.col("n") > limit), probabilities.where(F.col("n") <= limit)
    return HeldSequences(held.select("lang", "seq", "log_prob").toArrow()), others


_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_WINDOW = 8


def _text_statistics(block: TextBlock) -> dict[str, np.ndarray]:
    starts, ends, first = word_bounds(block)
    depth = np.zeros(len(block.data) + 1, np.int8)
    depth[starts] += 1
    depth[ends] -= 1
    in_word = np.cumsum(depth[:-1], dtype=np.int8).astype(bool)
    codes = span_codes(block, starts, ends)
    windows, at = window_codes(codes, first, _WINDOW)
    at = at[repeated(windows, owners(first)[at])]
    cover = np.zeros(len(codes) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + _WINDOW, -1)
    covered = np.concatenate(([0], np.cumsum(np.cumsum(cover[:-1]) > 0)))[first]
    line_starts, line_ends, line_first = run_bounds(block, block.data == 10)
    words_before = np.concatenate(([0], np.cumsum(np.bincount(starts, minlength=len(block.data)))))
    worded = words_before[line_ends] > words_before[line_starts]
    lines = np.stack((owners(line_first)[worded].astype(np.uint64),
                      span_codes(block, line_starts[worded], line_ends[worded])), axis=1)
    distinct = np.unique(lines, axis=0)[:, 0].astype(np.int64) if len(lines) else np.empty(0, np.int64)
    n = len(first) - 1
    return {
        "n_words": np.diff(first),
        "word_chars": block.per_text(in_word & ((block.data & 0xC0) != 0x80)),
        "n_symbols": block.per_text(_SYMBOLS[block.data]),
        "n_dup_lines": np.bincount(lines[:, 0].astype(np.int64), minlength=n) - np.bincount(distinct, minlength=n),
        "n_repeat_words": np.diff(covered),
    }


def _measured(docs: DataFrame, model: HeldSequences) -> DataFrame:
    """Rule counts of each row, the log-likelihood of its held sequences, and its other sequences."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    names = [x.split()[0] for x in STATISTICS.split(", ")]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(2).to_pylist()
            for block in text_blocks(batch.column(1), _SCORED_BYTES):
                found = _text_statistics(block)
                sequences, bounds = _sequences(block)
                logs, known = np.zeros(len(sequences)), np.zeros(len(sequences), bool)
                for lang, chars in _language_spans(langs[block.rows], bounds).items():
                    logs[chars], known[chars] = held.value.log_probs(sequences[chars], lang)
                found["n_chars"] = np.diff(bounds)
                total = np.concatenate(([0.0], np.cumsum(logs)))[bounds]
                found["log_prob"] = np.diff(total)
                before = np.concatenate(([0], np.cumsum(~known)))[bounds]
                found["others"] = pa.ListArray.from_arrays(pa.array(before, pa.int32()), pa.array(sequences[~known]))
                rows = batch.slice(block.rows.start, block.rows.stop - block.rows.start)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(3), rows.column(0), pa.array(langs[block.rows], pa.string()),
                     *(x if isinstance(x, pa.Array) else pa.array(x) for x in map(found.get, names[3:]))], names)

    return docs.select(F.col("doc_id").cast("long"), "text", "lang", F.monotonically_increasing_id()).mapInArrow(measure, STATISTICS)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Rule counts and log-likelihood of each row of ``docs`` (``doc_id``, ``text``, ``lang``) by a model of all its texts."""
    with Scratch(docs.sparkSession) as scratch:
        model, others = _held_and_others(sequence_probabilities(docs, scratch))
        measured = stored(_measured(docs, model), "text_statistics")
        if others is None:
            return measured.drop("row", "others")
        met = measured.select("row", F.coalesce("lang", F.lit("")).alias("lang"), F.explode("others").alias("seq"))
        added = met.join(others, ["lang", "seq"]).groupBy("row").agg(F.sum("log_prob").alias("added"))
        measured = measured.drop("others").join(added, "row", "left")
        total = F.col("log_prob") + F.coalesce("added", F.lit(0.0))
        return stored(measured.withColumn("log_prob", total).drop("row", "added"), "text_statistics")


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Each document's statistics, perplexity, its language's bands, and whether it is kept.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; other columns are ignored.
    A document fails the base rules with fewer than ``MIN_WORDS`` words or with
    more than ``MAX_REPEATED_PERCENT`` percent of its words in repeated
    eight-word windows. One that passes is kept if its perplexity lies between
    the lower and upper band of its language. Both come from the documents that
    pass: the quartiles of the distance from the median, on a logarithmic scale,
    moved out by ``BAND_WIDTH`` times their own distance. Bands narrow with the
    square root of the text's length, as chance does, down to the width that
    differences between authors and subjects leave: for any length at least the
    share that chance has in a text of the language's median length. Null text is
    empty and fails; null languages form one of their own. Repeated rows are
    judged each, and an empty table gives no rows.
    """
    measured = text_statistics(docs)
    loss = -F.col("log_prob") / F.greatest(F.col("n_chars"), F.lit(1))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = measured.withColumns({"loss": loss, "base_failed": failed, "band_of": F.coalesce("lang", F.lit(""))})
    passed = judged.where(~F.col("base_failed"))
    middles = passed.groupBy("band_of").agg(F.percentile_approx("loss", 0.5, 10_000).alias("middle"),
                                            F.percentile_approx("n_chars", 0.5, 10_000).alias("usual_chars"))
    middles = bounded_broadcast(stored(middles, "middles"), MAX_BROADCAST_IDS)
    width = F.sqrt(1 / F.greatest(F.col("n_chars"), F.lit(1)) + 1 / F.col("usual_chars"))
    scaled = (F.col("loss") - F.col("middle")) / width
    bands = (passed.join(middles, "band_of").groupBy("band_of")
             .agg(F.first("middle").alias("middle"), F.first("usual_chars").alias("usual_chars"),
                  F.percentile_approx(scaled, [0.25, 0.75], 10_000).alias("q")))
    reach = BAND_WIDTH * (F.col("q")[1] - F.col("q")[0])
    bands = bounded_broadcast(stored(bands, "bands"), MAX_BROADCAST_IDS)
    judged = judged.join(bands, "band_of", "left").withColumns({
        "lower": F.col("middle") + (F.col("q")[0] - reach) * width,
        "upper": F.col("middle") + (F.col("q")[1] + reach) * width})
    inside = F.coalesce(F.col("loss").between(F.col("lower"), F.col("upper")), F.lit(False))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & inside).alias("kept"), "lang", F.exp("loss").alias("perplexity"),
        F.exp("lower").alias("lower_band"), F.exp("upper").alias("upper_band"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` that are kept, with all their columns; rows that share a ``doc_id`` share the stricter verdict."""
    rejected = stored(quality_verdicts(docs).where(~F.col("kept")).select("doc_id").distinct(), "rejected_documents")
    return docs.join(bounded_broadcast(rejected, MAX_BROADCAST_IDS), "doc_id", "left_anti").select(docs.columns)
