"""Remove lines that repeat, or nearly repeat, a line of any document.

Lines are compared without case, punctuation and digits. Each has a 64-bit
SimHash of its words. Two lines whose hashes differ in at most ``BITS_APART``
bits agree in two of five blocks of bits, so lines are joined on every pair of
blocks and then compared by edit distance. Lines connected this way are one
group, of which the earliest occurrence stays.

Equal lines are counted once, before any join. In a large bucket every line is
first compared with the bucket's smallest; only lines that are then still in
different groups are compared with each other. Long lines of one language have
similar hashes whatever they say, so only pairs whose lengths allow the edit
distance leave the buckets.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.components import connected_components
from curbside.llm.scratch import Scratch, stored
from curbside.operators.joins import bounded_broadcast

MIN_WORDS = 5
BITS_APART = 3
EDITS_PERCENT = 10
MAX_BROADCAST_IDS = 1_000_000

_ENOUGH_WORDS = f"^[^ ]++(?: [^ ]++){{{MIN_WORDS - 1}}}"
# Letters from which on a line may have too many words for counters of 16 bits.
_LONG_LINE = (1 << 15) - 1
_PIECE = 6
_BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))


def letters_only(text: Column) -> Column:
    """Lower-case letters of ``text``, each run of other characters one blank; line breaks stay."""
    # A single blank is left as it is, since replacing it would take most of the time.
    return F.regexp_replace(F.lower(text), "[^\\p{L}\\n]{2,}+|[^\\p{L}\\n\\x20]", " ")


def majorities(hashes: DataFrame, hash_name: str, counters: int) -> DataFrame:
    """One row for each combination of the other columns, with ``sim``: the bits that more than half of its hashes have set.

    A sum holds ``counters`` counters (4 or 2), enough for fewer than 2**14 or 2**30 hashes.
    """
    width = 64 // counters
    ones = F.lit(sum(1 << (width * k) for k in range(counters)))
    sums = [F.sum(F.shiftrightunsigned(hash_name, k).bitwiseAND(ones)).alias(f"sum_{k}") for k in range(width)]
    keys = [c for c in hashes.columns if c != hash_name]
    # Added to all counters, this sets the last bit but one of those over half of the number.
    rest = (F.lit((1 << (width - 2)) - 1) - F.shiftright("n_hashes", 1)) * ones
    over = [F.shiftleft(F.shiftrightunsigned(F.col(f"sum_{k}") + rest, width - 2).bitwiseAND(ones), k) for k in range(width)]
    return hashes.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_hashes"), *sums).select(*keys, reduce(Column.bitwiseOR, over).alias("sim"))


def _hashed_lines(docs: DataFrame) -> DataFrame:
    """Every line with enough words: its place, two hashes, length and SimHash."""
    def hashed(some: DataFrame, fits: Column, counters: int) -> DataFrame:
        # Whole texts are normalised before they are cut, as a filter on lines would otherwise do it again.
        split = some.select("row", "doc_id", F.posexplode(F.split(letters_only(F.col("text")), "\n", -1)).alias("line_no", "line"))
        lines = split.withColumn("line", F.trim("line")).where(F.col("line").rlike(_ENOUGH_WORDS) & fits)
        words = lines.select("row", "doc_id", "line_no", F.xxhash64("line").alias("hash"), F.xxhash64(F.lit(1), "line").alias("hash_2"),
                             F.length("line").alias("size"), F.explode(F.split("line", " ")).alias("word"))
        return majorities(words.withColumn("word", F.xxhash64("word")), "word", counters).drop("row")

    # Repeated rows are counted apart, so that no counter exceeds the words of a line.
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return hashed(texts, F.length("line") < _LONG_LINE, 4).union(
        hashed(texts.where(F.length("text") >= _LONG_LINE), F.length("line") >= _LONG_LINE, 2))


def _bucket_keys(sim: Column) -> Column:
    def block(at: int, size: int) -> Column:
        return F.shiftrightunsigned(sim, at).bitwiseAND(F.lit((1 << size) - 1))

    return F.array(*(F.lit(k).cast("long") * (1 << 26) + block(*a) * (1 << 13) + block(*b)
                     for k, (a, b) in enumerate(combinations(_BLOCKS, 2))))


def _allowed(size_a: Column, size_b: Column) -> Column:
    """Edits that two lines of these lengths may be apart."""
    return F.floor(F.greatest(size_a, size_b) * EDITS_PERCENT / 100).cast("int")


def _comparable(a: str, b: str) -> Column:
    """True if the hashes of two lines are close enough and their lengths differ by no more than the allowed edits."""
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    close = F.bit_count(F.col(f"{a}.sim").bitwiseXOR(F.col(f"{b}.sim"))) <= BITS_APART
    return close & (F.abs(size_a - size_b) <= _allowed(size_a, size_b))


def _near(pairs: DataFrame, lines: DataFrame, docs: DataFrame, scratch: Scratch) -> DataFrame:
    """The pairs of line ids (``a``, ``b``) that are within the allowed edits; their texts are read again."""
    pairs = scratch.keep(pairs.select("a", "b").distinct())
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(lines.select("id", "first.*"), "id")
    needed = scratch.keep(needed)
    homes = scratch.keep(needed.select("doc_id").distinct())
    texts = (docs.select(F.col("doc_id").cast("long"), "text").join(bounded_broadcast(homes, MAX_BROADCAST_IDS), "doc_id", "left_semi")
             .select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line")))
    texts = texts.join(bounded_broadcast(needed, MAX_BROADCAST_IDS), ["doc_id", "line_no"])
    texts = scratch.keep(texts.select("id", F.trim(letters_only(F.col("line"))).alias("line")))
    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("line").alias("line_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("line").alias("line_b")), "b"))
    both = both.withColumn("allowed", _allowed(F.length("line_a"), F.length("line_b")))
    # An edit changes at most one piece of a line. Counting pieces that the other line lacks costs far less than comparing the two.
    pieces = F.regexp_extract_all("line_a", F.lit(f".{{{_PIECE}}}"), F.lit(0))
    lacking = F.size(F.filter(pieces, lambda piece: ~F.contains(F.col("line_b"), piece)))
    near = F.when(lacking <= F.col("allowed"), F.expr("levenshtein(line_a, line_b, allowed)") >= 0)
    return scratch.keep(both.where(near).select("a", "b"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines to remove: (doc_id, line_no, kept_doc_id, kept_line_no), counted from 0 within a text.

    ``docs`` has ``doc_id`` and ``text``. The kept line is the earliest of its
    group by ``doc_id`` and then by place; a null ``doc_id`` is earlier than any.
    Lines with fewer than ``MIN_WORDS`` words are never removed. Null and empty
    texts have none. Rows that repeat both ``doc_id`` and text count as one.
    """
    with Scratch(docs.sparkSession) as scratch:
        occurrences = scratch.keep(_hashed_lines(docs))
        same = ["hash", "hash_2"]
        lines = occurrences.groupBy(*same).agg(
            F.min(F.struct("doc_id", "line_no")).alias("first"), F.max("sim").alias("sim"), F.max("size").alias("size"), F.count(F.lit(1)).alias("n"))
        lines = scratch.keep(lines.withColumn("id", F.monotonically_increasing_id()))

        in_bucket = Window.partitionBy("key")
        keyed = lines.select(F.struct("id", "sim", "size").alias("line"), F.explode(_bucket_keys(F.col("sim"))).alias("key"))
        # A line stays only if the next shorter or next longer one of its bucket has a similar length.
        size, by_size = F.col("line.size"), in_bucket.orderBy("line.size")
        shorter, longer = F.lag(size).over(by_size), F.lead(size).over(by_size)
        keyed = keyed.withColumn("alone", ~F.coalesce(size - shorter <= _allowed(size, shorter), F.lit(False))
                                 & ~F.coalesce(longer - size <= _allowed(size, longer), F.lit(False)))
        keyed = keyed.withColumns({"least": F.min(F.when(~F.col("alone"), F.col("line"))).over(in_bucket),
                                   "n": F.count_if(~F.col("alone")).over(in_bucket)}).where(~F.col("alone")).drop("alone")
        # Pairs with the smallest line are settled first, so buckets of two are done then.
        keyed = scratch.keep(keyed.where((F.col("n") > 1) & (F.col("line.id") != F.col("least.id"))))
        starred = keyed.where(_comparable("line", "least"))
        near = _near(starred.select(F.col("line.id").alias("a"), F.col("least.id").alias("b")), lines, docs, scratch)

        groups = bounded_broadcast(scratch.keep(connected_components(near, scratch)), MAX_BROADCAST_IDS)
        placed = (keyed.where("n > 2").select("key", "line", F.col("line.id").alias("id")).join(groups, "id", "left")
                  .select("key", "line", F.coalesce("component", "id").alias("component")))
        mixed = (placed.withColumns({"low": F.min("component").over(in_bucket), "high": F.max("component").over(in_bucket)})
                 .where("low < high").select("key", "line", "component"))
        other = mixed.select("key", F.col("line").alias("other"), F.col("component").alias("component_b"))
        across = (mixed.join(other, "key").where((F.col("component") < F.col("component_b")) & _comparable("line", "other"))
                  .select(F.col("line.id").alias("a"), F.col("other.id").alias("b")))
        more = _near(across, lines, docs, scratch)

        groups = scratch.keep(connected_components(near.union(more), scratch))
        grouped = scratch.keep(lines.join(groups, "id", "left").where((F.col("n") > 1) | F.col("component").isNotNull())
                               .select(*same, "first", F.coalesce("component", "id").alias("component")))
        kept = grouped.groupBy("component").agg(F.min("first").alias("kept"))
        known = grouped.join(kept, "component").select(*same, "kept")
        found = occurrences.join(known, same).where(~F.struct("doc_id", "line_no").eqNullSafe(F.col("kept")))
        return stored(found.select("doc_id", "line_no", F.col("kept.doc_id").alias("kept_doc_id"),
                                   F.col("kept.line_no").alias("kept_line_no")).distinct(), "repeated_lines")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds; documents left without any word are dropped.

    All columns stay, whatever their names, and ``n_chars`` follows the text if it exists. Rows without a repeated
    line stay as they are, null and empty texts among them; an empty table stays empty.
    """
    gone = repeated_lines(docs).groupBy(F.col("doc_id").alias("of_doc")).agg(F.collect_set("line_no").alias("gone"))
    joined = docs.select(F.col("doc_id").cast("long").alias("doc"), "text", F.struct("*").alias("row")).join(gone, F.col("doc") == F.col("of_doc"), "left")
    kept = F.array_join(F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains("gone", i)), "\n")
    changed = F.col("gone").isNotNull()
    out = joined.withColumn("text", F.when(changed, kept).otherwise(F.col("text"))).where(~changed | F.col("text").rlike("\\S"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(changed, F.length("text")).otherwise(F.col("row.n_chars")).cast("long")
    return out.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
