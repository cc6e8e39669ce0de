"""Interval operators: overlap pairs, stab tests against another interval set,
and per-day pieces of intervals.

Intervals are two timestamp columns on a key (a spot). None of these
operators joins a key's intervals with all of its other intervals: pairs are
found within (key, time bucket) cells, and stab tests are a running maximum
over one time-ordered sequence per key, scanned in (key, day) slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.time import epoch_micros, ts_lit
from curbside.operators.sequences import running

# Stand-in end for an interval that is still open (no exit yet).
OPEN_END = "9999-12-31 23:59:59"


def _micros(c: Column) -> Column:
    return epoch_micros(c)


def overlapping_pairs(df: DataFrame, key: str, id_col: str, start: str, end: str,
                      bucket_seconds: int = 3600) -> DataFrame:
    """Unordered pairs of intervals on the same key that overlap (open ends: touching is no overlap).

    Only intervals with end > start take part. Each interval is listed once
    per time bucket it touches, buckets are joined on (key, bucket), and a
    pair is kept only in the bucket holding its overlap start, so it appears
    exactly once without a distinct. Candidate pairs per cell are limited to
    intervals sharing that bucket, so a busy key spreads over many cells.
    Returns (first_id, second_id, key, overlap_start, overlap_end).
    """
    w = F.lit(bucket_seconds * 1_000_000)
    iv = df.where(F.col(key).isNotNull() & F.col(start).isNotNull() & F.col(end).isNotNull()
                  & (F.col(end) > F.col(start))) \
        .select(F.col(key).alias("k"), F.col(id_col).alias("id"), F.col(start).alias("s"), F.col(end).alias("e"))
    b0 = F.floor(_micros(F.col("s")) / w)
    b1 = F.floor((_micros(F.col("e")) - 1) / w)
    iv = iv.withColumn("b", F.explode(F.sequence(b0, b1)))
    a, b = iv.alias("a"), iv.alias("b")
    ov_start = F.greatest(F.col("a.s"), F.col("b.s"))
    cond = ((F.col("a.k") == F.col("b.k")) & (F.col("a.b") == F.col("b.b")) & (F.col("a.id") < F.col("b.id"))
            & (F.col("a.s") < F.col("b.e")) & (F.col("b.s") < F.col("a.e"))
            & (F.floor(_micros(ov_start) / w) == F.col("a.b")))
    return a.join(b, cond, "inner").select(
        F.col("a.id").alias("first_id"), F.col("b.id").alias("second_id"), F.col("a.k").alias(key),
        ov_start.alias("overlap_start"), F.least(F.col("a.e"), F.col("b.e")).alias("overlap_end"))


def flag_stabbed(probes: DataFrame, key: str, probe_start: str, probe_end: str,
                 intervals: DataFrame, iv_key: str, iv_start: str, iv_end: str,
                 out: str = "matched") -> DataFrame:
    """Add ``out``: whether some interval on the same key has start <= probe_end and end >= probe_start.

    A NULL interval end counts as still open (never ended); intervals with a
    NULL start or key never match. Intervals and probes form one sequence per
    key ordered by time (intervals by start, probes by their end, intervals
    first on ties); the running maximum of interval ends at a probe is the
    latest end among intervals started by then, and the probe matches when
    that reaches its start. All probe columns are carried through the scan,
    so no join back is needed.
    """
    cols = probes.columns
    payload_type = probes.select(F.struct(*cols).alias("p")).schema["p"].dataType
    ivs = intervals.where(F.col(iv_key).isNotNull() & F.col(iv_start).isNotNull()).select(
        F.col(iv_key).alias("__key"), F.col(iv_start).alias("__t"), F.lit(0).alias("__kind"),
        F.coalesce(F.col(iv_end), ts_lit(OPEN_END)).alias("__end"), F.lit(None).cast(payload_type).alias("__p"))
    pr = probes.select(
        F.col(key).alias("__key"), F.col(probe_end).alias("__t"), F.lit(1).alias("__kind"),
        F.lit(None).cast("timestamp_ntz").alias("__end"), F.struct(*cols).alias("__p"))
    seq = ivs.unionByName(pr).withColumn("__day", F.to_date("__t"))
    # Ties need no further order: intervals add to a maximum, probes add nothing.
    seq = running(seq, ["__key"], ["__t", "__kind"], "__end", "__day", "max", "__reach")
    hit = F.coalesce(F.col("__reach") >= F.col(f"__p.{probe_start}"), F.lit(False))
    return seq.where(F.col("__kind") == 1).select(*[F.col(f"__p.{c}").alias(c) for c in cols], hit.alias(out))


def day_pieces(df: DataFrame, start: str, end: str) -> DataFrame:
    """Split each interval [start, end) with end > start into its per-day pieces.

    Adds ``day``, ``piece_start`` and ``piece_end``; the number of rows grows
    with the days an interval spans, not with the number of intervals.
    """
    s, e = F.col(start), F.col(end)
    last_day = F.to_date(e - F.expr("INTERVAL 1 MICROSECOND"))
    out = df.where(s.isNotNull() & e.isNotNull() & (e > s)) \
        .withColumn("day", F.explode(F.sequence(F.to_date(s), last_day)))
    d0 = F.col("day").cast("timestamp_ntz")
    return out.withColumn("piece_start", F.greatest(s, d0)) \
        .withColumn("piece_end", F.least(e, d0 + F.expr("INTERVAL 1 DAY")))
