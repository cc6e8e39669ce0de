"""Ordered scans over keyed sequences that stay parallel under skew.

A window partitioned only by a key sends the whole key to one task, and one
spot may carry a third of all rows. These scans partition by (key, bucket),
where the bucket is a coarse, ordered slice of the sequence such as the day
of a reading or a range of feed positions. Each bucket is scanned on its own;
a small per-bucket summary, scanned per key over buckets, supplies what the
earlier buckets contribute. The summary has one row per (key, bucket), so its
size follows the number of days or ranges, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS, _CARRY, _LAST = "__seq_pos", "__seq_carry", "__seq_last"


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*_cols(order))


def _carry_join(df: DataFrame, summary: DataFrame, keys: Sequence[str], bucket: str) -> DataFrame:
    part = [*keys, bucket]
    return df.join(summary.select(*part, _CARRY), part, "left")


def previous_values(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    values: Sequence[str], bucket: str, prefix: str = "prev_",
                    flag: str | None = None) -> DataFrame:
    """Add ``prefix + v`` holding each value of the row before, within the same key.

    ``order`` must be unique within a key. ``flag`` optionally names a boolean
    column that is true when the row has a predecessor.
    """
    part = [*keys, bucket]
    w = Window.partitionBy(*part).orderBy(*_cols(order))
    payload = F.struct(*_cols(values))
    out = df.withColumn(_POS, F.row_number().over(w))
    for v in values:
        out = out.withColumn(prefix + v, F.lag(v).over(w))
    last = df.groupBy(*part).agg(F.max_by(payload, _order_struct(order)).alias(_LAST))
    summary = last.withColumn(_CARRY, F.lag(_LAST).over(Window.partitionBy(*keys).orderBy(bucket)))
    out = _carry_join(out, summary, keys, bucket)
    first = F.col(_POS) == 1
    for v in values:
        out = out.withColumn(prefix + v, F.when(first, F.col(f"{_CARRY}.{v}")).otherwise(F.col(prefix + v)))
    if flag:
        out = out.withColumn(flag, ~first | F.col(_CARRY).isNotNull())
    return out.drop(_POS, _CARRY)


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: "str | Column",
            bucket: str, how: str, out: str, include_current: bool = True) -> DataFrame:
    """Add ``out``: the running ``sum``, ``max`` or ``last`` non-null of ``value``.

    The running value includes the current row unless ``include_current`` is
    false; rows are taken in ``order``, which should be unique within a key
    for a deterministic result.
    """
    val = F.col(value) if isinstance(value, str) else value
    part = [*keys, bucket]
    upto = 0 if include_current else -1
    frame = Window.partitionBy(*part).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, upto)
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    tmp = df.withColumn("__seq_val", val)
    v = F.col("__seq_val")
    if how == "sum":
        local, total, carried = F.sum(v), F.sum(v), F.sum(F.col(_LAST))
    elif how == "max":
        local, total, carried = F.max(v), F.max(v), F.max(F.col(_LAST))
    elif how == "last":
        local = F.last(v, ignorenulls=True)
        total = F.max_by(v, F.when(v.isNotNull(), _order_struct(order)))
        carried = F.last(F.col(_LAST), ignorenulls=True)
    else:
        raise ValueError(f"unknown running aggregate {how!r}")
    tmp = tmp.withColumn(out, local.over(frame))
    summary = (tmp.groupBy(*part).agg(total.alias(_LAST))
               .withColumn(_CARRY, carried.over(before)))
    tmp = _carry_join(tmp, summary, keys, bucket)
    if how == "sum":
        combined = F.coalesce(F.col(_CARRY), F.lit(0)) + F.coalesce(F.col(out), F.lit(0))
    elif how == "max":
        combined = F.greatest(F.col(_CARRY), F.col(out))
    else:
        combined = F.coalesce(F.col(out), F.col(_CARRY))
    return tmp.withColumn(out, combined).drop(_CARRY, "__seq_val")


def number_rows(df: DataFrame, order: str, out: str, bucket_width: int = 1 << 17,
                keys: Sequence[str] = ()) -> DataFrame:
    """Number rows 1..n without gaps in the order of a unique bigint column.

    Rows are bucketed by ``order div bucket_width``; a running count over the
    per-bucket counts gives each bucket's offset, so no single task sees all
    rows.
    """
    bucket = "__num_bucket"
    tmp = df.withColumn(bucket, F.floor(F.col(order) / F.lit(bucket_width)))
    tmp = running(tmp, keys, [order], F.lit(1).cast("bigint"), bucket, "sum", out)
    return tmp.drop(bucket)


def next_values(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                values: Sequence[str], bucket: str, prefix: str = "next_") -> DataFrame:
    """Add ``prefix + v`` holding each value of the row after, within the same key.

    The mirror of ``previous_values``: the last row of a bucket takes the
    first row of the key's next non-empty bucket.
    """
    part = [*keys, bucket]
    w = Window.partitionBy(*part).orderBy(*_cols(order))
    rev = Window.partitionBy(*part).orderBy(*[F.col(o).desc() for o in order])
    payload = F.struct(*_cols(values))
    out = df.withColumn(_POS, F.row_number().over(rev))
    for v in values:
        out = out.withColumn(prefix + v, F.lead(v).over(w))
    first = df.groupBy(*part).agg(F.min_by(payload, _order_struct(order)).alias(_LAST))
    summary = first.withColumn(_CARRY, F.lead(_LAST).over(Window.partitionBy(*keys).orderBy(bucket)))
    out = _carry_join(out, summary, keys, bucket)
    last = F.col(_POS) == 1
    for v in values:
        out = out.withColumn(prefix + v, F.when(last, F.col(f"{_CARRY}.{v}")).otherwise(F.col(prefix + v)))
    return out.drop(_POS, _CARRY)
