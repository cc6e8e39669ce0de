"""Table constraints as set-based data-quality checks.

Spark's file tables enforce no keys, so each constraint tags rows with a
reject reason instead of failing an insert. A row keeps the first reason
that applies; rows with no reason are accepted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.operators.joins import bounded_broadcast

REASON = "reject_reason"
# Parent keys up to which a reference check broadcasts the parent instead of shuffling
# the child, so a hot child key never gathers in one partition.
MAX_BROADCAST_KEYS = 1_000_000


def add_reason(df: DataFrame, failing: Column, reason: str) -> DataFrame:
    """Set ``reject_reason`` to ``reason`` where ``failing`` holds and no reason is set yet."""
    current = F.col(REASON) if REASON in df.columns else F.lit(None).cast("string")
    return df.withColumn(REASON, F.when(current.isNull() & failing, F.lit(reason)).otherwise(current))


def ok(df: DataFrame) -> Column:
    return F.col(REASON).isNull()


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return add_reason(df, F.col(col).isNull(), f"{col} is NULL")


def check_unique(df: DataFrame, cols: Sequence[str], order: str, reason: str,
                 allow_null: bool) -> DataFrame:
    """Reject later repeats of ``cols`` among still-accepted rows, in ``order``.

    With ``allow_null`` a row with a NULL in any key column bypasses the check,
    as SQL unique keys do; otherwise a NULL key is itself a reject.
    """
    has_null = None
    for c in cols:
        t = F.col(c).isNull()
        has_null = t if has_null is None else has_null | t
    if not allow_null:
        df = add_reason(df, has_null, f"{'/'.join(cols)} is NULL")
    candidate = ok(df) & ~has_null
    w = Window.partitionBy(*cols, F.when(candidate, F.lit(1))).orderBy(order)
    rank = F.row_number().over(w)
    return add_reason(df, candidate & (rank > 1), reason)


def check_primary_key(df: DataFrame, cols: Sequence[str], order: str) -> DataFrame:
    return check_unique(df, cols, order, f"duplicate {'/'.join(cols)}", allow_null=False)


def check_foreign_key(df: DataFrame, col: str, parent: DataFrame, parent_col: str,
                      parent_name: str) -> DataFrame:
    """Reject a non-null ``col`` absent from the parent's accepted keys; NULL passes."""
    keys = parent.select(F.col(parent_col).alias("__pk")).distinct().withColumn("__hit", F.lit(True))
    keys = bounded_broadcast(keys, MAX_BROADCAST_KEYS)
    joined = df.join(keys, df[col] == keys["__pk"], "left")
    joined = add_reason(joined, F.col(col).isNotNull() & F.col("__hit").isNull(),
                        f"{col} not in {parent_name}")
    return joined.drop("__pk", "__hit")
