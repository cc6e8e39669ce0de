"""Keys: first-seen distinct values, keep-first deduplication, surrogate keys, lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.operators.joins import bounded_broadcast
from curbside.operators.sequences import number_rows

# Distinct dimension values (zones, user types) up to which a lookup is broadcast; a
# dimension has few values, and a shuffle on one of them would gather most rows.
MAX_BROADCAST_DIM = 100_000


def first_seen(df: DataFrame, cols: Sequence[str], order: str = "row_ord",
               out: str = "first_ord") -> DataFrame:
    """Distinct tuples of ``cols`` with the position of their first appearance.

    NULLs compare equal, as in a group-by. Partial aggregation runs before the
    shuffle, so a repeated tuple costs one row per task.
    """
    return df.groupBy(*cols).agg(F.min(order).alias(out))


def keep_first(df: DataFrame, keys: Sequence[str], order: str = "row_ord") -> DataFrame:
    """Keep the whole first row per key, by ``order``; NULL keys group together.

    Expressed as ``row_number() == 1`` so Spark plans a partial group limit
    before the shuffle, and the result is deterministic, unlike dropDuplicates.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def number_by_first_seen(df: DataFrame, cols: Sequence[str], id_col: str,
                         order: str = "row_ord") -> DataFrame:
    """Number the distinct values of ``cols`` 1..n by first appearance.

    A missing value is a value of its own and gets a number too. The numbering
    runs on the distinct set, which is small for dimensions such as zones.
    """
    distinct = first_seen(df, cols, order, "__first")
    numbered = number_rows(distinct, "__first", id_col)
    return numbered.select(*cols, F.col(id_col).cast("bigint").alias(id_col), "__first")


def lookup(df: DataFrame, dim: DataFrame, on: str, dim_on: str, id_col: str,
           default: int | None = None) -> DataFrame:
    """Attach ``id_col`` from ``dim`` matching ``on`` NULL-safely; a miss gives ``default``.

    The row count is unchanged when ``dim_on`` is unique. The dimension is
    broadcast after a row-count check, since a shuffle on a key with a
    handful of values would put most rows in a few tasks.
    """
    d = bounded_broadcast(dim.select(F.col(dim_on).alias("__dim_key"), F.col(id_col).alias("__dim_id")),
                          MAX_BROADCAST_DIM)
    joined = df.join(d, df[on].eqNullSafe(d["__dim_key"]), "left").drop("__dim_key")
    value = F.col("__dim_id") if default is None else F.coalesce(F.col("__dim_id"), F.lit(default))
    return joined.withColumn(id_col, value.cast("bigint")).drop("__dim_id")
