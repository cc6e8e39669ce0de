"""Join helpers with explicit NULL rules and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_in(left: DataFrame, key: str, right: DataFrame, right_key: str | None = None) -> DataFrame:
    """Rows of ``left`` whose ``key`` is NOT IN the values of ``right``, SQL style.

    Three-valued logic: one NULL on the right empties the result; an empty
    right side keeps every left row, NULL keys included; otherwise a left row
    with a NULL key is dropped. A plain anti join differs on NULLs.

    The NULL and emptiness tests are scalar subqueries, evaluated once; the
    anti join runs on the distinct non-null right keys, so its build side is
    bounded by the number of distinct keys and Spark may broadcast it when
    that is small or shuffle both sides when it is not.
    """
    rk = right_key or key
    rvals = right.select(F.col(rk).alias("__rk"))
    nulls = rvals.where(F.col("__rk").isNull()).select(F.count(F.lit(1))).scalar()
    rows = rvals.select(F.count(F.lit(1))).scalar()
    keys = rvals.where(F.col("__rk").isNotNull()).distinct()
    kept = left.join(keys, left[key] == keys["__rk"], "left_anti")
    return kept.where((nulls == 0) & (F.col(key).isNotNull() | (rows == 0)))


def bounded_broadcast(df: DataFrame, max_rows: int, counted: DataFrame | None = None) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows.

    ``counted`` is counted in its place: a table with at least as many rows that is cheaper to read.

    Use for small dimensions whose size is bounded but not promised; the
    count is one cheap job. Larger inputs are returned unhinted and joined by
    shuffle (or broadcast later by adaptive execution if they turn out small).
    """
    if (df if counted is None else counted).count() <= max_rows:
        return F.broadcast(df)
    return df


# Spot rows (a key, a lot and maybe a label) up to which the spot map is broadcast.
MAX_BROADCAST_SPOTS = 1_000_000


def spot_keys(spots: DataFrame, *cols: str) -> DataFrame:
    """The spot table's ``SpotID`` (and ``cols``), broadcast behind the row-count check."""
    return bounded_broadcast(spots.select("SpotID", *cols), MAX_BROADCAST_SPOTS)


def attach_lot(df: DataFrame, spots: DataFrame, spot_col: str = "SpotID",
               extra: tuple[str, ...] = ()) -> DataFrame:
    """Inner-join rows to their spot's lot; NULL or unknown spots drop out.

    The spot map is broadcast after a row-count check, so a hot spot's rows
    never meet in one shuffle partition; a spot table beyond the bound is
    joined by shuffle, where adaptive execution splits skewed partitions.
    Callers aggregate per spot first where they can.
    """
    s = spots.select(F.col("SpotID").alias("__sid"), "LotID", *extra)
    s = bounded_broadcast(s, MAX_BROADCAST_SPOTS)
    return df.join(s, df[spot_col] == s["__sid"], "inner").drop("__sid")
