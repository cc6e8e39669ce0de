"""Connected components of a link table, by repeated grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(id, component) for every id in ``links`` (``a``, ``b``); a component is named by its smallest id.

    Each round hangs the larger neighbours of an id, then the smaller ones, on
    the smallest id known to be connected with it. That leaves one star per
    component after a number of rounds that grows with the logarithm of its
    size. Every round is written out, so that none is repeated after a failure.
    """
    edges = scratch.keep(_ordered(links.select("a", "b")))
    seen = _checksum(edges)
    while True:
        edges = scratch.keep(_hang(_hang(edges, larger=True), larger=False))
        now = _checksum(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)


def _ordered(pairs: DataFrame) -> DataFrame:
    """Distinct links with the larger id first, none from an id to itself."""
    return (pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .where(F.col("a") != F.col("b")).distinct())


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each id's larger (or smaller) neighbours, and for smaller ones the id itself, to its smallest neighbour."""
    if larger:
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        return _ordered(around.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _ordered(moved.union(least.select("a", F.col("least").alias("b"))))


def _checksum(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("s")).first()
    return row["n"], row["s"]
