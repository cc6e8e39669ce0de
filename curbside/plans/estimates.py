"""Approximate answers with stated error bounds and bounded memory.

* distinct occupied spots per lot-hour: a k-minimum-values sketch per
  (lot, hour), split into hash sub-ranges; each task ships at most k hashes
  per sub-range, and counts below k are exact;
* stay-length quantiles: Spark's Greenwald-Khanna ``percentile_approx``;
* heavy-hitter spots: Spark's frequent-items summary (bounded counters) for
  candidates, then an exact count of those few candidates;
* mean fee: a reproducible Bernoulli sample chosen by hashing the row key, so
  the sample does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.time import hour_start, seconds_between
from curbside.operators.joins import attach_lot, bounded_broadcast
from curbside.sources.tables import Tables, open_tables

# Sketch size per sub-range; Spark pre-limits window groups before the shuffle up to 1000 rows.
KMV_K = 1000
KMV_SUBRANGES = 4
TWO_64 = 18446744073709551616.0
TWO_63 = 9223372036854775808.0


def approx_distinct_per_group(df: DataFrame, groups: list[str], value: str, out: str,
                              k: int = KMV_K, subranges: int = KMV_SUBRANGES) -> DataFrame:
    """Estimated distinct ``value`` per group: exact below ``k`` per sub-range, else KMV.

    The value is hashed to 64 bits; the low bits pick a sub-range and the
    k smallest distinct hashes of each (group, sub-range) survive a window
    limit that Spark applies partially before the shuffle. With n distinct
    hashes seen, a sub-range contributes n when n < k and (k - 1) / u_k
    otherwise, u_k being the k-th smallest hash scaled to [0, 1). Relative
    standard error is about 1 / sqrt(subranges * (k - 2)).
    """
    h = F.xxhash64(F.col(value))
    hashed = df.select(*groups, h.alias("__h")).withColumn("__sub", F.pmod(F.col("__h"), F.lit(subranges)))
    w = Window.partitionBy(*groups, "__sub").orderBy("__h")
    kept = hashed.withColumn("__r", F.dense_rank().over(w)).where(F.col("__r") <= k)
    u = (F.col("__h").cast("double") + F.lit(TWO_63)) / F.lit(TWO_64)
    per_sub = kept.groupBy(*groups, "__sub").agg(F.count_distinct("__h").alias("__n"), F.max(u).alias("__u"))
    est = F.when(F.col("__n") < k, F.col("__n").cast("double")).otherwise(F.lit(k - 1.0) / F.col("__u"))
    return per_sub.groupBy(*groups).agg(F.sum(est).alias(out))


def approx_occupied_spots_per_lot_hour(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Estimated distinct spots read 'Occupied' per lot and clock hour (exact below 1000)."""
    t = open_tables(spark, source)
    occ = t.availability_record.where(F.col("AvailabilityStatus") == "Occupied") \
        .select("SpotID", hour_start("RecordTimestamp").alias("hour_start"))
    occ = attach_lot(occ, t.parking_spot)
    return approx_distinct_per_group(occ, ["LotID", "hour_start"], "SpotID", "approx_spots") \
        .select("LotID", "hour_start", "approx_spots")


def approx_stay_quantiles(spark: SparkSession, source: "str | Tables", accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of closed-stay length per lot, rank error about 1 / accuracy."""
    t = open_tables(spark, source)
    stays = t.parking_event.where(F.col("SpotID").isNotNull() & F.col("EntryTime").isNotNull()
                                  & F.col("ExitTime").isNotNull() & (F.col("ExitTime") >= F.col("EntryTime")))
    stays = attach_lot(stays, t.parking_spot).withColumn("d", seconds_between("EntryTime", "ExitTime"))
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    per = stays.groupBy("LotID").agg(F.count(F.lit(1)).alias("stays"), q.alias("q"))
    return per.select("LotID", "stays", *[F.col("q")[i].cast("bigint").alias(n)
                                          for i, n in enumerate(["p50_seconds", "p90_seconds", "p99_seconds"])])


def heavy_hitter_spots(spark: SparkSession, source: "str | Tables", phi: float = 0.01) -> DataFrame:
    """Spots with at least ``phi`` of all readings, found with a bounded frequent-items summary.

    The summary keeps at most 2 / phi counters per task and returns every
    spot above phi / 2 of the rows, possibly with extra candidates; those
    (at most 2 / phi) are then counted exactly and kept when they reach phi.
    """
    r = open_tables(spark, source).availability_record.select("SpotID")
    candidates = r.freqItems(["SpotID"], support=phi / 2).first()[0]
    total = r.count()
    if not candidates or total == 0:
        return spark.createDataFrame([], "SpotID bigint, approx_readings bigint, share double")
    ids = spark.createDataFrame([(int(c),) for c in candidates if c is not None], "SpotID bigint")
    counts = r.join(bounded_broadcast(ids, int(2 / phi) + 1), "SpotID", "left_semi") \
        .groupBy("SpotID").agg(F.count(F.lit(1)).alias("approx_readings"))
    return counts.where(F.col("approx_readings") >= F.lit(phi * total)) \
        .select("SpotID", "approx_readings", (F.col("approx_readings") / F.lit(float(total))).alias("share"))


def sampled_mean_fee(spark: SparkSession, source: "str | Tables", fraction: float = 0.01,
                     seed: int = 42) -> DataFrame:
    """Each lot's mean fee over a reproducible ``fraction`` sample of paid stays.

    A stay is sampled when a seeded 64-bit hash of its EventID falls in the
    lowest ``fraction`` of the hash range: independent per row, and the same
    rows for the same seed under any partitioning.
    """
    t = open_tables(spark, source)
    stays = attach_lot(t.parking_event.where(F.col("FeeCharged").isNotNull()), t.parking_spot)
    u = (F.xxhash64(F.col("EventID"), F.lit(seed)).cast("double") + F.lit(TWO_63)) / F.lit(TWO_64)
    sample = stays.where(u < F.lit(fraction))
    return sample.groupBy("LotID").agg(F.count(F.lit(1)).alias("sampled"),
                                       F.avg(F.col("FeeCharged").cast("double")).alias("mean_fee"))
