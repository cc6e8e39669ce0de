"""Stay and booking intervals: no-shows, fulfilment, overlaps, coverage,
concurrency, free spots and free booking windows.

A closed stay has a spot, an entry and an exit no earlier than the entry.
Interval logic runs as time-ordered scans per (spot or lot, day) or as joins
on (spot, hour) cells (``operators.intervals``); nothing pairs all stays of
a spot with all of its bookings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.time import exact_seconds_between, seconds_between, ts_lit
from curbside.operators.intervals import day_pieces, flag_stabbed, overlapping_pairs
from curbside.operators.joins import attach_lot
from curbside.operators.sequences import running
from curbside.plans.readings import latest_status
from curbside.sources.tables import Tables, open_tables


def closed_stays(t: Tables) -> DataFrame:
    e = t.parking_event
    return e.where(F.col("SpotID").isNotNull() & F.col("EntryTime").isNotNull()
                   & F.col("ExitTime").isNotNull() & (F.col("ExitTime") >= F.col("EntryTime")))


def booking_candidates(t: Tables) -> DataFrame:
    r = t.reservation
    return r.where(F.col("SpotID").isNotNull() & F.col("StartTime").isNotNull()
                   & F.col("EndTime").isNotNull() & (F.col("EndTime") >= F.col("StartTime")))


def _with_stay_match(t: Tables, bookings: DataFrame) -> DataFrame:
    """Flag bookings met by a stay on the spot: entry <= booking end and (exit >= booking start or open)."""
    return flag_stabbed(bookings, "SpotID", "StartTime", "EndTime",
                        t.parking_event, "SpotID", "EntryTime", "ExitTime", out="fulfilled")


def reservation_no_show(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Bookings (any status) with no stay on the booked spot during the booked interval."""
    t = open_tables(spark, source)
    res = booking_candidates(t).select("ReservationID", "SpotID", "StartTime", "EndTime", "Status")
    return _with_stay_match(t, res).where(~F.col("fulfilled")).drop("fulfilled")


def reservation_fulfilment(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per lot and booking status (NULL its own group): bookings, those followed by a stay, and the rate."""
    t = open_tables(spark, source)
    res = attach_lot(booking_candidates(t).select("ReservationID", "SpotID", "StartTime", "EndTime", "Status"),
                     t.parking_spot)
    flagged = _with_stay_match(t, res)
    per = flagged.groupBy("LotID", "Status").agg(F.count(F.lit(1)).alias("reservations"),
                                                 F.count_if("fulfilled").alias("fulfilled"))
    return per.withColumn("fulfilment_rate", F.col("fulfilled") / F.col("reservations"))


def reservation_overlaps(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Pairs of bookings of the same spot whose intervals overlap (touching ones do not); status ignored."""
    r = open_tables(spark, source).reservation
    return overlapping_pairs(r, "SpotID", "ReservationID", "StartTime", "EndTime") \
        .select("first_id", "second_id", "SpotID", "overlap_start", "overlap_end")


def overlapping_stays(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Pairs of closed stays of the same spot that overlap in time, with the overlap length."""
    p = overlapping_pairs(closed_stays(open_tables(spark, source)), "SpotID", "EventID", "EntryTime", "ExitTime")
    return p.select("first_id", "second_id", "SpotID",
                    seconds_between("overlap_start", "overlap_end").alias("overlap_seconds"))


def spot_daily_utilization(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per spot and day, the length of the union of its closed stays within the day.

    Stays are cut into per-day pieces; per (spot, day) the pieces are
    reduced to one per start second and swept in start order, each adding
    only the part beyond the furthest end seen so far. The sweep's window
    holds at most 86,400 rows per (spot, day).
    """
    t = open_tables(spark, source)
    stays = closed_stays(t)
    pieces = day_pieces(stays, "EntryTime", "ExitTime").groupBy("SpotID", "day", "piece_start") \
        .agg(F.max("piece_end").alias("piece_end"))
    w = Window.partitionBy("SpotID", "day").orderBy("piece_start").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max("piece_end").over(w)
    fresh_from = F.when(reach.isNull(), F.col("piece_start")).otherwise(F.greatest(F.col("piece_start"), reach))
    pieces = pieces.withColumn("add", F.greatest(F.lit(0), seconds_between(fresh_from, F.col("piece_end"))))
    covered = pieces.groupBy("SpotID", "day").agg(F.sum("add").cast("bigint").alias("covered_seconds")) \
        .where(F.col("covered_seconds") > 0)
    started = stays.groupBy("SpotID", F.to_date("EntryTime").alias("day")).agg(
        F.count(F.lit(1)).alias("stays_started"))
    return covered.join(started, ["SpotID", "day"], "left").select(
        "SpotID", "day", "covered_seconds", (F.col("covered_seconds") / 86400.0).alias("utilization"),
        F.coalesce("stays_started", F.lit(0)).cast("bigint").alias("stays_started"))


def max_concurrent_stays(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per lot and day, the most closed stays in progress at one instant, and the first such instant.

    Entries add one and exits subtract one; the deltas are summed per (lot,
    second) first, so each (lot, day) holds at most 86,400 rows. The count
    carried into a day is a running sum over one row per (lot, day) of a
    calendar, which also covers days a long stay spans without any entry or
    exit. Each day gets a zero delta at midnight so that instant is tested.
    """
    t = open_tables(spark, source)
    stays = attach_lot(closed_stays(t).where(F.col("ExitTime") > F.col("EntryTime")), t.parking_spot)
    deltas = stays.select("LotID", F.col("EntryTime").alias("t"), F.lit(1).alias("d")).unionByName(
        stays.select("LotID", F.col("ExitTime").alias("t"), F.lit(-1).alias("d")))
    per_t = deltas.groupBy("LotID", "t").agg(F.sum("d").alias("d"))
    per_t = per_t.withColumn("day", F.to_date("t"))
    span = per_t.groupBy("LotID").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    calendar = span.select("LotID", F.explode(F.sequence("d0", "d1")).alias("day"))
    daily = per_t.groupBy("LotID", "day").agg(F.sum("d").alias("net"))
    before = Window.partitionBy("LotID").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carry = calendar.join(daily, ["LotID", "day"], "left") \
        .withColumn("carry_in", F.coalesce(F.sum("net").over(before), F.lit(0)))
    midnights = carry.select("LotID", F.col("day").cast("timestamp_ntz").alias("t"), F.lit(0).alias("d"), "day")
    instants = per_t.unionByName(midnights).groupBy("LotID", "day", "t").agg(F.sum("d").alias("d"))
    within = Window.partitionBy("LotID", "day").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    counts = instants.join(carry.select("LotID", "day", "carry_in"), ["LotID", "day"]) \
        .withColumn("n", F.col("carry_in") + F.sum("d").over(within))
    best = counts.groupBy("LotID", "day").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("t"))).alias("b"))
    return best.select("LotID", "day", (-F.col("b.neg")).cast("bigint").alias("peak"),
                       F.col("b.t").alias("peak_at")).where(F.col("peak") > 0)


def spots_free_at(spark: SparkSession, source: "str | Tables", at: str = "2025-06-12 09:00:00",
                  active_status: str = "Active") -> DataFrame:
    """Spots with no stay or active booking covering ``at`` whose latest reading says 'Vacant'."""
    t = open_tables(spark, source)
    at_ts = ts_lit(at)
    e = t.parking_event
    in_stay = e.where(F.col("SpotID").isNotNull() & (F.col("EntryTime") <= at_ts)
                      & (F.col("ExitTime").isNull() | (F.col("ExitTime") > at_ts))).select("SpotID")
    r = t.reservation
    booked = r.where((F.col("Status") == F.lit(active_status)) & (F.col("StartTime") <= at_ts)
                     & (F.col("EndTime") > at_ts) & F.col("SpotID").isNotNull()).select("SpotID")
    vacant = latest_status(t.availability_record, at).where(F.col("last_status") == "Vacant")
    spots = t.parking_spot.join(vacant, "SpotID", "inner")
    return spots.join(in_stay, "SpotID", "left_anti").join(booked, "SpotID", "left_anti") \
        .select("SpotID", "LotID", "SpotType", "last_reading")


def free_booking_windows(spark: SparkSession, source: "str | Tables", day: str = "2025-06-12",
                         opening: str = "08:00:00", closing: str = "20:00:00",
                         ignore_status: str = "Cancelled", min_minutes: int = 30) -> DataFrame:
    """Each spot's free periods of at least ``min_minutes`` within the opening hours of ``day``.

    Busy intervals are bookings (any status but ``ignore_status``; NULL is
    busy) clipped to the opening hours and reduced to the furthest end per
    start second, then swept per spot in start order; the gaps before each
    interval and after the last are the free windows. A spot with no busy
    interval is free for the whole span.
    """
    t = open_tables(spark, source)
    d = dt.date.fromisoformat(day)
    open_ts, close_ts = ts_lit(f"{d} {opening}"), ts_lit(f"{d} {closing}")
    r = t.reservation
    keep = F.col("Status").isNull() | (F.col("Status") != F.lit(ignore_status))
    busy = r.where(F.col("SpotID").isNotNull() & F.col("StartTime").isNotNull() & F.col("EndTime").isNotNull()
                   & (F.col("EndTime") > F.col("StartTime")) & keep
                   & (F.col("StartTime") < close_ts) & (F.col("EndTime") > open_ts)) \
        .select("SpotID", F.greatest(F.col("StartTime"), open_ts).alias("s"),
                F.least(F.col("EndTime"), close_ts).alias("e")) \
        .groupBy("SpotID", "s").agg(F.max("e").alias("e"))
    w = Window.partitionBy("SpotID").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    swept = busy.withColumn("frontier", F.coalesce(F.max("e").over(w), open_ts))
    gaps = swept.where(F.col("s") > F.col("frontier")).select(
        "SpotID", F.col("frontier").alias("free_from"), F.col("s").alias("free_until"))
    tails = busy.groupBy("SpotID").agg(F.max("e").alias("free_from")) \
        .select("SpotID", "free_from", close_ts.alias("free_until"))
    spots = t.parking_spot.select("SpotID")
    idle = spots.join(busy.select("SpotID"), "SpotID", "left_anti") \
        .select("SpotID", open_ts.alias("free_from"), close_ts.alias("free_until"))
    windows = gaps.unionByName(tails).unionByName(idle).join(spots, "SpotID", "left_semi")
    secs = seconds_between("free_from", "free_until")
    return windows.where(secs >= F.lit(min_minutes * 60)).select(
        "SpotID", "free_from", "free_until", F.floor(secs / 60).cast("bigint").alias("minutes"))


def lot_daily_utilization(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per lot and day, the share of the lot's spot-time covered by recorded stays.

    Sums each spot's covered seconds for the day (overlaps counted once, as
    in ``spot_daily_utilization``) over the lot's spots and divides by
    lot_spots * 86,400. Days without coverage are left out.
    """
    t = open_tables(spark, source)
    per_spot = spot_daily_utilization(spark, t).select("SpotID", "day", "covered_seconds", "stays_started")
    per_lot = attach_lot(per_spot, t.parking_spot).groupBy("LotID", "day").agg(
        F.sum("covered_seconds").cast("bigint").alias("covered_seconds"),
        F.count(F.lit(1)).alias("spots_used"), F.sum("stays_started").cast("bigint").alias("stays_started"))
    sizes = t.parking_spot.groupBy("LotID").agg(F.count(F.lit(1)).alias("lot_spots"))
    return per_lot.join(sizes, "LotID").select(
        "LotID", "day", "covered_seconds", "spots_used", "lot_spots", "stays_started",
        (F.col("covered_seconds") / (F.col("lot_spots") * F.lit(86400.0))).alias("utilization"))


def spot_idle_gaps(spark: SparkSession, source: "str | Tables", min_hours: float = 6.0) -> DataFrame:
    """Per spot, idle periods of at least ``min_hours`` between closed stays.

    Stays are taken in entry order (ties by EventID); a stay starts an idle
    period when it arrives after the furthest exit of all the spot's earlier
    stays, so overlapping stays never open a gap. The furthest exit is a
    running maximum over the spot's stays, scanned day by day.
    """
    t = open_tables(spark, source)
    stays = closed_stays(t).select("SpotID", "EventID", "EntryTime", "ExitTime") \
        .withColumn("__day", F.to_date("EntryTime"))
    seq = running(stays, ["SpotID"], ["EntryTime", "EventID"], "ExitTime", "__day", "max", "idle_from",
                  include_current=False)
    gap = exact_seconds_between("idle_from", "EntryTime")
    return seq.where(gap >= F.lit(min_hours * 3600.0)).select(
        "SpotID", "idle_from", F.col("EntryTime").alias("idle_until"), (gap / 3600.0).cast("double").alias("idle_hours"),
        F.col("EventID").alias("next_event"))
