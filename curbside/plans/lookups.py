"""Operational lookups: reservations in a period, a driver's stays, a spot's
bookings, unreserved spots and occupied reserved spots.

These are the day-to-day questions of parking staff, answered as lazy
DataFrame plans whose filters reach the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.time import epoch_micros, ts_lit
from curbside.operators.sequences import running
from curbside.operators.joins import not_in, spot_keys
from curbside.sources.tables import STORED_TABLES, Tables, open_tables

RESERVATION_COLUMNS = STORED_TABLES["reservation"].columns
EVENT_COLUMNS = STORED_TABLES["parking_event"].columns
SPOT_COLUMNS = STORED_TABLES["parking_spot"].columns


def reservations_within(spark: SparkSession, source: "str | Tables",
                        start: str = "2025-03-01 00:00:00",
                        end: str = "2025-03-08 00:00:00") -> DataFrame:
    """Reservations whose booked interval lies within [start, end], bounds inclusive.

    Containment, not overlap: StartTime >= start and EndTime <= end. A NULL
    endpoint excludes the row; an inverted interval passes when both tests
    hold. Any status. Both bounds are pushed to the Parquet scan.
    """
    r = open_tables(spark, source).reservation
    return r.where((F.col("StartTime") >= ts_lit(start)) & (F.col("EndTime") <= ts_lit(end))) \
            .select(*RESERVATION_COLUMNS)


def driver_history(spark: SparkSession, source: "str | Tables", driver_id: int = 1) -> DataFrame:
    """Every stay of one driver category, provided the category exists.

    A semi join against the one matching driver row: the key is unique, so
    it equals the inner join, and the tiny side is broadcast.
    """
    t = open_tables(spark, source)
    # DriverID is the table's unique key, so this side has at most one row.
    who = F.broadcast(t.driver.where(F.col("DriverID") == F.lit(driver_id)).select("DriverID"))
    stays = t.parking_event.where(F.col("DriverID") == F.lit(driver_id))
    return stays.join(who, "DriverID", "left_semi").select(*EVENT_COLUMNS)


def spot_reservations(spark: SparkSession, source: "str | Tables", spot_id: int = 7) -> DataFrame:
    """All reservations of one spot, latest start first (NULL starts first).

    ``position`` numbers the order 1..n; ties on StartTime go to the smaller
    ReservationID. A hot spot can hold millions of bookings, so the numbering
    is spread over start days: rows are numbered within their day, and a
    running total over one count per day (NULL starts first, then the latest
    day) gives each day's offset.
    """
    r = open_tables(spark, source).reservation.where(F.col("SpotID") == F.lit(spot_id))
    start = F.col("StartTime")
    r = r.withColumn("__day", F.coalesce(-F.datediff(F.to_date(start), F.lit("1970-01-01").cast("date")),
                                         F.lit(-(1 << 31)).cast("int"))) \
        .withColumn("__later_first", -epoch_micros(start))
    ranked = running(r, [], ["__later_first", "ReservationID"], F.lit(1).cast("bigint"), "__day", "sum", "position")
    return ranked.select(F.col("position").cast("bigint"), *RESERVATION_COLUMNS).orderBy("position")


def spots_without_active_reservation(spark: SparkSession, source: "str | Tables",
                                     active_status: str = "Active") -> DataFrame:
    """Spots whose SpotID is NOT IN the spots of active reservations (SQL NULL rules).

    Status is compared exactly. A NULL SpotID among active reservations
    empties the result; no active reservation keeps every spot.
    """
    t = open_tables(spark, source)
    active = t.reservation.where(F.col("Status") == F.lit(active_status)).select("SpotID")
    return not_in(t.parking_spot, "SpotID", active).select(*SPOT_COLUMNS)


def occupied_reserved_spots(spark: SparkSession, source: "str | Tables",
                            distinct: bool = False) -> DataFrame:
    """The SpotID of each 'Occupied' spot once per reservation of that spot.

    Repeated reservations repeat the spot; an occupied spot without
    reservations is absent. ``distinct=True`` lists each spot once instead.
    """
    t = open_tables(spark, source)
    occupied = spot_keys(t.parking_spot.where(F.col("Status") == F.lit("Occupied")))
    booked = t.reservation.where(F.col("SpotID").isNotNull()).select("SpotID")
    out = booked.join(occupied, "SpotID", "inner").select("SpotID")
    return out.distinct() if distinct else out
