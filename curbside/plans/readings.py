"""Sensor-reading analytics: availability, congestion, sensor health and
status sequences.

Readings are availability_record rows. Per-spot sequences are scanned in
(spot, day) slices with carries between days (``operators.sequences``), so
the hot spot is spread over many tasks: with whole-second timestamps and
(SpotID, RecordTimestamp) unique, no slice holds more than 86,400 readings
however large the table grows. Counts combine partially before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.time import hour_start, iso_weekday, seconds_between, ts_lit
from curbside.operators.joins import attach_lot
from curbside.operators.sequences import previous_values, running
from curbside.sources.tables import Tables, open_tables

OCCUPIED, VACANT = "Occupied", "Vacant"

def _st():
    return F.col("AvailabilityStatus")


def _ts():
    return F.col("RecordTimestamp")


def counted(df: DataFrame) -> DataFrame:
    """Readings whose status is exactly 'Vacant' or 'Occupied'."""
    return df.where(_st().isin(VACANT, OCCUPIED))


def with_day(df: DataFrame, ts: str = "RecordTimestamp", out: str = "__day") -> DataFrame:
    return df.withColumn(out, F.to_date(ts))


def lot_spot_counts(t: Tables) -> DataFrame:
    return t.parking_spot.groupBy("LotID").agg(F.count(F.lit(1)).alias("lot_spots"))


def likely_available_spots(spark: SparkSession, source: "str | Tables", hour: int = 8, k: int = 10,
                           min_readings: int = 1) -> DataFrame:
    """The k spots most often vacant at ``hour`` of day, with their bookings and arrivals then.

    Ranked by vacant share, then readings, then SpotID. The top k comes from
    an ordered limit (per-task top k, then a merge of k rows per task), and
    only those k spots are joined to the booking and arrival counts.
    """
    t = open_tables(spark, source)
    slot = counted(t.availability_record).where(F.hour(_ts()) == F.lit(hour))
    per_spot = slot.groupBy("SpotID").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(_st() == VACANT).alias("vacant"))
    per_spot = per_spot.where(F.col("readings") >= F.lit(min_readings)) \
        .withColumn("vacant_share", F.col("vacant") / F.col("readings"))
    order = [F.col("vacant_share").desc(), F.col("readings").desc(), F.col("SpotID").asc()]
    top = per_spot.orderBy(*order).limit(k)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    top_ids = F.broadcast(top.select("SpotID"))  # at most k rows
    res = t.reservation.where(F.hour("StartTime") == F.lit(hour)).join(top_ids, "SpotID", "left_semi") \
        .groupBy("SpotID").agg(F.count(F.lit(1)).alias("reservations_in_slot"))
    arr = t.parking_event.where(F.hour("EntryTime") == F.lit(hour)).join(top_ids, "SpotID", "left_semi") \
        .groupBy("SpotID").agg(F.count(F.lit(1)).alias("arrivals_in_slot"))
    out = top.join(res, "SpotID", "left").join(arr, "SpotID", "left")
    return out.select("rank", "SpotID", "readings", "vacant_share",
                      F.coalesce("reservations_in_slot", F.lit(0)).cast("bigint").alias("reservations_in_slot"),
                      F.coalesce("arrivals_in_slot", F.lit(0)).cast("bigint").alias("arrivals_in_slot"))


def peak_congestion(spark: SparkSession, source: "str | Tables", k: int = 5) -> DataFrame:
    """Each lot's k clock hours with the most distinct spots read as occupied.

    Occupied readings are first reduced to distinct (spot, hour) pairs, which
    bounds the per-spot contribution to one row per hour before the lot join.
    """
    t = open_tables(spark, source)
    occ = t.availability_record.where(_st() == OCCUPIED) \
        .select("SpotID", hour_start(_ts()).alias("period_start")).distinct()
    per_hour = attach_lot(occ, t.parking_spot).groupBy("LotID", "period_start") \
        .agg(F.count(F.lit(1)).alias("occupied_spots"))
    w = Window.partitionBy("LotID").orderBy(F.col("occupied_spots").desc(), F.col("period_start").asc())
    top = per_hour.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return top.join(lot_spot_counts(t), "LotID").select(
        "LotID", "rank", "period_start", "occupied_spots", "lot_spots",
        (F.col("occupied_spots") / F.col("lot_spots")).alias("occupied_share"))


def frequently_available_spots(spark: SparkSession, source: "str | Tables", min_rate: float = 0.5) -> DataFrame:
    """Spots whose share of vacant readings over all time is at least ``min_rate``."""
    r = counted(open_tables(spark, source).availability_record)
    per = r.groupBy("SpotID").agg(F.count(F.lit(1)).alias("readings"),
                                  F.count_if(_st() == VACANT).alias("vacant_readings"))
    per = per.withColumn("vacant_rate", F.col("vacant_readings") / F.col("readings"))
    return per.where(F.col("vacant_rate") >= F.lit(min_rate)) \
        .select("SpotID", "readings", "vacant_readings", "vacant_rate")


def latest_status(readings: DataFrame, as_of: "str | None" = None, skip_null: bool = False) -> DataFrame:
    """Per spot, the latest reading at or before ``as_of``: (SpotID, last_reading, last_status).

    A partial max_by per task, so the hot spot costs one row per task.
    """
    r = readings if as_of is None else readings.where(_ts() <= ts_lit(as_of))
    if skip_null:
        r = r.where(_st().isNotNull())
    return r.groupBy("SpotID").agg(F.max(_ts()).alias("last_reading"),
                                   F.max_by(_st(), _ts()).alias("last_status"))


def lot_capacity(spark: SparkSession, source: "str | Tables", as_of: str = "2025-07-01 12:00:00") -> DataFrame:
    """Per lot, spots occupied, vacant, unknown and never read, by each spot's latest reading."""
    t = open_tables(spark, source)
    last = latest_status(t.availability_record, as_of)
    spots = t.parking_spot.select("SpotID", "LotID").join(last, "SpotID", "left")
    s = F.col("last_status")
    read = F.col("last_reading").isNotNull()
    per_lot = spots.groupBy("LotID").agg(
        F.count(F.lit(1)).alias("total_spots"),
        F.count_if(read & (s == OCCUPIED)).alias("occupied"),
        F.count_if(read & (s == VACANT)).alias("vacant"),
        F.count_if(read & (s.isNull() | ~s.isin(OCCUPIED, VACANT))).alias("unknown"),
        F.count_if(~read).alias("never_read"))
    z = F.lit(0).cast("bigint")
    return t.parking_lot.select("LotID", "Zone").join(per_lot, "LotID", "left").select(
        "LotID", "Zone", *[F.coalesce(c, z).alias(c)
                           for c in ("total_spots", "occupied", "vacant", "unknown", "never_read")])


def sensor_activity(spark: SparkSession, source: "str | Tables", as_of: str = "2025-12-31 23:59:59",
                    stale_after_hours: float = 24) -> DataFrame:
    """Each sensor's reading count and last reading up to ``as_of``, and whether it is stale."""
    t = open_tables(spark, source)
    per = t.availability_record.where(_ts() <= ts_lit(as_of)).groupBy("SpotID").agg(
        F.count(F.lit(1)).alias("readings"), F.max(_ts()).alias("last_reading"))
    out = t.sensor.join(per, "SpotID", "left")
    silent = seconds_between("last_reading", ts_lit(as_of)) > F.lit(stale_after_hours * 3600.0)
    return out.select("SensorID", "SpotID", F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
                      "last_reading", (F.col("last_reading").isNull() | silent).alias("stale"))


def occupancy_heatmap(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Occupied share of readings per lot, ISO weekday and hour of day.

    Readings are counted per (spot, weekday, hour) before the lot join, so
    the join sees at most 168 rows per spot.
    """
    t = open_tables(spark, source)
    per_spot = counted(t.availability_record).groupBy(
        "SpotID", iso_weekday(_ts()).alias("iso_weekday"), F.hour(_ts()).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_st() == OCCUPIED).alias("o"))
    per_lot = attach_lot(per_spot, t.parking_spot).groupBy("LotID", "iso_weekday", "hour").agg(
        F.sum("n").cast("bigint").alias("readings"), F.sum("o").cast("bigint").alias("occupied"))
    return per_lot.withColumn("occupied_share", F.col("occupied") / F.col("readings"))


def status_runs(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Each spot's readings collapsed into runs of unchanged status text.

    A run starts where the status differs from the spot's previous non-NULL
    reading (carried across days); each reading then takes the latest run
    start at or before it, and runs are grouped on (spot, run start).
    """
    return runs_of(open_tables(spark, source).availability_record)


def runs_of(readings: DataFrame) -> DataFrame:
    """(SpotID, status, run_start, run_end, readings) for readings with a status."""
    r = with_day(readings.where(_st().isNotNull()))
    r = previous_values(r, ["SpotID"], ["RecordTimestamp"], ["AvailabilityStatus"], "__day")
    starts = F.col("prev_AvailabilityStatus").isNull() | (F.col("prev_AvailabilityStatus") != _st())
    r = running(r, ["SpotID"], ["RecordTimestamp"], F.when(starts, _ts()), "__day", "max", "run_start")
    return r.groupBy("SpotID", "run_start").agg(
        F.first("AvailabilityStatus").alias("status"), F.max(_ts()).alias("run_end"),
        F.count(F.lit(1)).alias("readings")) \
        .select("SpotID", "status", "run_start", "run_end", "readings")


def sensor_gaps(spark: SparkSession, source: "str | Tables", gap_hours: float = 6) -> DataFrame:
    """Consecutive readings of a spot more than ``gap_hours`` apart, across day boundaries."""
    r = with_day(open_tables(spark, source).availability_record.select("SpotID", "RecordTimestamp"))
    r = previous_values(r, ["SpotID"], ["RecordTimestamp"], ["RecordTimestamp"], "__day")
    secs = seconds_between("prev_RecordTimestamp", "RecordTimestamp")
    return r.where(secs > F.lit(gap_hours * 3600.0)).select(
        "SpotID", F.col("prev_RecordTimestamp").alias("gap_start"), F.col("RecordTimestamp").alias("gap_end"),
        (secs / 3600.0).alias("gap_hours_observed"))


def status_flapping(spark: SparkSession, source: "str | Tables", min_changes: int = 10) -> DataFrame:
    """(spot, day) pairs whose counted readings change status at least ``min_changes`` times.

    Pairs never span days, so a plain window per (spot, day) is exact.
    """
    r = with_day(counted(open_tables(spark, source).availability_record), out="day")
    w = Window.partitionBy("SpotID", "day").orderBy("RecordTimestamp")
    prev = F.lag("AvailabilityStatus").over(w)
    r = r.withColumn("chg", (prev.isNotNull() & (prev != _st())).cast("int"))
    per = r.groupBy("SpotID", "day").agg(F.count(F.lit(1)).alias("readings"),
                                         F.sum("chg").cast("bigint").alias("changes"))
    return per.where(F.col("changes") >= F.lit(min_changes))


def occupancy_transition_rates(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per spot, the chance of switching status between consecutive counted readings."""
    r = with_day(counted(open_tables(spark, source).availability_record))
    r = previous_values(r, ["SpotID"], ["RecordTimestamp"], ["AvailabilityStatus"], "__day")
    p = F.col("prev_AvailabilityStatus")
    pairs = r.where(p.isNotNull())
    per = pairs.groupBy("SpotID").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if((p == VACANT) & (_st() == VACANT)).alias("vv"),
        F.count_if((p == VACANT) & (_st() == OCCUPIED)).alias("vo"),
        F.count_if((p == OCCUPIED) & (_st() == VACANT)).alias("ov"),
        F.count_if((p == OCCUPIED) & (_st() == OCCUPIED)).alias("oo"))

    def ratio(num, den):
        return F.when(den > 0, num / den)

    per = per.withColumn("p_vacant_to_occupied", ratio(F.col("vo"), F.col("vv") + F.col("vo"))) \
        .withColumn("p_occupied_to_vacant", ratio(F.col("ov"), F.col("ov") + F.col("oo")))
    a, b = F.col("p_vacant_to_occupied"), F.col("p_occupied_to_vacant")
    return per.select("SpotID", "pairs", "p_vacant_to_occupied", "p_occupied_to_vacant",
                      F.when((a + b) > 0, b / (a + b)).alias("stationary_vacant"))


def reading_before_entry(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Each stay with its spot's latest reading at or before the arrival (an as-of join).

    Readings and arrivals are merged into one time-ordered sequence per spot
    (a reading sorts before an arrival at the same instant) and the latest
    reading is carried forward, day by day, so the join costs a sort of both
    inputs and never pairs a spot's stays with all of its readings.
    """
    t = open_tables(spark, source)
    reads = t.availability_record.select(
        "SpotID", _ts().alias("__t"), F.lit(0).alias("__k"), F.lit(None).cast("bigint").alias("EventID"),
        F.struct(_ts().alias("reading_time"), _st().alias("reading_status")).alias("__r"))
    stays = t.parking_event.where(F.col("SpotID").isNotNull() & F.col("EntryTime").isNotNull()).select(
        "SpotID", F.col("EntryTime").alias("__t"), F.lit(1).alias("__k"), "EventID",
        F.lit(None).cast("struct<reading_time:timestamp_ntz,reading_status:string>").alias("__r"))
    seq = with_day(reads.unionByName(stays), "__t")
    seq = running(seq, ["SpotID"], ["__t", "__k", "EventID"], "__r", "__day", "last", "__hit")
    return seq.where(F.col("__k") == 1).select(
        "EventID", "SpotID", F.col("__t").alias("EntryTime"),
        F.col("__hit.reading_time").alias("reading_time"), F.col("__hit.reading_status").alias("reading_status"))


def lot_occupancy_hourly(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Occupied, vacant and unknown spots per lot at every clock hour, readings carried forward.

    Each reading is assigned to the first clock hour at or after it; per
    (spot, hour) the latest one sets the spot's state from that hour on.
    Only state changes emit +1/-1 deltas per state, which are summed per
    (lot, hour) and accumulated over a lot-by-hour calendar. The calendar
    grows with the time span, not with the number of readings.
    """
    t = open_tables(spark, source)
    r = t.availability_record
    cat = F.when(_st() == OCCUPIED, "O").when(_st() == VACANT, "V").otherwise("U")
    on_hour = hour_start(_ts())
    instant = F.when(on_hour == _ts(), on_hour).otherwise(on_hour + F.expr("INTERVAL 1 HOUR"))
    per_hour = r.groupBy("SpotID", instant.alias("hour_start")).agg(F.max_by(cat, _ts()).alias("state"))
    per_hour = with_day(per_hour, "hour_start")
    per_hour = previous_values(per_hour, ["SpotID"], ["hour_start"], ["state"], "__day")
    ch = per_hour.where(F.col("prev_state").isNull() | (F.col("prev_state") != F.col("state")))

    def delta(code: str):
        return (F.when(F.col("state") == code, 1).otherwise(0)
                - F.when(F.col("prev_state") == code, 1).otherwise(0))

    deltas = attach_lot(ch, t.parking_spot).groupBy("LotID", "hour_start").agg(
        F.sum(delta("O")).alias("d_occ"), F.sum(delta("V")).alias("d_vac"))
    h0 = r.select(hour_start(F.min(_ts()))).scalar()
    h1 = r.select(hour_start(F.max(_ts()))).scalar()
    grid = lot_spot_counts(t).select(
        "LotID", "lot_spots", F.explode(F.sequence(h0, h1, F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    full = grid.join(deltas, ["LotID", "hour_start"], "left")
    w = Window.partitionBy("LotID").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    full = full.withColumn("occupied", F.sum(F.coalesce("d_occ", F.lit(0))).over(w).cast("bigint")) \
        .withColumn("vacant", F.sum(F.coalesce("d_vac", F.lit(0))).over(w).cast("bigint"))
    return full.select("LotID", "hour_start", "occupied", "vacant",
                       (F.col("lot_spots") - F.col("occupied") - F.col("vacant")).alias("unknown"),
                       "lot_spots")


def event_reading_mismatch(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Closed stays during which the spot's own sensor read 'Vacant' at least once.

    Counts of readings strictly inside each stay come from one time-ordered
    sequence per spot: readings, plus a marker at each exit (sorted before a
    reading at the same instant) and at each entry (sorted after). Running
    counts at the two markers differ by exactly the readings strictly
    between them, so no stay is ever paired with a spot's readings.
    """
    t = open_tables(spark, source)
    e = t.parking_event
    stays = e.where(F.col("SpotID").isNotNull() & F.col("EntryTime").isNotNull() & F.col("ExitTime").isNotNull()
                    & (F.col("ExitTime") >= F.col("EntryTime")))
    none = F.lit(None).cast("bigint")
    reads = t.availability_record.select(
        "SpotID", _ts().alias("__t"), F.lit(1).alias("__k"), none.alias("EventID"),
        F.lit(1).cast("bigint").alias("__one"), (_st() == VACANT).cast("bigint").alias("__vac"))
    marks = stays.select("SpotID", F.col("ExitTime").alias("__t"), F.lit(0).alias("__k"), "EventID",
                         F.lit(0).cast("bigint").alias("__one"), F.lit(0).cast("bigint").alias("__vac")) \
        .unionByName(stays.select("SpotID", F.col("EntryTime").alias("__t"), F.lit(2).alias("__k"), "EventID",
                                  F.lit(0).cast("bigint").alias("__one"), F.lit(0).cast("bigint").alias("__vac")))
    seq = with_day(reads.unionByName(marks), "__t")
    seq = running(seq, ["SpotID"], ["__t", "__k"], "__one", "__day", "sum", "__n")
    seq = running(seq, ["SpotID"], ["__t", "__k"], "__vac", "__day", "sum", "__v")
    ends = seq.where(F.col("__k") == 0).select("EventID", "SpotID", F.col("__n").alias("n1"), F.col("__v").alias("v1"))
    starts = seq.where(F.col("__k") == 2).select("EventID", F.col("__n").alias("n0"), F.col("__v").alias("v0"))
    both = ends.join(starts, "EventID")
    return both.select("EventID", "SpotID", (F.col("v1") - F.col("v0")).alias("vacant_readings"),
                       (F.col("n1") - F.col("n0")).alias("inside_readings")) \
        .where(F.col("vacant_readings") > 0)


def availability_backtest(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """How well past vacancy foretells readings, per lot and calendar month.

    A reading is forecast by the vacant share of its spot at the same hour of
    day in all earlier months, and by the same share of the whole lot. Errors are
    mean squared differences, over readings whose spot has earlier ones. Readings
    are counted per spot, hour and month first, so later steps see a few rows per spot.
    """
    t = open_tables(spark, source)
    cell = attach_lot(counted(t.availability_record), t.parking_spot).groupBy(
        "LotID", "SpotID", F.hour(_ts()).alias("hour"), F.trunc(_ts(), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_st() == VACANT).alias("vacant"))

    def with_share(df: DataFrame, key: str, out: str) -> DataFrame:
        """The vacant share of ``key`` at that hour in earlier months, NULL without readings."""
        month = F.year("month") * 12 + F.month("month")
        earlier = Window.partitionBy(key, "hour").orderBy(month).rangeBetween(Window.unboundedPreceding, -1)
        return df.withColumn(out, F.sum("vacant").over(earlier) / F.sum("n").over(earlier))

    lots = cell.groupBy("LotID", "hour", "month").agg(F.sum("n").alias("n"), F.sum("vacant").alias("vacant"))
    lots = with_share(lots, "LotID", "lot_share").select("LotID", "hour", "month", "lot_share")
    cell = with_share(cell, "SpotID", "spot_share").join(lots, ["LotID", "hour", "month"])
    scored = F.when(F.col("spot_share").isNotNull(), F.col("n"))

    def error(share: str):
        missed = F.col("vacant") * F.pow(1 - F.col(share), F.lit(2)) + (F.col("n") - F.col("vacant")) * F.pow(share, F.lit(2))
        return F.sum(F.when(scored.isNotNull(), missed)) / F.sum(scored)

    return cell.groupBy("LotID", "month").agg(
        F.sum("n").alias("readings"), F.coalesce(F.sum(scored), F.lit(0)).cast("bigint").alias("scored"),
        (F.sum(F.when(scored.isNotNull(), F.col("vacant"))) / F.sum(scored)).alias("vacant_share"),
        error("spot_share").alias("spot_error"), error("lot_share").alias("lot_error"))
