"""A booking plan without double bookings.

First come, first served: in order of ReservationID a booking keeps its spot unless a kept one
overlaps it, and later ones move to a free spot of the same lot and type. Both steps
take a bounded number of bookings per spot at a time. Bookings kept on a spot never
overlap, so however many a busy spot has, those kept are limited by the length of the
period, and one ordered pass tells which of the others they leave room for.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.time import ts_lit
from curbside.operators.intervals import flag_stabbed
from curbside.operators.joins import attach_lot
from curbside.operators.sequences import number_rows
from curbside.session import fresh_path
from curbside.sources.tables import Tables, open_tables

# Bookings of one spot that a task decides at once.
SPOT_BATCH = 10_000
# Above this many pairs of bookings and spots, bookings first try some spots at random.
MAX_PAIRS = 100_000_000
RANDOM_TRIES = 12

_EARLIEST, _LATEST = "0001-01-01 00:00:00", "9999-12-31 23:59:59"


class _Steps:
    """Intermediate tables below one folder, so that a lost executor costs no finished step."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root, self._count = spark, root, 0

    def keep(self, df: DataFrame) -> DataFrame:
        self._count += 1
        path = f"{self._root}/step={self._count}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def _first_batch(bookings: DataFrame) -> DataFrame:
    """The ``SPOT_BATCH`` bookings of each spot with the smallest ids."""
    place = F.row_number().over(Window.partitionBy("spot").orderBy("ReservationID"))
    return bookings.withColumn("place", place).where(F.col("place") <= SPOT_BATCH).drop("place")


def _first_come(bookings: DataFrame) -> DataFrame:
    """(ReservationID, fits): whether no earlier booking of the same spot that fits overlaps this one."""
    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, starts, ends = None, [], []
        for batch in batches:
            fits = []
            for spot, start, end in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3))):
                if spot != current:
                    current, starts, ends = spot, [], []
                at = bisect_left(starts, end)
                fits.append(at == 0 or ends[at - 1] <= start)
                if fits[-1]:
                    starts.insert(at, start)
                    ends.insert(at, end)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fits, pa.bool_())], ["ReservationID", "fits"])

    rows = bookings.select("ReservationID", "spot", "StartTime", "EndTime").repartition("spot").sortWithinPartitions("spot", "ReservationID")
    return rows.mapInArrow(decide, "ReservationID long, fits boolean")


def _with_room(bookings: DataFrame, planned: DataFrame) -> DataFrame:
    """Bookings that overlap none of the ``planned`` ones of their spot; touching is no overlap."""
    moment = F.expr("INTERVAL 1 MICROSECOND")
    inner = bookings.withColumns({"inner_start": F.col("StartTime") + moment, "inner_end": F.col("EndTime") - moment})
    hit = flag_stabbed(inner, "spot", "inner_start", "inner_end", planned, "spot", "StartTime", "EndTime", out="hit")
    return hit.where(~F.col("hit")).select(*bookings.columns)


def _kept(steps: _Steps, live: DataFrame) -> DataFrame:
    """The bookings that keep their spot."""
    kept, undecided = None, live
    while True:
        batch = steps.keep(_first_batch(undecided))
        fitting = steps.keep(batch.join(_first_come(batch).where("fits"), "ReservationID").select(*live.columns))
        kept = fitting if kept is None else kept.unionAll(fitting)
        # Only spots with a full batch have bookings left; there are few of them.
        full = batch.groupBy("spot").agg(F.count(F.lit(1)).alias("n"), F.max("ReservationID").alias("last")).where(F.col("n") == SPOT_BATCH)
        rest = undecided.join(full.select("spot", "last"), "spot").where(F.col("ReservationID") > F.col("last")).select(*live.columns)
        undecided = steps.keep(_with_room(rest, fitting))
        if undecided.isEmpty():
            return kept


def _random_spots(unplaced: DataFrame, spots: DataFrame, attempt: int) -> DataFrame:
    """Each booking with some spot of its kind."""
    sizes = spots.groupBy("kind").agg(F.max("number").alias("size"))
    drawn = (F.pmod(F.xxhash64("ReservationID", F.lit(attempt)), F.col("size")) + 1).alias("number")
    return unplaced.drop("spot").join(sizes, "kind").select("ReservationID", "StartTime", "EndTime", "kind", drawn) \
        .join(spots, ["kind", "number"]).select(*unplaced.columns)


def _free_spots(unplaced: DataFrame, spots: DataFrame, planned: DataFrame) -> DataFrame:
    """Each booking with a spot of its kind that is free for all of it; bookings without such a spot are left out.

    A spot's free gaps lie between its planned bookings. Gaps are matched by kind and week.
    """
    def week(c: str):
        return F.floor(F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")) / 7)

    first, last = unplaced.agg(F.min(week("StartTime")), F.max(week("StartTime"))).first()
    wanted = spots.join(unplaced.select("kind").distinct(), "kind", "left_semi").select("kind", "spot")
    edges = wanted.select("spot", ts_lit(_EARLIEST).alias("StartTime"), ts_lit(_EARLIEST).alias("EndTime")) \
        .unionAll(planned.select("spot", "StartTime", "EndTime"))
    until = F.coalesce(F.lead("StartTime").over(Window.partitionBy("spot").orderBy("StartTime")), ts_lit(_LATEST))
    gaps = edges.select("spot", F.col("EndTime").alias("free_from"), until.alias("free_until")).where("free_until > free_from").join(wanted, "spot")
    weeks = F.greatest(week("free_from"), F.lit(first)), F.least(week("free_until"), F.lit(last))
    gaps = gaps.where(weeks[0] <= weeks[1]).withColumn("week", F.explode(F.sequence(*weeks)))
    fitting = unplaced.drop("spot").withColumn("week", week("StartTime")).join(gaps, ["kind", "week"]) \
        .where((F.col("free_from") <= F.col("StartTime")) & (F.col("free_until") >= F.col("EndTime")))
    choice = F.max_by("spot", F.xxhash64("ReservationID", "spot")).alias("spot")
    return fitting.groupBy("ReservationID", "StartTime", "EndTime", "kind").agg(choice).select(*unplaced.columns)


def _moved(steps: _Steps, unplaced: DataFrame, spots: DataFrame, planned: DataFrame) -> DataFrame:
    """The bookings for which another spot was found, with that spot."""
    moved = planned.limit(0)
    largest = spots.agg(F.max("number")).first()[0] or 0
    attempt = 0
    while left := unplaced.count():
        attempt += 1
        if attempt <= RANDOM_TRIES and left * largest > MAX_PAIRS:
            proposed = steps.keep(_with_room(_random_spots(unplaced, spots, attempt), planned))
        else:
            # Who finds no free spot now will find none later.
            proposed = steps.keep(_free_spots(unplaced, spots, planned))
            unplaced = unplaced.join(proposed.select("ReservationID"), "ReservationID", "left_semi")
        batch = _first_batch(proposed)
        placed = steps.keep(batch.join(_first_come(batch).where("fits"), "ReservationID").select(*planned.columns))
        moved, planned = moved.unionAll(placed), planned.unionAll(placed)
        unplaced = steps.keep(unplaced.join(placed.select("ReservationID"), "ReservationID", "left_anti"))
    return moved


def resolve_double_bookings(spark: SparkSession, source: "str | Tables", active_status: str = "Active",
                            out_dir: str | None = None) -> DataFrame:
    """A plan in which no two active bookings overlap on a spot.

    Takes part: every reservation with ``active_status``, a known spot, and an end after its start. In
    order of ReservationID a booking is kept on its spot unless a kept one overlaps it (touching is no
    overlap). Every other booking gets a spot of the same lot and type that is free for all of it, or
    none if there is no such spot. Returns (ReservationID, SpotID, kept, planned_spot).
    """
    t = open_tables(spark, source)
    steps = _Steps(spark, out_dir or fresh_path(spark, "booking_plan"))
    kind = F.concat_ws(" ", "LotID", F.when(F.col("SpotType").isNull(), "untyped").otherwise(F.concat(F.lit("type "), "SpotType"))).alias("kind")
    spots = steps.keep(number_rows(t.parking_spot.select(F.col("SpotID").alias("spot"), kind), "spot", "number", keys=["kind"]))
    live = t.reservation.where((F.col("Status") == active_status) & (F.col("EndTime") > F.col("StartTime")))
    live = attach_lot(live, t.parking_spot, extra=("SpotType",)).select("ReservationID", "StartTime", "EndTime", kind, F.col("SpotID").alias("spot"))
    live = steps.keep(live)
    kept = _kept(steps, live)
    others = steps.keep(live.join(kept.select("ReservationID"), "ReservationID", "left_anti"))
    plan = kept.select("ReservationID", F.lit(True).alias("kept"), F.col("spot").alias("planned_spot")) \
        .unionAll(_moved(steps, others, spots, kept).select("ReservationID", F.lit(False), "spot"))
    return steps.keep(live.select("ReservationID", F.col("spot").alias("SpotID")).join(plan, "ReservationID", "left")
                      .select("ReservationID", "SpotID", F.coalesce("kept", F.lit(False)).alias("kept"), "planned_spot"))
