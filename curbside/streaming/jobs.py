"""Streaming jobs over the sensor feed: ingest with quarantine, zone windows,
current spot status, silence alerts, de-duplication, full-lot alerts,
hourly revenue and warnings of blocked bookings.

Each job runs the feed stream to the end of the available deliveries and
returns its result as of then, read from the committed per-batch outputs
(plus, for windowed jobs, the windows still open at the end).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.feed_text import amount, feed_spot_id, feed_time
from curbside.functions.time import hour_start, seconds_between, ts_lit, window_start
from curbside.operators.joins import spot_keys
from curbside.operators.keys import keep_first
from curbside.operators.sequences import previous_values, running
from curbside.sources.tables import FEED_COLUMNS, Tables, open_tables
from curbside.streaming.feed import BatchFolders, greatest_time_before, run_feed_stream, with_lateness

WINDOW_MINUTES = 15


def _ts(v) -> F.Column:
    return ts_lit(v)


# ----------------------------------------------------------------- ingest

_SPAN_SCHEMA = "batch bigint, first timestamp_ntz, last timestamp_ntz"
_READING_SCHEMA = "SpotID bigint, RecordTimestamp timestamp_ntz, AvailabilityStatus string, row_ord bigint"


def stream_feed_ingest(spark: SparkSession, source: "str | Tables", out_dir: str | None = None,
                       feed_path: str | None = None, max_files_per_trigger: int | None = None,
                       trigger_seconds: float | None = None, run_seconds: float | None = None) -> DataFrame:
    """Ingest feed readings into a reading table; quarantine rows without a time or a known spot.

    Per (spot, time) only the first accepted row by ``row_ord`` is stored;
    late rows are kept. Returns the stored rows.
    """
    def handle(folders: BatchFolders, batch: DataFrame, batch_id: int) -> None:
        # Opened for each batch, as spots may be added while the stream runs.
        spots = spot_keys(open_tables(spark, source).parking_spot.withColumn("__known", F.lit(True)), "__known")
        rows = batch.withColumn("SpotID", feed_spot_id("Parking_Spot_ID")) \
            .withColumn("RecordTimestamp", feed_time("Timestamp")).join(spots, "SpotID", "left")
        reason = F.when(F.col("RecordTimestamp").isNull(), "no reading time") \
            .when(F.col("SpotID").isNull(), "no spot number").when(F.col("__known").isNull(), "unknown spot")
        rows = rows.withColumn("reason", reason)
        folders.write("quarantine", batch_id, rows.where(F.col("reason").isNotNull())
                      .select("row_ord", "reason", *FEED_COLUMNS))
        good = keep_first(rows.where(F.col("reason").isNull()), ["SpotID", "RecordTimestamp"])
        lo, hi = good.agg(F.min("RecordTimestamp"), F.max("RecordTimestamp")).first()
        # Only readings of this batch's period can be stored already: batches of other periods are
        # not opened, and in the others the filter skips files by their statistics.
        spans = [tuple(r) for r in folders.latest("spans", _SPAN_SCHEMA, before=batch_id).collect()]
        stored = spark.createDataFrame([], _READING_SCHEMA)
        if lo is not None:
            near = [folders.path("readings", b) for b, first, last in spans if first <= hi and last >= lo]
            if near:
                stored = spark.read.schema(_READING_SCHEMA).parquet(*near).where(F.col("RecordTimestamp").between(ts_lit(lo), ts_lit(hi)))
            spans.append((batch_id, lo, hi))
        stored = stored.select("SpotID", "RecordTimestamp")
        new = good.join(stored, ["SpotID", "RecordTimestamp"], "left_anti").select(
            "SpotID", "RecordTimestamp", F.col("Occupancy_Status").alias("AvailabilityStatus"), "row_ord")
        folders.write("readings", batch_id, new.sortWithinPartitions("RecordTimestamp"))
        folders.write_state("spans", batch_id, spark.createDataFrame(spans, _SPAN_SCHEMA).coalesce(1))

    folders = run_feed_stream(spark, source, out_dir, "feed_ingest", handle, feed_path, max_files_per_trigger,
                              trigger_seconds, run_seconds)
    return folders.union("readings", _READING_SCHEMA)


# --------------------------------------------------------- windowed counts

def _windowed(spark: SparkSession, source: "str | Tables", out_dir: str | None, name: str,
              keyed: "callable", key_type: str, feed_path: str | None, max_files_per_trigger: int | None,
              lateness_seconds: int = 3600, trigger_seconds: float | None = None,
              run_seconds: float | None = None, wanted: Column | None = None) -> tuple[BatchFolders, str]:
    """Shared engine for 15-minute windows closed under a lateness limit.

    ``keyed(rows)`` maps lateness-marked rows to (key, window_start, spot,
    occ) for counted rows. Open windows keep partial counts and their
    distinct spots as state; a window is emitted once the greatest time
    seen, less the lateness limit, reaches its end, since every later row
    falling in it would be late. Of the closed windows only those that are
    ``wanted`` are written.
    """
    counts_schema = f"key {key_type}, window_start timestamp_ntz, readings bigint, occupied bigint"
    spots_schema = f"key {key_type}, window_start timestamp_ntz, spot string"
    out_schema = counts_schema + ", distinct_spots bigint"

    def handle(folders: BatchFolders, batch: DataFrame, batch_id: int) -> None:
        marked, new_max = with_lateness(folders, batch, batch_id, lateness_seconds)
        rows = keyed(marked.where(~F.col("late") & F.col("reading_time").isNotNull()))
        fresh = rows.groupBy("key", "window_start").agg(
            F.count(F.lit(1)).alias("readings"), F.sum("occ").cast("bigint").alias("occupied"))
        counts = folders.latest("open_counts", counts_schema, before=batch_id).unionByName(fresh) \
            .groupBy("key", "window_start").agg(F.sum("readings").cast("bigint").alias("readings"),
                                                F.sum("occupied").cast("bigint").alias("occupied"))
        spots = folders.latest("open_spots", spots_schema, before=batch_id).unionByName(
            rows.where(F.col("spot").isNotNull()).select("key", "window_start", "spot")).distinct()
        if new_max is None:
            closes = F.lit(False)
        else:
            horizon = new_max - dt.timedelta(seconds=lateness_seconds)
            closes = (F.col("window_start") + F.expr(f"INTERVAL {WINDOW_MINUTES} MINUTES")) <= _ts(horizon)
        per_spot = spots.groupBy("key", "window_start").agg(F.count(F.lit(1)).alias("distinct_spots"))
        full = counts.join(per_spot, ["key", "window_start"], "left") \
            .withColumn("distinct_spots", F.coalesce("distinct_spots", F.lit(0)).cast("bigint"))
        folders.write("emitted", batch_id, full.where(closes if wanted is None else closes & wanted))
        folders.write_state("open_counts", batch_id, counts.where(~closes))
        folders.write_state("open_spots", batch_id, spots.where(~closes))

    folders = run_feed_stream(spark, source, out_dir, name, handle, feed_path, max_files_per_trigger,
                              trigger_seconds, run_seconds)
    return folders, out_schema


def _final_windows(folders: BatchFolders, out_schema: str, key_type: str) -> DataFrame:
    emitted = folders.union("emitted", out_schema)
    counts = folders.latest("open_counts", f"key {key_type}, window_start timestamp_ntz, readings bigint, occupied bigint")
    spots = folders.latest("open_spots", f"key {key_type}, window_start timestamp_ntz, spot string")
    still_open = counts.join(spots.groupBy("key", "window_start").agg(F.count(F.lit(1)).alias("distinct_spots")),
                             ["key", "window_start"], "left") \
        .withColumn("distinct_spots", F.coalesce("distinct_spots", F.lit(0)).cast("bigint"))
    return emitted.unionByName(still_open)


def stream_zone_occupancy_windows(spark: SparkSession, source: "str | Tables", out_dir: str | None = None,
                                  feed_path: str | None = None, max_files_per_trigger: int | None = None,
                                  lateness_minutes: int = 60, trigger_seconds: float | None = None,
                                  run_seconds: float | None = None) -> DataFrame:
    """Readings, occupied readings and distinct spot texts per reported zone and 15-minute window.

    Rows later than ``lateness_minutes`` behind the greatest earlier time are
    left out; each window is emitted once it can no longer change.
    """
    def keyed(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("Parking_Lot_Section").isNotNull()).select(
            F.col("Parking_Lot_Section").alias("key"), window_start("reading_time", WINDOW_MINUTES).alias("window_start"),
            F.col("Parking_Spot_ID").alias("spot"),
            F.coalesce(F.col("Occupancy_Status") == "Occupied", F.lit(False)).cast("int").alias("occ"))

    folders, schema = _windowed(spark, source, out_dir, "zone_windows", keyed, "string", feed_path,
                                max_files_per_trigger, lateness_minutes * 60, trigger_seconds, run_seconds)
    return _final_windows(folders, schema, "string").select(
        F.col("key").alias("zone"), "window_start", "readings", "occupied", "distinct_spots")


def stream_full_zone_alerts(spark: SparkSession, source: "str | Tables", out_dir: str | None = None,
                            feed_path: str | None = None, max_files_per_trigger: int | None = None,
                            min_share: float = 0.9, min_readings: int = 2, lateness_minutes: int = 60,
                            trigger_seconds: float | None = None, run_seconds: float | None = None) -> DataFrame:
    """15-minute windows in which at least ``min_share`` of a lot's counted readings say 'Occupied'.

    Counted rows are on time, say 'Occupied' or 'Vacant', and name a stored
    lot's zone exactly. A window's alert is written as soon as the window closes.
    """
    t = open_tables(spark, source)
    lots = t.parking_lot.where(F.col("Zone").isNotNull()).select(
        F.col("Zone").alias("Parking_Lot_Section"), F.col("LotID").alias("key"))

    def keyed(rows: DataFrame) -> DataFrame:
        rows = rows.where(F.col("Occupancy_Status").isin("Occupied", "Vacant")).join(lots, "Parking_Lot_Section")
        return rows.select("key", window_start("reading_time", WINDOW_MINUTES).alias("window_start"),
                           F.lit(None).cast("string").alias("spot"),
                           (F.col("Occupancy_Status") == "Occupied").cast("int").alias("occ"))

    full = (F.col("readings") >= F.lit(min_readings)) & (F.col("occupied") >= F.lit(min_share) * F.col("readings"))
    folders, schema = _windowed(spark, source, out_dir, "full_zone_alerts", keyed, "bigint", feed_path,
                                max_files_per_trigger, lateness_minutes * 60, trigger_seconds, run_seconds, wanted=full)
    return _final_windows(folders, schema, "bigint").where(full) \
        .select(F.col("key").alias("LotID"), "window_start", "readings", "occupied")


# ------------------------------------------------------------ upserted state

_STATUS_SCHEMA = "SpotID bigint, status string, status_time timestamp_ntz, row_ord bigint"


def stream_current_spot_status(spark: SparkSession, source: "str | Tables", out_dir: str | None = None,
                               feed_path: str | None = None, max_files_per_trigger: int | None = None,
                               trigger_seconds: float | None = None, run_seconds: float | None = None) -> DataFrame:
    """Each spot's latest reported status (greatest time, then greatest row_ord).

    A batch adds the latest status of the spots in it, and the latest of these counts.
    """
    def latest(rows: DataFrame) -> DataFrame:
        best = rows.groupBy("SpotID").agg(F.max_by(F.struct("status", "status_time", "row_ord"),
                                                   F.struct("status_time", "row_ord")).alias("b"))
        return best.select("SpotID", "b.status", "b.status_time", "b.row_ord")

    def handle(folders: BatchFolders, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(feed_spot_id("Parking_Spot_ID").alias("SpotID"), F.col("Occupancy_Status").alias("status"),
                            feed_time("Timestamp").alias("status_time"), "row_ord") \
            .where(F.col("SpotID").isNotNull() & F.col("status_time").isNotNull() & F.col("status").isNotNull())
        folders.write("current", batch_id, latest(rows))

    folders = run_feed_stream(spark, source, out_dir, "current_status", handle, feed_path, max_files_per_trigger,
                              trigger_seconds, run_seconds)
    return latest(folders.union("current", _STATUS_SCHEMA))


_REVENUE_SCHEMA = "zone string, hour_start timestamp_ntz, stays bigint, paid_stays bigint, amount decimal(20,2)"


def stream_hourly_feed_revenue(spark: SparkSession, source: "str | Tables", out_dir: str | None = None,
                               feed_path: str | None = None, max_files_per_trigger: int | None = None,
                               trigger_seconds: float | None = None, run_seconds: float | None = None) -> DataFrame:
    """Stays, paid stays and amount per reported zone and entry hour; a batch adds its own sums."""
    def handle(folders: BatchFolders, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col("Parking_Lot_Section").alias("zone"), feed_time("Entry_Time").alias("entry"),
                            amount("Payment_Amount").alias("amt")) \
            .where(F.col("entry").isNotNull() & F.col("zone").isNotNull())
        folders.write("totals", batch_id, rows.groupBy("zone", hour_start("entry").alias("hour_start")).agg(
            F.count(F.lit(1)).alias("stays"), F.count("amt").alias("paid_stays"),
            F.coalesce(F.sum("amt"), F.lit(0)).cast("decimal(20,2)").alias("amount")))

    folders = run_feed_stream(spark, source, out_dir, "hourly_revenue", handle, feed_path, max_files_per_trigger,
                              trigger_seconds, run_seconds)
    return folders.union("totals", _REVENUE_SCHEMA).groupBy("zone", "hour_start").agg(
        F.sum("stays").cast("bigint").alias("stays"), F.sum("paid_stays").cast("bigint").alias("paid_stays"),
        F.sum("amount").cast("decimal(20,2)").alias("amount"))


# ---------------------------------------------------------------- silences

_TIMES_SCHEMA = "SpotID bigint, t timestamp_ntz"
_SILENCE_SCHEMA = "SpotID bigint, silent_from timestamp_ntz, silent_until timestamp_ntz"


def _gaps(times: DataFrame, gap_seconds: int) -> DataFrame:
    g = previous_values(times.withColumn("day", F.to_date("t")), ["SpotID"], ["t"], ["t"], "day")
    return g.where(seconds_between("prev_t", "t") > F.lit(gap_seconds)) \
        .select("SpotID", F.col("prev_t").alias("silent_from"), F.col("t").alias("silent_until"))


def stream_silent_spots(spark: SparkSession, source: "str | Tables", out_dir: str | None = None,
                        feed_path: str | None = None, max_files_per_trigger: int | None = None,
                        silence_hours: float = 2, lateness_minutes: int = 60,
                        trigger_seconds: float | None = None, run_seconds: float | None = None) -> DataFrame:
    """Silences over ``silence_hours`` between consecutive on-time reading times of a spot.

    State per spot is the last time already settled (below the greatest time
    seen less the lateness limit) and the unsettled times after it; a
    silence is alerted once its end is settled, since no on-time row can
    then fall inside it. State covers only the lateness span.
    """
    lateness = lateness_minutes * 60
    gap = int(silence_hours * 3600)

    def handle(folders: BatchFolders, batch: DataFrame, batch_id: int) -> None:
        marked, new_max = with_lateness(folders, batch, batch_id, lateness)
        fresh = marked.where(~F.col("late") & F.col("reading_time").isNotNull()) \
            .select(feed_spot_id("Parking_Spot_ID").alias("SpotID"), F.col("reading_time").alias("t")) \
            .where(F.col("SpotID").isNotNull())
        times = folders.latest("times", _TIMES_SCHEMA, before=batch_id).unionByName(fresh).distinct()
        settle = _ts(new_max - dt.timedelta(seconds=lateness)) if new_max is not None else F.lit(None)
        pairs = _gaps(times, gap)
        folders.write("alerts", batch_id, pairs.where(F.col("silent_until") < settle))
        anchor = times.where(F.col("t") < settle).groupBy("SpotID").agg(F.max("t").alias("t"))
        folders.write_state("times", batch_id, times.where(~(F.col("t") < settle) | settle.isNull()).unionByName(anchor))

    folders = run_feed_stream(spark, source, out_dir, "silent_spots", handle, feed_path, max_files_per_trigger,
                              trigger_seconds, run_seconds)
    final_pending = _gaps(folders.latest("times", _TIMES_SCHEMA), gap)
    return folders.union("alerts", _SILENCE_SCHEMA).unionByName(final_pending).distinct()


# ------------------------------------------------------------------- dedup

_CONTENT = FEED_COLUMNS
_SEEN_SCHEMA = ", ".join(f"`{c}` string" for c in _CONTENT) + ", reading_time timestamp_ntz"
_CLEAN_SCHEMA = "row_ord bigint, " + ", ".join(f"`{c}` string" for c in _CONTENT) + ", reading_time timestamp_ntz"


def stream_dedup_feed(spark: SparkSession, source: "str | Tables", out_dir: str | None = None,
                      feed_path: str | None = None, max_files_per_trigger: int | None = None,
                      lateness_hours: int = 24, trigger_seconds: float | None = None,
                      run_seconds: float | None = None) -> DataFrame:
    """Pass each on-time feed row on once, dropping re-sent copies (equal in all but row_ord).

    Kept rows go to a clean table with all raw columns. The contents of kept
    rows are remembered only while a copy could still arrive on time: a copy
    has the same reading time, so once that time falls below the greatest
    time seen less ``lateness_hours`` any copy would be late anyway.
    """
    lateness = lateness_hours * 3600

    def handle(folders: BatchFolders, batch: DataFrame, batch_id: int) -> None:
        marked, new_max = with_lateness(folders, batch, batch_id, lateness)
        on_time = marked.where(~F.col("late") & F.col("reading_time").isNotNull())
        firsts = on_time.groupBy(*_CONTENT).agg(F.min("row_ord").alias("row_ord"))
        seen = folders.latest("seen", _SEEN_SCHEMA, before=batch_id)
        cond = None
        for c in _CONTENT:
            e = firsts[c].eqNullSafe(seen[c])
            cond = e if cond is None else cond & e
        new = firsts.join(seen, cond, "left_anti").join(on_time.select("row_ord", "reading_time"), "row_ord")
        folders.write("clean", batch_id, new.select("row_ord", *_CONTENT, "reading_time"))
        keep = seen.unionByName(new.select(*_CONTENT, "reading_time"))
        if new_max is not None:
            keep = keep.where(F.col("reading_time") >= _ts(new_max - dt.timedelta(seconds=lateness)))
        folders.write_state("seen", batch_id, keep)

    folders = run_feed_stream(spark, source, out_dir, "dedup_feed", handle, feed_path, max_files_per_trigger,
                              trigger_seconds, run_seconds)
    return folders.union("clean", _CLEAN_SCHEMA).select("row_ord", "reading_time")


# -------------------------------------------------------- blocked bookings

_RECENT_SCHEMA = "SpotID bigint, reading_time timestamp_ntz, row_ord bigint, status string"
_BLOCKED_SCHEMA = "ReservationID bigint, SpotID bigint, StartTime timestamp_ntz, reading_time timestamp_ntz, row_ord bigint"


def _blocked(bookings: DataFrame, readings: DataFrame, lead: dt.timedelta) -> DataFrame:
    """Bookings whose spot's last reading within ``lead`` of their start says 'Occupied' (an as-of join).

    Both go into one sequence per spot, a reading before a booking that starts at the same time.
    """
    reading = F.struct("reading_time", "row_ord", "status")
    none = F.lit(None).cast("struct<reading_time:timestamp_ntz,row_ord:bigint,status:string>")
    seq = readings.select("SpotID", F.col("reading_time").alias("t"), F.lit(0).alias("kind"), F.col("row_ord").alias("id"), reading.alias("r")) \
        .unionAll(bookings.select("SpotID", "StartTime", F.lit(1), "ReservationID", none)).withColumn("day", F.to_date("t"))
    seq = running(seq, ["SpotID"], ["t", "kind", "id"], "r", "day", "last", "latest")
    return seq.where((F.col("kind") == 1) & (F.col("latest.status") == "Occupied") & (F.col("latest.reading_time") >= F.col("t") - F.lit(lead))) \
        .select(F.col("id").alias("ReservationID"), "SpotID", F.col("t").alias("StartTime"), "latest.reading_time", "latest.row_ord")


def stream_blocked_bookings(spark: SparkSession, source: "str | Tables", out_dir: str | None = None,
                            feed_path: str | None = None, max_files_per_trigger: int | None = None,
                            lead_minutes: int = 60, lateness_minutes: int = 60, active_status: str = "Active",
                            trigger_seconds: float | None = None, run_seconds: float | None = None) -> DataFrame:
    """Active bookings whose spot was still occupied by its last reading in the ``lead_minutes`` up to their start.

    A booking falls due when the greatest time seen, less the lateness limit, passes its start: no
    on-time row can then change its last reading, and its warning is written, once. State
    is the readings that bookings not yet due may need. Bookings must be stored before they fall due. Returns
    the warnings written, and those that the readings so far give for the bookings not yet due.
    """
    lateness, lead = dt.timedelta(minutes=lateness_minutes), dt.timedelta(minutes=lead_minutes)

    def live() -> DataFrame:
        r = open_tables(spark, source).reservation
        return r.where((F.col("Status") == active_status) & F.col("SpotID").isNotNull() & (F.col("EndTime") > F.col("StartTime")))

    def handle(folders: BatchFolders, batch: DataFrame, batch_id: int) -> None:
        before = greatest_time_before(folders, batch_id)
        marked, new_max = with_lateness(folders, batch, batch_id, lateness_minutes * 60)
        fresh = marked.where(~F.col("late")).select(feed_spot_id("Parking_Spot_ID").alias("SpotID"), "reading_time", "row_ord",
                                                    F.col("Occupancy_Status").alias("status")).dropna()
        recent = folders.latest("recent", _RECENT_SCHEMA, before=batch_id).unionByName(fresh)
        if new_max is not None:
            due = live().where(F.col("StartTime") < _ts(new_max - lateness))
            if before is not None:
                due = due.where(F.col("StartTime") >= _ts(before - lateness))
            folders.write("warnings", batch_id, _blocked(due, recent, lead))
            recent = recent.where(F.col("reading_time") >= _ts(new_max - lateness - lead))
        folders.write_state("recent", batch_id, recent)

    folders = run_feed_stream(spark, source, out_dir, "blocked_bookings", handle, feed_path, max_files_per_trigger,
                              trigger_seconds, run_seconds)
    greatest = greatest_time_before(folders, None)
    waiting = live() if greatest is None else live().where(F.col("StartTime") >= _ts(greatest - lateness))
    return folders.union("warnings", _BLOCKED_SCHEMA).unionByName(_blocked(waiting, folders.latest("recent", _RECENT_SCHEMA), lead))
