"""Jobs that maintain stored tables: spot status upserts, a versioned status
history, and appends of new readings and stays from the feed.

Each job reads the stored tables from ``source`` and keeps what it writes in
a ``curbside.sources.store.Store`` at ``store_dir`` (a new folder below the
work folder when not given). Writes become visible only when committed, so
a stopped job can simply be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.feed_text import amount, feed_spot_id, feed_time
from curbside.operators.joins import MAX_BROADCAST_SPOTS, bounded_broadcast, spot_keys
from curbside.operators.keys import keep_first
from curbside.operators.sequences import next_values, number_rows
from curbside.plans.readings import latest_status, runs_of
from curbside.session import fresh_path
from curbside.sources.store import Store
from curbside.sources.tables import STORED_TABLES, Tables, open_tables


# User categories are a short fixed list; a table beyond this size is joined by shuffle.
MAX_BROADCAST_CATEGORIES = 10_000


def _store(spark: SparkSession, store_dir: str | None, name: str) -> Store:
    return Store(spark, store_dir or fresh_path(spark, name))


def upsert_spot_status(spark: SparkSession, source: "str | Tables", store_dir: str | None = None) -> DataFrame:
    """Set each stored spot's Status from its latest reading that has a status.

    Spots without such a reading keep their Status; no spot is added or
    removed. The merged spot table becomes the store's new version of
    parking_spot; returns it with ``changed`` (new Status differs from the
    old, NULL-safe). A second run over the same readings changes nothing.
    """
    t = open_tables(spark, source)
    store = _store(spark, store_dir, "spot_status")
    spots = store.current("parking_spot", t.parking_spot)
    latest = latest_status(t.availability_record, skip_null=True).select("SpotID", "last_status")
    merged = spots.join(latest, "SpotID", "left").select(
        "SpotID", "SpotType", F.coalesce("last_status", "Status").alias("Status"), "LotID",
        (~F.coalesce("last_status", "Status").eqNullSafe(F.col("Status"))).alias("changed"))
    path = store.replace("parking_spot", merged)
    return spark.read.parquet(path).select("SpotID", "SpotType", "Status", "LotID", "changed")


_HISTORY_COLUMNS = ["SpotID", "Status", "valid_from", "valid_to", "is_current"]


def spot_status_history(spark: SparkSession, source: "str | Tables", store_dir: str | None = None) -> DataFrame:
    """A versioned (type-2) history of each spot's status: one version per change.

    The stored history also keeps a digest of the readings that each spot's
    versions were made from. A run rebuilds the spots whose digest has changed,
    so late readings take their place, and keeps the versions of all others.
    Rerunning over the same readings changes nothing.
    """
    t = open_tables(spark, source)
    store = _store(spark, store_dir, "status_history")
    old = store.current("spot_status_history")
    readings = t.availability_record.where(F.col("AvailabilityStatus").isNotNull())
    # A spot's readings have different times, so no two of them cancel out.
    digests = readings.groupBy("SpotID").agg(F.bit_xor(F.xxhash64("RecordTimestamp", "AvailabilityStatus")).alias("digest"))
    if old is not None and "digest" in old.columns:
        merged = old.select("SpotID", F.col("digest").alias("__merged")).distinct()
        digests = digests.join(merged, "SpotID", "left").where(~F.col("digest").eqNullSafe(F.col("__merged"))).drop("__merged")
        digests = bounded_broadcast(digests, MAX_BROADCAST_SPOTS)
        readings = readings.join(digests, "SpotID", "left_semi")
    else:
        old = None
    runs = runs_of(readings).select("SpotID", F.col("status").alias("Status"), F.col("run_start").alias("valid_from"))
    runs = next_values(runs.withColumn("__day", F.to_date("valid_from")), ["SpotID"], ["valid_from"],
                       ["valid_from"], "__day")
    history = runs.join(digests, "SpotID").select(
        "SpotID", "Status", "valid_from", F.col("next_valid_from").alias("valid_to"),
        F.col("next_valid_from").isNull().alias("is_current"), "digest")
    if old is not None:
        history = old.join(digests, "SpotID", "left_anti").select(history.columns).unionByName(history)
    path = store.replace("spot_status_history", history)
    return spark.read.parquet(path).select(*_HISTORY_COLUMNS)


def _feed_spots_known(feed: DataFrame, spots: DataFrame) -> DataFrame:
    return feed.join(spot_keys(spots), "SpotID", "left_semi")


def append_readings_from_feed(spark: SparkSession, source: "str | Tables",
                              store_dir: str | None = None) -> DataFrame:
    """Append the feed's new readings to the stored reading table; return the inserted rows.

    Candidates have a valid reading time and a spot found in parking_spot;
    per (spot, time) the first feed row wins, and pairs already stored are
    skipped, so a rerun inserts nothing. Feed rows without a valid time or a
    known spot go to ``<store>/rejects/availability_record`` with a reason.
    """
    t = open_tables(spark, source)
    store = _store(spark, store_dir, "feed_appends")
    stored = store.appended("availability_record", t.availability_record)
    feed = t.parking_feed.select(
        "row_ord", feed_spot_id("Parking_Spot_ID").alias("SpotID"),
        feed_time("Timestamp").alias("RecordTimestamp"), F.col("Occupancy_Status").alias("AvailabilityStatus"))
    known = spot_keys(t.parking_spot.withColumn("__known", F.lit(True)), "__known")
    checked = feed.join(known, "SpotID", "left").withColumn(
        "reason", F.when(F.col("RecordTimestamp").isNull(), "no reading time")
        .when(F.col("__known").isNull(), "unknown spot")).drop("__known")
    checked.where(F.col("reason").isNotNull()).select("row_ord", "reason") \
        .write.parquet(store.side_path("rejects", "availability_record"))
    cand = keep_first(checked.where(F.col("reason").isNull()), ["SpotID", "RecordTimestamp"])
    new = cand.join(stored.select("SpotID", "RecordTimestamp"), ["SpotID", "RecordTimestamp"], "left_anti") \
        .select(*STORED_TABLES["availability_record"].columns)
    path = store.append("availability_record", new)
    return spark.read.schema(STORED_TABLES["availability_record"].schema).parquet(path)


def append_events_from_feed(spark: SparkSession, source: "str | Tables", store_dir: str | None = None) -> DataFrame:
    """Append the feed's stays to the stored stay table with new EventIDs; return the inserted rows.

    Candidates have a valid entry time and a spot found in parking_spot;
    repeated feed rows are appended each time. EventIDs continue from the
    largest stored one in row_ord order. Each stay is stored with its feed
    position and a fingerprint of its feed row. A rerun skips rows that have
    both, while another delivery is appended in full even if it is numbered
    from the start again.
    """
    t = open_tables(spark, source)
    store = _store(spark, store_dir, "feed_appends")
    event_cols = STORED_TABLES["parking_event"].columns
    base = t.parking_event.select(*event_cols, F.lit(None).cast("bigint").alias("row_ord"),
                                  F.lit(None).cast("bigint").alias("fingerprint"))
    stored = store.appended("parking_event", base)
    next_id = stored.agg(F.max("EventID")).first()[0] or 0
    feed = t.parking_feed.withColumn("fingerprint", F.xxhash64(
        "Parking_Spot_ID", "Entry_Time", "Exit_Time", "Payment_Amount", "User_Type"))
    if store.batches("parking_event"):
        done = stored.where(F.col("row_ord").isNotNull()).select(F.col("row_ord").alias("__at"), F.col("fingerprint").alias("__print"))
        feed = feed.join(done, (F.col("row_ord") == F.col("__at")) & (F.col("__print").isNull() | (F.col("fingerprint") == F.col("__print"))),
                         "left_anti")
    stays = feed.select(
        "row_ord", "fingerprint", feed_spot_id("Parking_Spot_ID").alias("SpotID"),
        feed_time("Entry_Time").alias("EntryTime"), feed_time("Exit_Time").alias("ExitTime"),
        amount("Payment_Amount").alias("FeeCharged"), "User_Type").where(F.col("EntryTime").isNotNull())
    stays = _feed_spots_known(stays, t.parking_spot)
    drivers = t.driver.where(F.col("UserType").isNotNull()).select(
        F.col("UserType").alias("User_Type"), "DriverID")
    stays = stays.join(bounded_broadcast(drivers, MAX_BROADCAST_CATEGORIES), "User_Type", "left")
    numbered = number_rows(stays, "row_ord", "__n").withColumn("EventID", F.col("__n") + F.lit(next_id))
    path = store.append("parking_event", numbered.select(*event_cols, "row_ord", "fingerprint"))
    return spark.read.parquet(path).select(*event_cols, "row_ord")
