"""Feed normalization: split the raw wide feed into seven staging tables.

The staging shape keeps every value as sent (text), after folding empty text
and missing-value tokens into NULL. Lots and drivers are numbered 1..n by
first appearance in feed order, and zones and user types are mapped to those
numbers. Row order travels as data (``row_ord`` / ``first_ord``), never as
file order, so every later step is deterministic under any partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.functions.feed_text import (
    DATETIME_PATTERN,
    amount,
    bare_hour,
    feed_spot_id,
    feed_time,
    label_fits,
    present,
)
from curbside.operators.keys import first_seen, lookup, number_by_first_seen
from curbside.session import fresh_path
from curbside.sources.files import csv_sink
from curbside.sources.tables import FEED_COLUMNS, Tables, open_tables

# Largest spot number that the staged integer column holds.
MAX_FEED_SPOT = 2**31 - 1

STAGED_ORDER = ["lots", "drivers", "spots", "sensors", "reservations", "events", "availability"]


def clean_feed(feed: DataFrame) -> DataFrame:
    """The feed with empty text and missing-value tokens turned into NULL."""
    return feed.select("row_ord", *[present(c).alias(c) for c in FEED_COLUMNS])


@dataclass
class Staged:
    """The seven staging tables, each carrying its feed-order column."""

    lots: DataFrame
    drivers: DataFrame
    spots: DataFrame
    sensors: DataFrame
    reservations: DataFrame
    events: DataFrame
    availability: DataFrame

    def items(self):
        return [(n, getattr(self, n)) for n in STAGED_ORDER]

    def release(self) -> None:
        """Drop the cached dimensions once the staging tables are written or loaded."""
        self.lots.unpersist()
        self.drivers.unpersist()


def _numbered(feed: DataFrame, column: str, label: str, key: str, stored: DataFrame | None) -> DataFrame:
    """The distinct values of ``column`` as ``label``, with their ``key`` and first place in the feed.

    Values in ``stored`` keep their key (the least, where a value repeats); others are
    numbered above the greatest one, or from 1, in the order of the feed.
    """
    seen = first_seen(feed, [column]).withColumnRenamed(column, label)
    if stored is None:
        return number_by_first_seen(seen, [label], key, "first_ord").withColumnRenamed("__first", "first_ord")
    known = stored.groupBy(F.col(label).alias("known")).agg(F.min(key).alias(key))
    seen = seen.join(known, seen[label].eqNullSafe(known["known"]), "left").select(label, key, "first_ord")
    greatest = stored.agg(F.max(key)).first()[0] or 0
    new = number_by_first_seen(seen.where(F.col(key).isNull()).drop(key), [label], key, "first_ord")
    return seen.where(F.col(key).isNotNull()).unionAll(new.select(label, F.col(key) + F.lit(greatest), "__first"))


def stage(feed: DataFrame, stored_lots: DataFrame | None = None, stored_drivers: DataFrame | None = None) -> Staged:
    """Build the staging tables from a cleaned feed.

    lots and drivers: distinct values numbered by first appearance (NULL is a
    value); those of stored lots and drivers, if given, keep their keys. spots: distinct (spot, size, status, zone) tuples with the zone's
    lot, an unmapped zone giving lot 1. sensors: distinct spot texts.
    reservations, events, availability: feed rows with a Reserved_Status, an
    Entry_Time or a Timestamp, repeats kept.
    """
    # The two dimensions hold one row per distinct zone or user type; they are kept in
    # memory so the size check before each lookup and the lookups share one feed pass.
    lots = _numbered(feed, "Parking_Lot_Section", "Zone", "LotID", stored_lots).persist()
    drivers = _numbered(feed, "User_Type", "UserType", "DriverID", stored_drivers).persist()

    spot_cols = ["Parking_Spot_ID", "Spot_Size", "Occupancy_Status", "Parking_Lot_Section"]
    spots = lookup(first_seen(feed, spot_cols), lots, "Parking_Lot_Section", "Zone", "LotID", default=1)
    spots = spots.select(F.col("Parking_Spot_ID").alias("SpotID"), F.col("Spot_Size").alias("SpotType"),
                         F.col("Occupancy_Status").alias("Status"), "LotID", "first_ord")
    sensors = first_seen(feed, ["Parking_Spot_ID"]).select(F.col("Parking_Spot_ID").alias("SpotID"), "first_ord")

    reservations = lookup(feed.where(F.col("Reserved_Status").isNotNull()), drivers,
                          "User_Type", "UserType", "DriverID")
    reservations = reservations.select(
        F.col("Entry_Time").alias("StartTime"), F.col("Exit_Time").alias("EndTime"),
        F.col("Reserved_Status").alias("Status"), "DriverID",
        F.col("Parking_Spot_ID").alias("SpotID"), "row_ord")
    events = lookup(feed.where(F.col("Entry_Time").isNotNull()), drivers, "User_Type", "UserType", "DriverID")
    events = events.select(
        F.col("Entry_Time").alias("EntryTime"), F.col("Exit_Time").alias("ExitTime"),
        F.col("Payment_Amount").alias("FeeCharged"), "DriverID",
        F.col("Parking_Spot_ID").alias("SpotID"), "row_ord")
    availability = feed.where(F.col("Timestamp").isNotNull()).select(
        F.col("Parking_Spot_ID").alias("SpotID"), F.col("Timestamp").alias("RecordTimestamp"),
        F.col("Occupancy_Status").alias("AvailabilityStatus"), "row_ord")
    return Staged(lots, drivers, spots, sensors, reservations, events, availability)


def read_feed(spark: SparkSession, source: "str | Tables", repair_hours: bool = False) -> DataFrame:
    """The cleaned feed, optionally with bare-hour stay times repaired."""
    feed = clean_feed(open_tables(spark, source).parking_feed)
    return apply_hour_repair(feed) if repair_hours else feed


def normalize_feed(spark: SparkSession, source: "str | Tables", staging_dir: str | None = None) -> DataFrame:
    """Write the seven staging tables as headered CSV and report their row counts.

    Each table is written once, with its count observed during the write, to
    a new folder below the work folder unless ``staging_dir`` is given.
    Returns (staged_table, row_count).
    """
    out = staging_dir or fresh_path(spark, "staging")
    counts = []
    staged = stage(read_feed(spark, source))
    for name, df in staged.items():
        obs = Observation(f"staged_{name}")
        csv_sink(df.observe(obs, F.count(F.lit(1)).alias("n")), f"{out}/{name}")
        counts.append((name, int(obs.get["n"])))
    staged.release()
    schema = T.StructType([T.StructField("staged_table", T.StringType(), False),
                           T.StructField("row_count", T.LongType(), False)])
    return spark.createDataFrame(counts, schema)


def hour_repair_columns() -> tuple:
    """Of a raw feed row: the reading time, the hour of a bare-hour entry, and the full entry and exit times made from both."""
    parsed = F.when(F.col("Timestamp").rlike(DATETIME_PATTERN), F.col("Timestamp").try_cast("timestamp_ntz"))
    day = F.to_date(parsed).cast("timestamp_ntz")
    entry_h, exit_h = bare_hour("Entry_Time"), bare_hour("Exit_Time")
    entry = day + F.make_dt_interval(F.lit(0), entry_h)
    exit_same = day + F.make_dt_interval(F.lit(0), exit_h)
    exit_ = F.when(exit_same < entry, exit_same + F.expr("INTERVAL 1 DAY")).otherwise(exit_same)
    return parsed, entry_h, entry, exit_


def repair_feed_hours(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Full stay times for feed rows whose entry is a bare hour 0-23.

    The reading's date supplies the day; an exit hour before the entry hour
    moves to the next day (equal hours stay the same day). Rows whose exit is
    not a bare hour get a NULL exit. Returns (row_ord, repaired_entry, repaired_exit).
    """
    feed = open_tables(spark, source).parking_feed
    parsed, entry_h, entry, exit_ = hour_repair_columns()
    return feed.where(entry_h.isNotNull() & parsed.isNotNull()).select(
        "row_ord", entry.alias("repaired_entry"), exit_.alias("repaired_exit"))


def apply_hour_repair(feed: DataFrame) -> DataFrame:
    """Replace bare-hour Entry_Time / Exit_Time text with repaired date-time text."""
    parsed, entry_h, entry, exit_ = hour_repair_columns()
    fmt = "yyyy-MM-dd HH:mm:ss"
    fixable = entry_h.isNotNull() & parsed.isNotNull()
    exit_fixable = fixable & bare_hour("Exit_Time").isNotNull()
    return feed.withColumns({
        "Entry_Time": F.when(fixable, F.date_format(entry, fmt)).otherwise(F.col("Entry_Time")),
        "Exit_Time": F.when(exit_fixable, F.date_format(exit_, fmt)).otherwise(F.col("Exit_Time")),
    })


# Checked in this order; the first failing one names the reject.
VALIDATION_ORDER = ["Timestamp", "Parking_Spot_ID", "Entry_Time", "Exit_Time", "Payment_Amount",
                    "Parking_Lot_Section", "Spot_Size", "User_Type", "Occupancy_Status"]


def _fails(col: str):
    v = present(col)
    if col in ("Timestamp", "Entry_Time", "Exit_Time"):
        bad = feed_time(v).isNull()
    elif col == "Parking_Spot_ID":
        bad = ~F.coalesce(feed_spot_id(v) <= MAX_FEED_SPOT, F.lit(False))
    elif col == "Payment_Amount":
        bad = amount(v).isNull()
    else:
        bad = ~label_fits(v)
    return v.isNotNull() & bad


def validate_feed(spark: SparkSession, source: "str | Tables", out_dir: str | None = None) -> DataFrame:
    """Quarantine feed rows holding a value that would fail its target type.

    Writes the failing rows, with all raw columns, the first failing column
    and its value, to a quarantine table and the passing rows to a clean table
    (see ``quarantine_table`` and ``clean_table``).
    Returns (row_ord, reason_column, bad_value) read back from the quarantine.
    """
    feed = open_tables(spark, source).parking_feed
    # One array of per-column tests; the first true one names the reject. This keeps each
    # test a separate expression instead of one deeply nested CASE.
    fails = F.array(*[_fails(c) for c in VALIDATION_ORDER])
    first = F.array_position(fails, True).cast("int")
    names = F.array(*[F.lit(c) for c in VALIDATION_ORDER])
    checked = feed.withColumn("reason_column", F.when(first > 0, F.element_at(names, first)))
    bad_value = F.lit(None).cast("string")
    for c in VALIDATION_ORDER:
        bad_value = F.when(F.col("reason_column") == c, F.col(c)).otherwise(bad_value)
    checked = checked.withColumn("bad_value", bad_value)
    out = out_dir or fresh_path(spark, "validated_feed")
    # One scan and one write produce both tables as partition folders of <out>/feed_check:
    # table=quarantine (failing rows) and table=clean (passing rows). Filtering twice would
    # run every check twice.
    checked.withColumn("table", F.when(F.col("reason_column").isNotNull(), "quarantine").otherwise("clean")) \
        .write.mode("errorifexists").partitionBy("table").parquet(f"{out}/feed_check")
    return quarantine_table(spark, out).select("row_ord", "reason_column", "bad_value")


def _checked_rows(spark: SparkSession, out: str) -> DataFrame:
    """All checked rows; the schema is given, as an empty feed leaves no file to take it from."""
    columns = ["row_ord long", *(f"`{c}` string" for c in [*FEED_COLUMNS, "reason_column", "bad_value", "table"])]
    return spark.read.schema(", ".join(columns)).parquet(f"{out}/feed_check")


def quarantine_table(spark: SparkSession, out: str) -> DataFrame:
    """The quarantined feed rows a ``validate_feed`` run wrote to ``out``."""
    return _checked_rows(spark, out).where(F.col("table") == "quarantine").drop("table")


def clean_table(spark: SparkSession, out: str) -> DataFrame:
    """The passing feed rows a ``validate_feed`` run wrote to ``out``."""
    return _checked_rows(spark, out).where(F.col("table") == "clean") \
        .drop("table", "reason_column", "bad_value")
