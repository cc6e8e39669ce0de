"""Data-quality reports over the stored tables and the raw feed.

Reports aggregate per key before any join, so a hot spot or a large child
table reaches the join as one row per distinct value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.functions.feed_text import canonical_label, feed_spot_id, feed_time
from curbside.functions.time import seconds_between
from curbside.operators.sequences import running
from curbside.sources.tables import FEED_COLUMNS, Tables, open_tables

# The stored references: (child table, child column, parent table, parent column).
REFERENCES = [
    ("parking_spot", "LotID", "parking_lot", "LotID"),
    ("sensor", "SpotID", "parking_spot", "SpotID"),
    ("reservation", "SpotID", "parking_spot", "SpotID"),
    ("parking_event", "SpotID", "parking_spot", "SpotID"),
    ("availability_record", "SpotID", "parking_spot", "SpotID"),
    ("reservation", "DriverID", "driver", "DriverID"),
    ("parking_event", "DriverID", "driver", "DriverID"),
]


def orphan_report(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per reference: rows checked, NULL references, and rows whose parent is missing.

    The child is counted per distinct value first; only those counts meet
    the parent's keys.
    """
    t = open_tables(spark, source)
    parts = []
    for child, col, parent, pcol in REFERENCES:
        per_value = t[child].groupBy(F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        keys = t[parent].select(F.col(pcol).alias("v")).distinct().withColumn("found", F.lit(True))
        joined = per_value.join(keys, "v", "left")
        parts.append(joined.agg(
            F.coalesce(F.sum(F.when(F.col("v").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("checked"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_refs"),
            F.coalesce(F.sum(F.when(F.col("v").isNotNull() & F.col("found").isNull(), F.col("n"))),
                       F.lit(0)).cast("bigint").alias("orphans"))
            .select(F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
                    "checked", "null_refs", "orphans"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


RESERVATION_FIELDS = ["StartTime", "EndTime", "Status", "DriverID", "SpotID"]


def duplicate_reservations(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Groups of reservations equal in every field but the key (NULL equals NULL)."""
    r = open_tables(spark, source).reservation
    g = r.groupBy(*RESERVATION_FIELDS).agg(F.min("ReservationID").alias("keep_id"),
                                            F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") >= 2).select("keep_id", "copies", *RESERVATION_FIELDS)


def late_feed_rows(spark: SparkSession, source: "str | Tables", allowed_minutes: float = 10,
                   bucket_rows: int = 1 << 20) -> DataFrame:
    """Feed rows whose reading time lies more than ``allowed_minutes`` before an earlier-delivered one.

    The running maximum of reading times over delivery order is computed in
    ranges of ``bucket_rows`` feed positions, with each range's maximum
    carried into the next, so the whole feed is never one window.
    """
    feed = open_tables(spark, source).parking_feed
    timed = feed.select("row_ord", feed_time("Timestamp").alias("reading_time")) \
        .withColumn("__b", F.floor(F.col("row_ord") / F.lit(bucket_rows)))
    seq = running(timed, [], ["row_ord"], "reading_time", "__b", "max", "max_before", include_current=False)
    late = seq.where(F.col("reading_time").isNotNull()) \
        .withColumn("lateness_seconds", seconds_between("reading_time", "max_before"))
    return late.where(F.col("lateness_seconds") > F.lit(allowed_minutes * 60)) \
        .select("row_ord", "reading_time", "max_before", F.col("lateness_seconds").cast("bigint"))


def zone_label_variants(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Raw lot names that share a case- and white-space-insensitive form with another raw name."""
    feed = open_tables(spark, source).parking_feed
    per_raw = feed.where(F.col("Parking_Lot_Section").isNotNull()) \
        .groupBy(F.col("Parking_Lot_Section").alias("variant")).agg(F.count(F.lit(1)).alias("feed_rows")) \
        .withColumn("canonical", canonical_label("variant"))
    w = Window.partitionBy("canonical")
    return per_raw.withColumn("n", F.count(F.lit(1)).over(w)).where(F.col("n") >= 2) \
        .select("canonical", "variant", "feed_rows")


def feed_profile(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per feed column: rows, NULLs, exact distinct non-null values and the longest text.

    Text columns are unpivoted to (column, value) and reduced per value with
    partial aggregation, then per column. row_ord is the feed's unique,
    never-NULL position, so its distinct count is its row count.
    """
    feed = open_tables(spark, source).parking_feed
    pairs = ", ".join(f"'{c}', `{c}`" for c in FEED_COLUMNS)
    long = feed.selectExpr(f"stack({len(FEED_COLUMNS)}, {pairs}) AS (column_name, value)")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    text = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.count("value").cast("bigint").alias("distinct_values"),
        F.max(F.length("value")).cast("int").alias("max_length"))
    pos = feed.agg(F.lit("row_ord").alias("column_name"), F.count(F.lit(1)).alias("total_rows"),
                   F.count_if(F.col("row_ord").isNull()).alias("null_rows"),
                   F.count("row_ord").alias("distinct_values"),
                   F.max(F.length(F.col("row_ord").cast("string"))).cast("int").alias("max_length"))
    return pos.unionByName(text)


def reservation_status_summary(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per booking status (NULL one group): rows, distinct spots and interval anomalies."""
    r = open_tables(spark, source).reservation
    s, e = F.col("StartTime"), F.col("EndTime")
    return r.groupBy("Status").agg(
        F.count(F.lit(1)).alias("reservations"), F.count_distinct("SpotID").alias("spots"),
        F.count_if(s.isNotNull() & e.isNotNull() & (e < s)).alias("inverted"),
        F.count_if(e == s).alias("zero_length"),
        F.count_if(s.isNull() | e.isNull()).alias("missing_time"),
        F.count_if(F.col("SpotID").isNull()).alias("no_spot"))


def feed_spots(feed: DataFrame) -> DataFrame:
    """Feed rows with a readable spot number, as ``SpotID``."""
    return feed.withColumn("SpotID", feed_spot_id("Parking_Spot_ID")).where(F.col("SpotID").isNotNull())


def _distinct_with_null(c: str):
    """Distinct values of ``c`` with NULL counted as one more value."""
    return F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))


def spot_attribute_conflicts(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Feed spots sent with more than one zone or size, and the first row's zone and size."""
    feed = feed_spots(open_tables(spark, source).parking_feed)
    first = F.min_by(F.struct("Parking_Lot_Section", "Spot_Size"), "row_ord")
    per = feed.groupBy("SpotID").agg(
        _distinct_with_null("Parking_Lot_Section").cast("bigint").alias("zones"),
        _distinct_with_null("Spot_Size").cast("bigint").alias("sizes"),
        first.alias("f"), F.count(F.lit(1)).alias("feed_rows"))
    return per.where((F.col("zones") > 1) | (F.col("sizes") > 1)).select(
        "SpotID", "zones", "sizes", F.col("f.Parking_Lot_Section").alias("first_zone"),
        F.col("f.Spot_Size").alias("first_size"), "feed_rows")


def spot_registry_diff(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Feed spots missing from the stored spot table, or stored with another lot or size."""
    t = open_tables(spark, source)
    first = feed_spots(t.parking_feed).groupBy("SpotID").agg(
        F.min_by(F.struct("Parking_Lot_Section", "Spot_Size"), "row_ord").alias("f"))
    first = first.select("SpotID", F.col("f.Parking_Lot_Section").alias("feed_zone"),
                         F.col("f.Spot_Size").alias("feed_type"))
    lots = t.parking_lot.where(F.col("Zone").isNotNull()).select(
        F.col("Zone").alias("feed_zone"), F.col("LotID").alias("feed_lot"))
    described = first.join(lots, "feed_zone", "left")
    stored = t.parking_spot.select("SpotID", F.col("LotID").alias("stored_lot"),
                                   F.col("SpotType").alias("stored_type"), F.lit(True).alias("__stored"))
    cmp = described.join(stored, "SpotID", "left")
    change = F.when(F.col("__stored").isNull(), "new") \
        .when(~F.col("feed_lot").eqNullSafe(F.col("stored_lot"))
              | ~F.col("feed_type").eqNullSafe(F.col("stored_type")), "changed")
    return cmp.withColumn("change", change).where(F.col("change").isNotNull()) \
        .select("SpotID", "change", "feed_lot", "stored_lot", "feed_type", "stored_type")


def sensor_coverage(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per lot, spots with and without a sensor; one extra row counts spare sensors."""
    t = open_tables(spark, source)
    watched = t.sensor.where(F.col("SpotID").isNotNull()).select("SpotID").distinct() \
        .withColumn("has", F.lit(1))
    per_lot = t.parking_spot.select("SpotID", "LotID").join(watched, "SpotID", "left").groupBy("LotID").agg(
        F.count(F.lit(1)).alias("spots"), F.count("has").alias("with_sensor"))
    z = F.lit(0).cast("bigint")
    lots = t.parking_lot.select("LotID", "Zone").join(per_lot, "LotID", "left").select(
        "LotID", "Zone", F.coalesce("spots", z).alias("spots"), F.coalesce("with_sensor", z).alias("with_sensor"))
    lots = lots.withColumn("without_sensor", F.col("spots") - F.col("with_sensor"))
    spare = t.sensor.agg(F.count_if(F.col("SpotID").isNull()).alias("without_sensor")).select(
        F.lit(None).cast("bigint").alias("LotID"), F.lit(None).cast("string").alias("Zone"),
        z.alias("spots"), z.alias("with_sensor"), F.col("without_sensor").cast("bigint"))
    return lots.unionByName(spare)


def spot_profile(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """One row per spot: bookings, stays, revenue, readings, vacant share and latest status."""
    t = open_tables(spark, source)
    res = t.reservation.groupBy("SpotID").agg(F.count(F.lit(1)).alias("reservations"))
    stays = t.parking_event.groupBy("SpotID").agg(F.count(F.lit(1)).alias("stays"),
                                                  F.sum("FeeCharged").alias("revenue"))
    st = F.col("AvailabilityStatus")
    reads = t.availability_record.groupBy("SpotID").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(st == "Vacant").alias("v"),
        F.count_if(st.isin("Vacant", "Occupied")).alias("c"),
        F.max_by(st, "RecordTimestamp").alias("last_status"))
    out = t.parking_spot.select("SpotID", "LotID").join(res, "SpotID", "left").join(stays, "SpotID", "left") \
        .join(reads, "SpotID", "left")
    z = F.lit(0).cast("bigint")
    return out.select(
        "SpotID", "LotID", F.coalesce("reservations", z).alias("reservations"),
        F.coalesce("stays", z).alias("stays"),
        F.coalesce("revenue", F.lit(0)).cast(T.DecimalType(20, 2)).alias("revenue"),
        F.coalesce("readings", z).alias("readings"),
        F.when(F.col("c") > 0, F.col("v") / F.col("c")).alias("vacant_share"), "last_status")
