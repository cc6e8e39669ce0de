"""One typed table from the raw feed, without rows that were sent again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.feed_text import amount, canonical_label, feed_spot_id, feed_time, present
from curbside.operators.joins import bounded_broadcast
from curbside.operators.keys import MAX_BROADCAST_DIM, first_seen
from curbside.plans.normalize import hour_repair_columns
from curbside.session import fresh_path
from curbside.sources.tables import FEED_COLUMNS, Tables, open_tables

# Label columns of the feed and their names in the clean table.
LABELS = {
    "Parking_Lot_Section": "Zone",
    "Spot_Size": "SpotType",
    "Occupancy_Status": "AvailabilityStatus",
    "User_Type": "UserType",
    "Reserved_Status": "ReservedStatus",
}

_CLEAN = ("row_ord long, reading_time timestamp_ntz, SpotID long, Zone string, SpotType string, AvailabilityStatus string, "
          "UserType string, ReservedStatus string, EntryTime timestamp_ntz, ExitTime timestamp_ntz, FeeCharged decimal(10,2)")
_SET_ASIDE = "row_ord long, sent_time string, sent_spot string, reason string"


def label_spellings(feed: DataFrame) -> DataFrame:
    """(column, label, spelling) for each label of the feed that is not written in its usual way.

    Labels of a column that differ only in case or white space are one label. Its
    usual spelling is the one most rows have, and of equally common ones the first
    in the feed; ``spelling`` is NULL for labels of white space alone.
    """
    sent = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), present(c).alias("label")) for c in LABELS]))
    counted = (feed.select("row_ord", sent.alias("sent")).select("row_ord", "sent.*").where(F.col("label").isNotNull())
               .groupBy("column", "label").agg(F.count(F.lit(1)).alias("n"), F.min("row_ord").alias("first"))
               .withColumn("same", canonical_label("label")))
    usual = counted.groupBy("column", "same").agg(F.max_by("label", F.struct("n", -F.col("first"))).alias("usual"))
    return (counted.join(usual, ["column", "same"]).where((F.col("label") != F.col("usual")) | (F.col("same") == ""))
            .select("column", "label", F.when(F.col("same") != "", F.col("usual")).alias("spelling")))


def typed_feed(spark: SparkSession, source: "str | Tables", out_dir: str | None = None) -> DataFrame:
    """Write the feed as one typed table, and return it.

    Of rows that are equal but for ``row_ord`` the first stays. Bare-hour stay times
    take their day from the reading time, and each label gets its usual spelling.
    Times and amounts that cannot be read are NULL. Rows without a readable reading
    time or spot number are kept apart (see ``set_aside_rows``).
    """
    feed = open_tables(spark, source).parking_feed
    out = out_dir or fresh_path(spark, "typed_feed")
    # Written first, as five lookups read this small table.
    label_spellings(feed).write.parquet(f"{out}/spellings")
    spellings = spark.read.schema("column string, label string, spelling string").parquet(f"{out}/spellings")

    rows = first_seen(feed, FEED_COLUMNS, out="row_ord")
    for column, name in LABELS.items():
        other = spellings.where(F.col("column") == column).select(F.col("label").alias(column), "spelling", F.lit(True).alias("respelled"))
        rows = (rows.join(bounded_broadcast(other, MAX_BROADCAST_DIM), column, "left")
                .withColumn(name, F.when(F.col("respelled"), F.col("spelling")).otherwise(present(column))).drop("spelling", "respelled"))

    _, bare_entry, entry, exit_ = hour_repair_columns()
    time, spot = feed_time("Timestamp"), feed_spot_id("Parking_Spot_ID")
    reason = F.when(time.isNull(), "no reading time").when(spot.isNull(), "no spot number")
    typed = rows.select(
        "row_ord", time.alias("reading_time"), spot.alias("SpotID"), *LABELS.values(),
        F.when(bare_entry.isNotNull(), entry).otherwise(feed_time("Entry_Time")).alias("EntryTime"),
        F.when(bare_entry.isNotNull(), exit_).otherwise(feed_time("Exit_Time")).alias("ExitTime"),
        amount("Payment_Amount").alias("FeeCharged"), reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("Timestamp")).alias("sent_time"), F.when(reason.isNotNull(), F.col("Parking_Spot_ID")).alias("sent_spot"))
    typed.withColumn("clean", F.col("reason").isNull()).write.partitionBy("clean").parquet(f"{out}/rows")
    return spark.read.schema(f"{_CLEAN}, clean boolean").parquet(f"{out}/rows").where("clean").drop("clean")


def set_aside_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """(row_ord, sent_time, sent_spot, reason) of the rows that ``typed_feed`` kept apart in ``out_dir``."""
    return spark.read.schema(f"{_SET_ASIDE}, clean boolean").parquet(f"{out_dir}/rows").where("NOT clean").drop("clean")
