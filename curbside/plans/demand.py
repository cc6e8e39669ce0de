"""Demand and revenue analytics over stays and reservations.

Arrivals are parking stays with an EntryTime. A stay's or reservation's lot
is the LotID of its spot; rows whose spot is NULL or unknown have no lot and
drop out of per-lot results. Rows are counted per spot first and only those
counts meet the spot table, so a hot spot reaches the lot join as one row
per group; windows run over already-aggregated rows (dates, hours, weeks,
spots), never over raw stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.time import iso_weekday, seconds_between, week_start
from curbside.operators.joins import attach_lot, bounded_broadcast
from curbside.operators.sequences import running
from curbside.sources.tables import Tables, open_tables

# Lots and user categories are short lists; beyond this many rows they are joined by shuffle.
MAX_SMALL_DIM = 100_000


def money_sum(col: str = "FeeCharged"):
    """Sum of a decimal(10,2) money column ignoring NULL; 0.00 when nothing is summed."""
    return F.coalesce(F.sum(col), F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)")


def arrivals(t: Tables) -> DataFrame:
    """Stays with an EntryTime and a SpotID (the lot is attached after per-spot aggregation)."""
    return t.parking_event.where(F.col("EntryTime").isNotNull() & F.col("SpotID").isNotNull())


def lot_spot_counts(t: Tables) -> DataFrame:
    return t.parking_spot.groupBy("LotID").agg(F.count(F.lit(1)).alias("lot_spots"))


def peak_hours(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per lot, arrivals by hour of day and the hour's dense rank (1 = busiest)."""
    t = open_tables(spark, source)
    per_spot = arrivals(t).groupBy("SpotID", F.hour("EntryTime").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    agg = attach_lot(per_spot, t.parking_spot).groupBy("LotID", "hour") \
        .agg(F.sum("n").cast("bigint").alias("arrivals"))
    w = Window.partitionBy("LotID").orderBy(F.col("arrivals").desc())
    return agg.withColumn("hour_rank", F.dense_rank().over(w).cast("int")) \
        .select("LotID", F.col("hour").cast("int"), "arrivals", "hour_rank")


def high_demand_days(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Arrivals and reservations per calendar date, dates ranked by arrivals.

    Both sides are aggregated per date first and unioned, so the rank runs
    over one row per date.
    """
    t = open_tables(spark, source)
    arr = t.parking_event.where(F.col("EntryTime").isNotNull()) \
        .select(F.to_date("EntryTime").alias("day"), F.lit(1).alias("a"), F.lit(0).alias("r"))
    res = t.reservation.where(F.col("StartTime").isNotNull()) \
        .select(F.to_date("StartTime").alias("day"), F.lit(0).alias("a"), F.lit(1).alias("r"))
    per_day = arr.unionByName(res).groupBy("day").agg(
        F.sum("a").cast("bigint").alias("arrivals"), F.sum("r").cast("bigint").alias("reservations"))
    w = Window.orderBy(F.col("arrivals").desc())
    return per_day.select("day", iso_weekday("day").alias("iso_weekday"), "arrivals", "reservations",
                          F.dense_rank().over(w).cast("int").alias("day_rank"))


def seasonal_trends(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Arrivals and revenue per calendar month with the change from the previous observed month."""
    stays = open_tables(spark, source).parking_event.where(F.col("EntryTime").isNotNull())
    monthly = stays.groupBy(F.year("EntryTime").alias("year"), F.month("EntryTime").alias("month")) \
        .agg(F.count(F.lit(1)).alias("arrivals"), money_sum().alias("revenue"))
    w = Window.orderBy("year", "month")
    return monthly.select(
        F.col("year").cast("int"), F.quarter(F.make_date("year", "month", F.lit(1))).cast("int").alias("quarter"),
        F.col("month").cast("int"), "arrivals", "revenue",
        (F.col("arrivals") - F.lag("arrivals").over(w)).alias("arrivals_change"),
        (F.col("revenue") - F.lag("revenue").over(w)).cast("decimal(20,2)").alias("revenue_change"))


def long_term_usage(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Weekly visits, fees, mean stay and running visit total per user category.

    Weeks start Monday. The mean stay uses only closed, non-inverted stays.
    The running total is a window over one row per (category, week).
    """
    t = open_tables(spark, source)
    stays = t.parking_event.where(F.col("EntryTime").isNotNull() & F.col("DriverID").isNotNull())
    minutes = seconds_between("EntryTime", "ExitTime") / 60.0
    # Aggregate per (category, week) first; only those rows meet the category names.
    weekly = stays.groupBy("DriverID", week_start("EntryTime").alias("week_start")).agg(
        F.count(F.lit(1)).alias("visits"), money_sum().alias("fees"),
        F.avg(F.when(F.col("ExitTime") >= F.col("EntryTime"), minutes)).alias("mean_stay_minutes"))
    names = bounded_broadcast(t.driver.select("DriverID", F.col("UserType").alias("user_type")), MAX_SMALL_DIM)
    weekly = weekly.join(names, "DriverID").select(
        "DriverID", "user_type", "week_start", "visits", "fees", "mean_stay_minutes")
    w = Window.partitionBy("DriverID").orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    return weekly.withColumn("cumulative_visits", F.sum("visits").over(w).cast("bigint"))


def revenue_by_lot_month(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Stays, revenue and unpaid stays per lot and calendar month of arrival."""
    t = open_tables(spark, source)
    per_spot = arrivals(t).groupBy("SpotID", F.trunc("EntryTime", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("FeeCharged").alias("fee"),
        F.count_if(F.col("FeeCharged").isNull() | (F.col("FeeCharged") == 0)).alias("unpaid"))
    monthly = attach_lot(per_spot, t.parking_spot).groupBy("LotID", "month_start").agg(
        F.sum("n").cast("bigint").alias("stays"), money_sum("fee").alias("revenue"),
        F.sum("unpaid").cast("bigint").alias("unpaid_stays"))
    zones = bounded_broadcast(t.parking_lot.select("LotID", "Zone"), MAX_SMALL_DIM)
    return monthly.join(zones, "LotID", "left").select(
        "LotID", "Zone", "month_start", "stays", "revenue", "unpaid_stays")


def lot_turnover(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per lot and date: arrivals, distinct spots used, and arrivals per spot of the lot."""
    t = open_tables(spark, source)
    per_spot = arrivals(t).groupBy("SpotID", F.to_date("EntryTime").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    daily = attach_lot(per_spot, t.parking_spot).groupBy("LotID", "day").agg(
        F.sum("n").cast("bigint").alias("arrivals"), F.count(F.lit(1)).alias("distinct_spots_used"))
    return daily.join(lot_spot_counts(t), "LotID").select(
        "LotID", "day", "arrivals", "distinct_spots_used", "lot_spots",
        (F.col("arrivals") / F.col("lot_spots")).alias("turnover"))


def rolling_arrivals(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Daily arrivals per lot, every day from its first to last arrival, with a trailing 7-day total.

    The calendar is generated per lot from its first and last day, so the
    rolling window sees every day and a plain 7-row frame is exact.
    """
    t = open_tables(spark, source)
    per_spot = arrivals(t).groupBy("SpotID", F.to_date("EntryTime").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    daily = attach_lot(per_spot, t.parking_spot).groupBy("LotID", "day") \
        .agg(F.sum("n").cast("bigint").alias("arrivals"))
    span = daily.groupBy("LotID").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    calendar = span.select("LotID", F.explode(F.sequence("d0", "d1")).alias("day"))
    full = calendar.join(daily, ["LotID", "day"], "left").fillna(0, ["arrivals"])
    w = Window.partitionBy("LotID").orderBy("day").rowsBetween(-6, 0)
    return full.select("LotID", "day", F.col("arrivals").cast("bigint"),
                       F.sum("arrivals").over(w).cast("bigint").alias("arrivals_7d")) \
        .withColumn("avg_7d", F.col("arrivals_7d") / 7.0)


def weekday_weekend_profile(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Each lot's hourly arrivals on an average weekday and an average weekend day.

    Day counts come from the calendar span of all arrivals, split by kind.
    """
    t = open_tables(spark, source)
    per_spot = arrivals(t).groupBy(
        "SpotID", F.to_date("EntryTime").alias("day"), F.hour("EntryTime").cast("int").alias("hour")) \
        .agg(F.count(F.lit(1)).alias("n"))
    arr = attach_lot(per_spot, t.parking_spot).withColumn(
        "day_kind", F.when(F.weekday("day") >= 5, "weekend").otherwise("weekday"))
    counts = arr.groupBy("LotID", "day_kind", "hour").agg(F.sum("n").cast("bigint").alias("arrivals"))
    span = arr.agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    days = span.select(F.explode(F.sequence("d0", "d1")).alias("d")) \
        .groupBy(F.when(F.weekday("d") >= 5, "weekend").otherwise("weekday").alias("day_kind")) \
        .agg(F.count(F.lit(1)).alias("days"))
    # days has two rows (weekday, weekend).
    return counts.join(F.broadcast(days), "day_kind").select(
        "LotID", "day_kind", "hour", "arrivals", (F.col("arrivals") / F.col("days")).alias("mean_per_day"))


def revenue_cube(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Stays and revenue by lot, spot type and quarter with all subtotals (a CUBE).

    grouping_level is the grouping id: 4 when LotID is totalled, 2 SpotType, 1 quarter.
    """
    t = open_tables(spark, source)
    per_spot = arrivals(t).groupBy("SpotID", F.quarter("EntryTime").cast("int").alias("quarter")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("FeeCharged").alias("fee"))
    stays = attach_lot(per_spot, t.parking_spot, extra=("SpotType",))
    return stays.cube("LotID", "SpotType", "quarter").agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        F.sum("n").cast("bigint").alias("stays"), money_sum("fee").alias("revenue")) \
        .select("LotID", "SpotType", "quarter", "grouping_level", "stays", "revenue")


def driver_type_share(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per lot, each user category's visits, revenue and share of the lot's visits."""
    t = open_tables(spark, source)
    per_spot = t.parking_event.where(F.col("SpotID").isNotNull()).groupBy("SpotID", "DriverID").agg(
        F.count(F.lit(1)).alias("n"), F.sum("FeeCharged").alias("fee"))
    per = attach_lot(per_spot, t.parking_spot).groupBy("LotID", "DriverID").agg(
        F.sum("n").cast("bigint").alias("visits"), money_sum("fee").alias("revenue"))
    lot_total = Window.partitionBy("LotID")
    names = bounded_broadcast(t.driver.select("DriverID", F.col("UserType").alias("user_type")), MAX_SMALL_DIM)
    return per.join(names, "DriverID", "left").select(
        "LotID", "DriverID", "user_type", "visits", "revenue",
        (F.col("visits") / F.sum("visits").over(lot_total)).alias("visit_share"))


def top_spots_by_revenue(spark: SparkSession, source: "str | Tables", k: int = 10) -> DataFrame:
    """The k highest-earning spots of each lot (revenue, then stays, then SpotID).

    The rank filter right after the window lets Spark keep only k rows per
    lot in each task before the shuffle.
    """
    t = open_tables(spark, source)
    per_spot = t.parking_event.where(F.col("SpotID").isNotNull()).groupBy("SpotID").agg(
        money_sum().alias("revenue"), F.count(F.lit(1)).alias("stays"))
    per_spot = per_spot.join(t.parking_spot.select("SpotID", "LotID"), "SpotID")
    w = Window.partitionBy("LotID").orderBy(F.col("revenue").desc(), F.col("stays").desc(), F.col("SpotID"))
    return per_spot.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k) \
        .select("LotID", "rank", "SpotID", "revenue", "stays")


def lot_daily_summary(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per lot and date: arrivals, revenue, reservations and the occupied share of readings.

    The three sources are tagged, unioned and aggregated in one shuffle.
    """
    t = open_tables(spark, source)
    zero = F.lit(0).cast("bigint")
    stays = t.parking_event.where(F.col("EntryTime").isNotNull()).select(
        "SpotID", F.to_date("EntryTime").alias("day"), F.lit(1).cast("bigint").alias("a"),
        F.col("FeeCharged").alias("fee"), zero.alias("r"), zero.alias("n"), zero.alias("o"))
    res = t.reservation.where(F.col("StartTime").isNotNull()).select(
        "SpotID", F.to_date("StartTime").alias("day"), zero.alias("a"), F.lit(None).cast("decimal(10,2)").alias("fee"),
        F.lit(1).cast("bigint").alias("r"), zero.alias("n"), zero.alias("o"))
    st = F.col("AvailabilityStatus")
    reads = t.availability_record.select(
        "SpotID", F.to_date("RecordTimestamp").alias("day"), zero.alias("a"),
        F.lit(None).cast("decimal(10,2)").alias("fee"), zero.alias("r"),
        st.isin("Vacant", "Occupied").cast("bigint").alias("n"), (st == "Occupied").cast("bigint").alias("o"))
    per_spot = stays.unionByName(res).unionByName(reads).where(F.col("SpotID").isNotNull()) \
        .groupBy("SpotID", "day").agg(F.sum("a").alias("a"), F.sum("fee").alias("fee"), F.sum("r").alias("r"),
                                      F.sum("n").alias("n"), F.sum("o").alias("o"))
    allrows = attach_lot(per_spot, t.parking_spot)
    agg = allrows.groupBy("LotID", "day").agg(
        F.sum("a").cast("bigint").alias("arrivals"), money_sum("fee").alias("revenue"),
        F.sum("r").cast("bigint").alias("reservations"), F.coalesce(F.sum("n"), zero).cast("bigint").alias("readings"),
        F.coalesce(F.sum("o"), zero).alias("occ"))
    return agg.select("LotID", "day", "arrivals", "revenue", "reservations", "readings",
                      F.when(F.col("readings") > 0, F.col("occ") / F.col("readings")).alias("occupied_share"))


def daily_active_spots(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per lot and date, distinct spots with a stay, a reservation, a reading, or any of them.

    Rows are first reduced to one per (spot, day) with three flags, then
    counted per lot and day; no count-distinct is repeated per source.
    """
    t = open_tables(spark, source)
    one, zero = F.lit(1), F.lit(0)
    parts = [
        t.parking_event.where(F.col("EntryTime").isNotNull())
        .select("SpotID", F.to_date("EntryTime").alias("day"), one.alias("s"), zero.alias("r"), zero.alias("a")),
        t.reservation.where(F.col("StartTime").isNotNull())
        .select("SpotID", F.to_date("StartTime").alias("day"), zero.alias("s"), one.alias("r"), zero.alias("a")),
        t.availability_record.select("SpotID", F.to_date("RecordTimestamp").alias("day"),
                                     zero.alias("s"), zero.alias("r"), one.alias("a")),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("SpotID").isNotNull())
    per_spot = rows.groupBy("SpotID", "day").agg(F.max("s").alias("s"), F.max("r").alias("r"), F.max("a").alias("a"))
    per_spot = attach_lot(per_spot, t.parking_spot)
    return per_spot.groupBy("LotID", "day").agg(
        F.sum("s").cast("bigint").alias("spots_with_stay"), F.sum("r").cast("bigint").alias("spots_with_reservation"),
        F.sum("a").cast("bigint").alias("spots_with_reading"), F.count(F.lit(1)).alias("spots_active"))


def closed_stays(t: Tables, with_lot: bool = False) -> DataFrame:
    """Stays with SpotID, EntryTime and ExitTime and ExitTime >= EntryTime."""
    s = t.parking_event.where(F.col("SpotID").isNotNull() & F.col("EntryTime").isNotNull()
                              & F.col("ExitTime").isNotNull() & (F.col("ExitTime") >= F.col("EntryTime")))
    return attach_lot(s, t.parking_spot) if with_lot else s


# Lower bounds, in minutes, of the stay-duration bands; the last band is open.
DURATION_BANDS_MINUTES = [0, 15, 30, 60, 120, 240, 480, 1440]


def stay_duration_histogram(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Closed stays and their revenue per lot in fixed duration bands."""
    t = open_tables(spark, source)
    minutes = seconds_between("EntryTime", "ExitTime") / 60.0
    band = F.lit(DURATION_BANDS_MINUTES[0])
    for b in DURATION_BANDS_MINUTES[1:]:
        band = F.when(minutes >= b, F.lit(b)).otherwise(band)
    per_spot = closed_stays(t).groupBy("SpotID", band.cast("int").alias("band_min_minutes")) \
        .agg(F.count(F.lit(1)).alias("n"), F.sum("FeeCharged").alias("fee"))
    return attach_lot(per_spot, t.parking_spot).groupBy("LotID", "band_min_minutes") \
        .agg(F.sum("n").cast("bigint").alias("stays"), money_sum("fee").alias("revenue"))


def dwell_time_quantiles(spark: SparkSession, source: "str | Tables",
                         quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of closed-stay length per lot.

    Durations are counted per (lot, second) first; a running count over the
    sorted distinct durations, split into hour-wide buckets, locates the
    ceil(p * n)-th value. Memory follows the number of distinct durations,
    never the number of stays.
    """
    t = open_tables(spark, source)
    per_spot = closed_stays(t).groupBy("SpotID", seconds_between("EntryTime", "ExitTime").alias("d")) \
        .agg(F.count(F.lit(1)).alias("c"))
    counts = attach_lot(per_spot, t.parking_spot).groupBy("LotID", "d").agg(F.sum("c").cast("bigint").alias("c")) \
        .withColumn("b", F.floor(F.col("d") / 3600))
    cum = running(counts, ["LotID"], ["d"], "c", "b", "sum", "cum")
    totals = counts.groupBy("LotID").agg(F.sum("c").alias("stays"))
    cum = cum.join(totals, "LotID")
    names = [f"p{int(round(q * 100))}_seconds" for q in quantiles]
    picks = [F.max(F.when((F.col("cum") - F.col("c") < F.ceil(F.col("stays") * q))
                          & (F.col("cum") >= F.ceil(F.col("stays") * q)), F.col("d"))).alias(n)
             for q, n in zip(quantiles, names)]
    return cum.groupBy("LotID", "stays").agg(*picks).select("LotID", F.col("stays").cast("bigint"), *names)


def fee_outliers(spark: SparkSession, source: "str | Tables", z_limit: float = 3.0) -> DataFrame:
    """Closed stays whose fee per hour lies more than ``z_limit`` standard deviations from their lot's mean."""
    t = open_tables(spark, source)
    secs = seconds_between("EntryTime", "ExitTime")
    eligible = closed_stays(t, with_lot=True).where((secs > 0) & F.col("FeeCharged").isNotNull()) \
        .withColumn("rate", F.col("FeeCharged").cast("double") / (secs / 3600.0))
    stats = eligible.groupBy("LotID").agg(F.avg("rate").alias("mu"), F.stddev_pop("rate").alias("sd"))
    stats = bounded_broadcast(stats, MAX_SMALL_DIM, counted=t.parking_spot.select("LotID").distinct())
    z = (F.col("rate") - F.col("mu")) / F.col("sd")
    return eligible.join(stats, "LotID").where((F.col("sd") > 0) & (F.abs(z) > z_limit)) \
        .select("EventID", "LotID", "rate", z.alias("z"))
