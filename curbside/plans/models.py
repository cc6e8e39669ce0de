"""Learned models: vacancy probability, stay length, hourly demand, spot usage
clusters, and anomaly scores.

Models are small tables of effects fitted with grouped aggregations (or
Spark ML's distributed k-means), stored as Parquet below ``model_dir`` (a
new folder below the work folder when not given), and applied with joins.
Only k-means centres and a few totals are collected to the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from curbside.functions.time import hour_start, iso_weekday, seconds_between, ts_lit
from curbside.operators.intervals import flag_stabbed
from curbside.operators.joins import MAX_BROADCAST_SPOTS, attach_lot, bounded_broadcast
from curbside.operators.keys import MAX_BROADCAST_DIM
from curbside.plans.readings import counted, runs_of
from curbside.session import fresh_path
from curbside.sources.tables import Tables, open_tables


def _model_dir(spark: SparkSession, model_dir: str | None, name: str) -> str:
    return model_dir or fresh_path(spark, "models", name)


def _logit(p):
    return F.log(p / (F.lit(1.0) - p))


def _slots():
    """The 168 (iso_weekday, hour) slots of a week."""
    s = F.explode(F.sequence(F.lit(0), F.lit(167))).alias("__slot")
    return s


def availability_forecast(spark: SparkSession, source: "str | Tables", split: str = "2025-11-01 00:00:00",
                          prior_weight: float = 5.0, model_dir: str | None = None) -> DataFrame:
    """P(vacant) per spot, ISO weekday and hour: spot level plus a weekday-hour effect on the log-odds.

    Fitted on counted readings before ``split``. The spot level is its
    vacant share shrunk toward the overall share by ``prior_weight``
    pseudo-readings; the slot effect is the log-odds difference between a
    slot's share and the overall share. Both tables are stored with the
    forecast (``model_dir``/spot_effects, slot_effects, forecast).
    """
    t = open_tables(spark, source)
    out = _model_dir(spark, model_dir, "availability")
    train = counted(t.availability_record).where(F.col("RecordTimestamp") < ts_lit(split)) \
        .select("SpotID", iso_weekday("RecordTimestamp").alias("iso_weekday"),
                F.hour("RecordTimestamp").cast("int").alias("hour"),
                (F.col("AvailabilityStatus") == "Vacant").cast("double").alias("y"))
    p0 = train.agg(F.avg("y")).first()[0]
    p0 = 0.5 if p0 is None else min(max(p0, 1e-3), 1 - 1e-3)
    w = F.lit(prior_weight)
    spot = train.groupBy("SpotID").agg(((F.sum("y") + w * p0) / (F.count(F.lit(1)) + w)).alias("p"))
    spot = spot.select("SpotID", _logit(F.col("p")).alias("spot_effect"))
    slot = train.groupBy("iso_weekday", "hour").agg(((F.sum("y") + w * p0) / (F.count(F.lit(1)) + w)).alias("p"))
    slot = slot.select("iso_weekday", "hour", (_logit(F.col("p")) - F.lit(float(_py_logit(p0)))).alias("slot_effect"))
    spot.write.parquet(f"{out}/spot_effects")
    slot.write.parquet(f"{out}/slot_effects")
    spot, slot = spark.read.parquet(f"{out}/spot_effects"), spark.read.parquet(f"{out}/slot_effects")
    grid = t.parking_spot.select("SpotID", _slots()).select(
        "SpotID", (F.floor(F.col("__slot") / 24) + 1).cast("int").alias("iso_weekday"),
        (F.col("__slot") % 24).cast("int").alias("hour"))
    z = F.coalesce("spot_effect", F.lit(float(_py_logit(p0)))) + F.coalesce("slot_effect", F.lit(0.0))
    # slot holds at most the 168 hours of a week.
    forecast = grid.join(spot, "SpotID", "left").join(F.broadcast(slot), ["iso_weekday", "hour"], "left") \
        .select("SpotID", "iso_weekday", "hour", (F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).alias("p_vacant"))
    forecast.write.parquet(f"{out}/forecast")
    return spark.read.parquet(f"{out}/forecast")


def _py_logit(p: float) -> float:
    import math
    return math.log(p / (1 - p))


_DURATION_FEATURES = ["LotID", "SpotType", "DriverID", "hour", "weekday"]


def _per_feature(rows: DataFrame, names: list[str]) -> DataFrame:
    """One row per row and feature, with the feature's ``name`` and ``value``; a missing value is a value of its own."""
    pairs = [F.struct(F.lit(n).alias("name"), F.coalesce(F.concat(F.lit("="), F.col(n).cast("string")), F.lit("missing")).alias("value")) for n in names]
    return rows.select("EventID", "y", "held", F.inline(F.array(*pairs)).alias("name", "value"))


def _median_effects(rows: DataFrame, names: list[str]) -> DataFrame:
    return _per_feature(rows, names).groupBy("name", "value").agg(F.percentile_approx("y", 0.5, 10_000).alias("effect"))


def _less_effect(rows: DataFrame, effects: DataFrame, name: str) -> DataFrame:
    """``rows`` with the effect of one feature taken off ``y``; values without an effect change nothing."""
    one = bounded_broadcast(effects.where(F.col("name") == name).select("value", "effect"), MAX_BROADCAST_DIM)
    value = F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit("missing"))
    return rows.join(one, value == one["value"], "left").withColumn("y", F.col("y") - F.coalesce("effect", F.lit(0.0))).drop("value", "effect")


def stay_duration_model(spark: SparkSession, source: "str | Tables", split: str = "2025-11-01 00:00:00",
                        min_gain: float = 0.002, model_dir: str | None = None) -> DataFrame:
    """Predicted stay minutes for stays arriving from ``split`` on, from the medians of the features that matter.

    The model is a sum on the scale of ln(minutes): the overall median, and effects of lot, spot type,
    category, hour and weekday. Features join one by one. Each time the one whose median remainders lower the
    absolute error most joins, judged on a fifth of the training stays that no median is taken
    from, until none lowers it by ``min_gain``. The effects, taken from all training stays, are stored under ``model_dir``.
    Returns (EventID, predicted_minutes); values not seen in training have no effect.
    """
    t = open_tables(spark, source)
    out = _model_dir(spark, model_dir, "stay_duration")
    closed = t.parking_event.where(F.col("EntryTime").isNotNull() & F.col("ExitTime").isNotNull() & (F.col("ExitTime") > F.col("EntryTime")))
    stays = attach_lot(closed, t.parking_spot, extra=("SpotType",)).select(
        "EventID", "LotID", "SpotType", "DriverID", "EntryTime", F.hour("EntryTime").alias("hour"), iso_weekday("EntryTime").alias("weekday"),
        F.log(seconds_between("EntryTime", "ExitTime") / 60.0).alias("y"), (F.pmod(F.xxhash64("EventID"), F.lit(5)) == 0).alias("held"))
    stays.where(F.col("EntryTime") < ts_lit(split)).drop("EntryTime").write.parquet(f"{out}/training")
    training = spark.read.parquet(f"{out}/training")
    overall = training.agg(F.percentile_approx("y", 0.5, 10_000)).first()[0] or 0.0
    training = training.withColumn("y", F.col("y") - F.lit(overall))

    left, chosen, rest = list(_DURATION_FEATURES), [], training
    error = rest.where("held").agg(F.avg(F.abs("y"))).first()[0] or 0.0
    while left:
        effects = _median_effects(rest.where(~F.col("held")), left)
        judged = _per_feature(rest.where("held"), left).join(effects, ["name", "value"], "left")
        errors = judged.groupBy("name").agg(F.avg(F.abs(F.col("y") - F.coalesce("effect", F.lit(0.0)))).alias("error")).collect()
        best = min(errors, key=lambda r: (r.error, r.name), default=None)
        if best is None or best.error >= error * (1 - min_gain):
            break
        error = best.error
        left.remove(best.name)
        chosen.append(best.name)
        _median_effects(rest, [best.name]).write.parquet(f"{out}/effects/step={len(chosen)}")
        rest = _less_effect(rest, spark.read.parquet(f"{out}/effects/step={len(chosen)}"), best.name)
    spark.createDataFrame([(overall, ",".join(chosen))], "overall double, features string").write.parquet(f"{out}/model")

    # Taking all effects off zero leaves minus their sum.
    test = stays.where(F.col("EntryTime") >= ts_lit(split)).withColumn("y", F.lit(-overall))
    for k, name in enumerate(chosen, 1):
        test = _less_effect(test, spark.read.parquet(f"{out}/effects/step={k}"), name)
    return test.select("EventID", F.exp(-F.col("y")).alias("predicted_minutes"))


def lot_demand_forecast(spark: SparkSession, source: "str | Tables", train_end: str = "2025-12-01 00:00:00",
                        horizon_end: str = "2025-12-31 23:00:00", recent_days: int = 28,
                        model_dir: str | None = None) -> DataFrame:
    """Expected arrivals per lot and clock hour from ``train_end`` to ``horizon_end``.

    A multiplicative model on counts: the lot's mean hourly arrivals, times
    the weekday-hour profile of all lots relative to the overall mean, times
    the level of the last ``recent_days`` relative to the overall mean. Only
    grouped counts are needed; hours without arrivals enter through the
    calendar counts. The fitted factors are stored under ``model_dir``.
    """
    t = open_tables(spark, source)
    out = _model_dir(spark, model_dir, "lot_demand")
    end = ts_lit(train_end)
    arr = attach_lot(t.parking_event.where(F.col("EntryTime").isNotNull()), t.parking_spot) \
        .where(F.col("EntryTime") < end).select("LotID", hour_start("EntryTime").alias("h"))
    start = arr.select(F.min("h")).first()[0]
    lots = t.parking_spot.select("LotID").distinct()
    n_lots = lots.count()
    cal = arr.sparkSession.range(1).select(F.explode(F.sequence(ts_lit(start), end - F.expr("INTERVAL 1 HOUR"),
                                                                F.expr("INTERVAL 1 HOUR"))).alias("h"))
    cal = cal.select("h", iso_weekday("h").alias("wd"), F.hour("h").alias("hr"))
    hours_per_slot = cal.groupBy("wd", "hr").agg(F.count(F.lit(1)).alias("slot_hours"))
    n_hours = cal.count()
    recent_from = end - F.make_dt_interval(F.lit(recent_days))
    totals = arr.agg(F.count(F.lit(1)).alias("all"), F.count_if(F.col("h") >= recent_from).alias("recent"))
    counts = totals.first()
    am = counts["all"] / (n_hours * n_lots)
    rm = counts["recent"] / float(recent_days * 24 * n_lots)
    lot_mean = lots.join(arr.groupBy("LotID").agg(F.count(F.lit(1)).alias("n")), "LotID", "left") \
        .select("LotID", (F.coalesce("n", F.lit(0)) / n_hours).alias("lot_mean"))
    profile = hours_per_slot.join(
        arr.groupBy(iso_weekday("h").alias("wd"), F.hour("h").alias("hr")).agg(F.count(F.lit(1)).alias("n")),
        ["wd", "hr"], "left").select("wd", "hr", (F.coalesce("n", F.lit(0)) / (F.col("slot_hours") * n_lots)
                                                  ).alias("slot_mean"))
    lot_mean.write.parquet(f"{out}/lot_factors")
    profile.write.parquet(f"{out}/slot_factors")
    scale = 0.0 if not am else (rm / am) / am
    horizon = spark.read.parquet(f"{out}/lot_factors").select(
        "LotID", "lot_mean", F.explode(F.sequence(end, ts_lit(horizon_end), F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    horizon = horizon.withColumn("wd", iso_weekday("hour_start")).withColumn("hr", F.hour("hour_start"))
    fc = horizon.join(F.broadcast(spark.read.parquet(f"{out}/slot_factors")), ["wd", "hr"], "left")  # 168 rows
    return fc.select("LotID", "hour_start", (F.col("lot_mean") * F.coalesce("slot_mean", F.lit(0.0))
                                             * F.lit(scale)).alias("expected_arrivals"))


def spot_profiles(t: Tables) -> DataFrame:
    """Per spot, 24 hourly vacant shares (missing hours take the spot's overall share)."""
    r = counted(t.availability_record).select(
        "SpotID", F.hour("RecordTimestamp").alias("hr"), (F.col("AvailabilityStatus") == "Vacant").cast("int").alias("v"))
    per = r.groupBy("SpotID").pivot("hr", list(range(24))).agg(F.avg("v"))
    overall = r.groupBy("SpotID").agg(F.avg("v").alias("overall"))
    per = per.join(overall, "SpotID")
    return per.select("SpotID", *[F.coalesce(F.col(str(h)), F.col("overall")).alias(f"h{h:02d}") for h in range(24)])


# Centres that move less than this have settled: sums that arrive in another order differ by less,
# and a spot that changes its cluster moves them by more.
SETTLED = 1e-10


def spot_usage_clusters(spark: SparkSession, source: "str | Tables", k: int = 4, restarts: int = 10,
                        seed: int = 17, model_dir: str | None = None) -> DataFrame:
    """Spots grouped into ``k`` usage patterns by k-means on their hourly vacancy profiles.

    Spark ML k-means runs to convergence from ``restarts`` seeds; the
    lowest-cost model is stored under ``model_dir`` and assigns clusters.
    """
    t = open_tables(spark, source)
    out = _model_dir(spark, model_dir, "usage_clusters")
    cols = [f"h{h:02d}" for h in range(24)]
    feats = VectorAssembler(inputCols=cols, outputCol="features").transform(spot_profiles(t)) \
        .select("SpotID", "features")
    feats.write.parquet(f"{out}/profiles")
    feats = spark.read.parquet(f"{out}/profiles")
    best = None
    for i in range(restarts):
        most = 200
        while (model := KMeans(k=k, seed=seed + i, maxIter=most, tol=SETTLED, initMode="k-means||").fit(feats)).summary.numIter >= most:
            most *= 4
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, model)
    model = best[1]
    model.write().overwrite().save(f"{out}/kmeans")
    return model.transform(feats).select("SpotID", F.col("prediction").cast("int").alias("cluster"))


def _rarity(hits: Column, rows: Column, own_hits: Column, own_rows: Column, total: Row) -> Column:
    """How rare hits are among a spot's other rows, in powers of ten.

    ``own_hits`` and ``own_rows`` are those of the finding itself and are left out. All other rows of the table
    (``total.hits``, ``total.rows``) count as two rows more, for spots that have few.
    """
    elsewhere = (F.lit(float(total.hits or 0)) - own_hits + 0.5) / (F.lit(float(total.rows or 0)) - own_rows + 1.0)
    share = (hits - own_hits + 2 * elsewhere) / (rows - own_rows + 2)
    return -F.log10(F.least(share, F.lit(1.0)))


def reading_anomalies(spark: SparkSession, source: "str | Tables", rare_run: float = 4.0, rare_reading: float = 2.0,
                      fee_z: float = 4.0, min_score: float = 1.0) -> DataFrame:
    """Anomaly scores for readings and stays, one row per finding with a score of ``min_score`` or more.

    * ``stuck_sensor``: a run of readings with one status that is too long for how often the spot's
      status stays the same from one of its other readings to the next; score 1 for a chance of 1 in
      10 ** ``rare_run``. The number of readings counts, not the time between them.
    * ``phantom_occupancy``: an 'Occupied' reading outside every stay of the spot (entry <= reading <=
      exit, or still open), at a spot where that is rare; score 1 for a share of 1 in 10 ** ``rare_reading``.
    * ``unusual_fee``: a stay whose fee lies more than ``fee_z`` standard
      deviations from its lot's mean fee; score = |z| / ``fee_z``.

    Columns: kind, SpotID, EventID (stays only), at, score, detail.
    """
    t = open_tables(spark, source)
    out = fresh_path(spark, "anomalies")

    def with_rates(rows: DataFrame, hits: Column, n: Column) -> tuple[DataFrame, Row]:
        per_spot = rows.groupBy("SpotID").agg(F.sum(hits).alias("hits"), F.sum(n).alias("rows"))
        total = per_spot.agg(F.sum("hits").alias("hits"), F.sum("rows").alias("rows")).first()
        return rows.join(bounded_broadcast(per_spot, MAX_BROADCAST_SPOTS, counted=t.parking_spot), "SpotID"), total

    runs_of(t.availability_record).write.parquet(f"{out}/runs")
    # The steps of a run without a change, out of all steps from one reading to the next; the last reading's counts as half.
    steps = F.col("readings") - 1
    runs, total = with_rates(spark.read.parquet(f"{out}/runs"), steps, F.col("readings") - 0.5)
    stuck = runs.select(
        F.lit("stuck_sensor").alias("kind"), "SpotID", F.lit(None).cast("bigint").alias("EventID"), F.col("run_start").alias("at"),
        (steps * _rarity(F.col("hits"), F.col("rows"), steps, steps, total) / F.lit(rare_run)).alias("score"),
        F.concat(F.lit("status "), "status", F.lit(" in "), F.col("readings").cast("string"), F.lit(" readings on end")).alias("detail"))

    occupied = t.availability_record.where(F.col("AvailabilityStatus") == "Occupied").select("SpotID", "RecordTimestamp")
    flag_stabbed(occupied, "SpotID", "RecordTimestamp", "RecordTimestamp",
                 t.parking_event, "SpotID", "EntryTime", "ExitTime", out="covered").write.parquet(f"{out}/occupied")
    one = F.lit(1)
    readings, total = with_rates(spark.read.parquet(f"{out}/occupied"), (~F.col("covered")).cast("int"), one)
    phantom = readings.where(~F.col("covered")).select(
        F.lit("phantom_occupancy").alias("kind"), "SpotID", F.lit(None).cast("bigint").alias("EventID"), F.col("RecordTimestamp").alias("at"),
        (_rarity(F.col("hits"), F.col("rows"), one, one, total) / F.lit(rare_reading)).alias("score"),
        F.lit("occupied reading outside any recorded stay").alias("detail"))

    paid = attach_lot(t.parking_event.where(F.col("FeeCharged").isNotNull()), t.parking_spot) \
        .withColumn("fee", F.col("FeeCharged").cast("double"))
    stats = paid.groupBy("LotID").agg(F.avg("fee").alias("mu"), F.stddev_pop("fee").alias("sd"))
    stats = bounded_broadcast(stats, MAX_BROADCAST_DIM, counted=t.parking_spot.select("LotID").distinct())
    z = (F.col("fee") - F.col("mu")) / F.col("sd")
    fees = paid.join(stats, "LotID").where((F.col("sd") > 0) & (F.abs(z) > F.lit(fee_z))).select(
        F.lit("unusual_fee").alias("kind"), "SpotID", "EventID", F.col("EntryTime").alias("at"),
        (F.abs(z) / F.lit(fee_z)).alias("score"),
        F.concat(F.lit("fee "), F.col("FeeCharged").cast("string"), F.lit(" vs lot mean "),
                 F.format_number("mu", 2)).alias("detail"))
    return stuck.unionByName(phantom).unionByName(fees).where((F.col("score") > 0) & (F.col("score") >= min_score))
