"""What a stay should cost, learned from the fees of past stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.time import epoch_micros, seconds_between, ts_lit
from curbside.operators.joins import attach_lot, bounded_broadcast
from curbside.operators.keys import MAX_BROADCAST_DIM
from curbside.session import fresh_path
from curbside.sources.tables import Tables, open_tables

# Share of the past stays, the latest ones, that decide between the ways to estimate.
HELD_OUT = 0.2

_MODEL = "kind string, lot long, quarters long, value double"


def _fit(stays: DataFrame, path: str) -> DataFrame:
    """Median fees of ``stays``, written to ``path``: of all, and by lot per hour, per started quarter hour and for each length."""
    def medians(kind: str, value: str, lot: str, quarters: str) -> DataFrame:
        keyed = stays.select(F.expr(lot).cast("long").alias("lot"), F.expr(quarters).cast("long").alias("quarters"), F.expr(value).alias("value"))
        return keyed.groupBy("lot", "quarters").agg(F.median("value").alias("value")).select(F.lit(kind).alias("kind"), "lot", "quarters", "value")

    (medians("fee", "fee", "NULL", "NULL").unionAll(medians("hourly", "fee / hours", "LotID", "NULL"))
     .unionAll(medians("quarterly", "fee / quarters", "LotID", "NULL")).unionAll(medians("lot_length", "fee", "LotID", "quarters"))
     .write.parquet(path))
    return stays.sparkSession.read.schema(_MODEL).parquet(path)


def _with_estimates(stays: DataFrame, model: DataFrame) -> DataFrame:
    """``stays`` with ``estimates``, one for each way; a way that knows nothing of a stay takes over the one before."""
    for kind, keys in {"hourly": {"lot": "LotID"}, "quarterly": {"lot": "LotID"}, "lot_length": {"lot": "LotID", "quarters": "quarters"}}.items():
        part = model.where(F.col("kind") == kind).select(*[F.col(k).alias(c) for k, c in keys.items()], F.col("value").alias(kind))
        stays = stays.join(bounded_broadcast(part, MAX_BROADCAST_DIM), list(keys.values()), "left")
    overall = model.where(F.col("kind") == "fee").select("value").first()
    fee = F.lit(overall[0] if overall else None).cast("double")
    hourly = F.coalesce(F.col("hourly") * F.col("hours"), fee)
    quarterly = F.coalesce(F.col("quarterly") * F.col("quarters"), fee)
    return stays.withColumn("estimates", F.array(fee, hourly, quarterly, F.coalesce("lot_length", hourly), F.coalesce("lot_length", quarterly)))


def expected_fees(spark: SparkSession, source: "str | Tables", since: str = "2025-11-01 00:00:00", model_dir: str | None = None) -> DataFrame:
    """(EventID, expected_fee) of closed stays that enter from ``since`` on or have no fee.

    The estimate is a median of earlier fees: of all stays, or in the lot by the hour, by
    the started quarter hour, or of stays with as many of those. The way that
    was closest on the latest part of the earlier stays is used, by the ratio of
    estimate and fee. The medians are stored in ``model_dir``, or else in a new folder
    of the work folder. Without any earlier fee the estimates are NULL.
    """
    t = open_tables(spark, source)
    stays = attach_lot(t.parking_event.where(F.col("ExitTime") > F.col("EntryTime")), t.parking_spot)
    seconds = seconds_between("EntryTime", "ExitTime")
    stays = stays.select("EventID", "EntryTime", "LotID", F.col("FeeCharged").cast("double").alias("fee"),
                         (seconds / 3600).alias("hours"), F.ceil(seconds / 900).cast("long").alias("quarters"))
    past = stays.where((F.col("EntryTime") < ts_lit(since)) & (F.col("fee") > 0)).withColumn("at", epoch_micros("EntryTime"))
    out = model_dir or fresh_path(spark, "fee_model")

    split = past.agg(F.percentile_approx("at", 1 - HELD_OUT)).first()[0]
    way = 0
    if split is not None:
        earlier = _fit(past.where(F.col("at") < split), f"{out}/earlier")
        tried = _with_estimates(past.where(F.col("at") >= split), earlier).select("fee", F.posexplode("estimates").alias("way", "estimate"))
        errors = tried.groupBy("way").agg(F.avg(F.abs(F.ln("estimate") - F.ln("fee"))).alias("error")).where(F.col("error").isNotNull())
        best = errors.orderBy("error", "way").first()
        way = best["way"] if best else 0
    wanted = stays.where(F.col("fee").isNull() | (F.col("EntryTime") >= ts_lit(since)))
    return _with_estimates(wanted, _fit(past, f"{out}/medians")).select("EventID", F.col("estimates")[way].alias("expected_fee"))
