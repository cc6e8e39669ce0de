"""Models meet their held-out acceptance rules on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from curbside.plans import models
from curbside.sources.tables import STORED_TABLES, Tables


@pytest.fixture(scope="module")
def mid(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def duck(mid):
    con = duckdb.connect()
    for t in ["parking_spot", "parking_event", "availability_record", "driver"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{mid}/{t}.parquet')")
    return con


def test_availability_forecast_beats_spot_share(spark, mid, duck, scratch):
    fc = models.availability_forecast(spark, mid, model_dir=scratch).toPandas()
    spots = duck.execute("SELECT count(*) FROM parking_spot").fetchall()[0][0]
    assert len(fc) == spots * 168 and fc.p_vacant.between(0, 1).all()
    duck.register("fc", fc)
    row = duck.execute("""
      WITH r AS (SELECT SpotID, isodow(RecordTimestamp) wd, hour(RecordTimestamp) h,
                        (AvailabilityStatus = 'Vacant')::INT y, RecordTimestamp < TIMESTAMP '2025-11-01' tr
                 FROM availability_record WHERE AvailabilityStatus IN ('Vacant', 'Occupied')),
      s AS (SELECT SpotID, avg(y) p FROM r WHERE tr GROUP BY 1), g AS (SELECT avg(y) g FROM r WHERE tr)
      SELECT avg(-(y * ln(least(greatest(fc.p_vacant, 0.001), 0.999)) + (1 - y) * ln(1 - least(greatest(fc.p_vacant, 0.001), 0.999)))),
             avg(-(y * ln(least(greatest(coalesce(s.p, g.g), 0.001), 0.999)) + (1 - y) * ln(1 - least(greatest(coalesce(s.p, g.g), 0.001), 0.999))))
      FROM r JOIN fc ON fc.SpotID = r.SpotID AND fc.iso_weekday = r.wd AND fc.hour = r.h
      LEFT JOIN s ON s.SpotID = r.SpotID, g WHERE NOT r.tr""").fetchall()[0]
    assert row[0] <= 0.99 * row[1]


def test_lot_demand_forecast_beats_slot_means(spark, mid, duck, scratch):
    fc = models.lot_demand_forecast(spark, mid, model_dir=scratch).toPandas()
    assert (fc.expected_arrivals >= 0).all()
    duck.register("fc", fc)
    dev = duck.execute("""
      WITH hrs AS (SELECT unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-12-31 23:00:00', INTERVAL 1 HOUR)) hs),
      c AS (SELECT s.LotID, date_trunc('hour', EntryTime) hs, count(*) n FROM parking_event e JOIN parking_spot s USING (SpotID)
            WHERE EntryTime IS NOT NULL GROUP BY 1, 2),
      grid AS (SELECT l.LotID, h.hs, isodow(h.hs) wd, hour(h.hs) hr, coalesce(c.n, 0) y
               FROM (SELECT DISTINCT LotID FROM parking_spot) l CROSS JOIN hrs h LEFT JOIN c USING (LotID, hs)),
      base AS (SELECT LotID, wd, hr, avg(y) mu FROM grid WHERE hs < TIMESTAMP '2025-12-01' GROUP BY ALL),
      t AS (SELECT g.y, greatest(fc.expected_arrivals, 1e-9) m1, greatest(b.mu, 1e-9) m0
            FROM grid g JOIN fc ON fc.LotID = g.LotID AND fc.hour_start = g.hs
            JOIN base b ON b.LotID = g.LotID AND b.wd = g.wd AND b.hr = g.hr)
      SELECT avg(CASE WHEN y = 0 THEN 2 * m1 ELSE 2 * (y * ln(y / m1) - (y - m1)) END),
             avg(CASE WHEN y = 0 THEN 2 * m0 ELSE 2 * (y * ln(y / m0) - (y - m0)) END), count(*) FROM t""").fetchall()[0]
    lots = duck.execute("SELECT count(DISTINCT LotID) FROM parking_spot").fetchall()[0][0]
    assert dev[2] == lots * 31 * 24 == len(fc)
    assert dev[0] <= 0.98 * dev[1]


def test_spot_usage_clusters_are_a_fixed_point(spark, mid, scratch):
    from curbside.plans.models import spot_profiles
    from curbside.sources.tables import Tables
    prof = spot_profiles(Tables.at(spark, mid)).toPandas().set_index("SpotID")
    labels = models.spot_usage_clusters(spark, mid, model_dir=scratch).toPandas().set_index("SpotID")["cluster"]
    x = prof.loc[labels.index].to_numpy()
    ids = sorted(set(labels))
    assert set(ids) <= {0, 1, 2, 3}
    centres = {c: x[labels.to_numpy() == c].mean(axis=0) for c in ids}
    for row, c in zip(x, labels.to_numpy()):
        d = {k: float(np.sum((row - v) ** 2)) for k, v in centres.items()}
        assert d[c] <= min(d.values()) + 1e-9


def test_stay_duration_model_predicts_every_test_stay(spark, mid, duck, scratch):
    got = models.stay_duration_model(spark, mid, model_dir=scratch).toPandas()
    n = duck.execute("""SELECT count(*) FROM parking_event e JOIN parking_spot s USING (SpotID)
        WHERE EntryTime >= TIMESTAMP '2025-11-01' AND ExitTime > EntryTime""").fetchall()[0][0]
    assert len(got) == n and got.EventID.is_unique and (got.predicted_minutes > 0).all()
    assert all(math.isfinite(v) for v in got.predicted_minutes)


def test_reading_anomalies_kinds(spark, mid):
    got = models.reading_anomalies(spark, mid)
    kinds = {r.kind for r in got.select("kind").distinct().collect()}
    assert kinds <= {"stuck_sensor", "phantom_occupancy", "unusual_fee"} and kinds
    assert got.where("score <= 0").count() == 0


def test_reading_anomalies_find_planted_cases(spark):
    import datetime as dt
    from decimal import Decimal
    from curbside.sources.tables import Tables
    t0 = dt.datetime(2025, 5, 1)
    # Made-up readings: spot 1 reads Occupied for four days (stuck); spot 2 alternates.
    reads = [(1, t0 + dt.timedelta(hours=6 * i), "Occupied") for i in range(17)]
    reads += [(2, t0 + dt.timedelta(hours=i), "Occupied" if i % 2 else "Vacant") for i in range(12)]
    # Made-up stays: spot 2 is covered from 00:30 to 05:30, so its Occupied readings at 07:00,
    # 09:00 and 11:00 are phantom; spot 3 has thirty 10.00 fees and one of 1000.00.
    stays = [(1, t0 + dt.timedelta(minutes=30), t0 + dt.timedelta(hours=5, minutes=30), Decimal("10.00"), 1, 2)]
    stays += [(100 + i, t0 + dt.timedelta(days=i), t0 + dt.timedelta(days=i, hours=1), Decimal("10.00"), 1, 3)
              for i in range(30)]
    stays += [(999, t0, t0 + dt.timedelta(hours=1), Decimal("1000.00"), 1, 3)]
    t = Tables.of(
        spark,
        availability_record=spark.createDataFrame(reads, "SpotID bigint, RecordTimestamp timestamp_ntz, AvailabilityStatus string"),
        parking_event=spark.createDataFrame(stays, "EventID bigint, EntryTime timestamp_ntz, ExitTime timestamp_ntz, "
                                                   "FeeCharged decimal(10,2), DriverID bigint, SpotID bigint"),
        parking_spot=spark.createDataFrame([(1, "Standard", None, 1), (2, "Standard", None, 1), (3, "Standard", None, 1)],
                                           "SpotID bigint, SpotType string, Status string, LotID bigint"))
    assert {(r.kind, r.SpotID) for r in models.reading_anomalies(spark, t).collect()} == {("stuck_sensor", 1), ("unusual_fee", 3)}
    got = models.reading_anomalies(spark, t, min_score=0).collect()
    stuck = [(r.SpotID, r.at) for r in got if r.kind == "stuck_sensor"]
    phantom = sorted(r.at.hour for r in got if r.kind == "phantom_occupancy" and r.SpotID == 2)
    fees = [r.EventID for r in got if r.kind == "unusual_fee"]
    assert stuck == [(1, t0)]
    assert phantom == [7, 9, 11]
    assert fees == [999]


def test_ordinary_readings_are_rarely_flagged_and_planted_ones_come_first(spark, mid):
    """The given readings, and made-up ones: a sensor that stopped changing, and a spot whose stays explain all readings but one."""
    t = Tables.at(spark, mid)
    top = t.availability_record.agg(F.max("SpotID")).first()[0]
    stuck, seen = top + 1, top + 2
    t0 = dt.datetime(2025, 5, 1)
    reads = [(stuck, t0 + dt.timedelta(hours=i), "Vacant" if i % 3 and i < 60 else "Occupied") for i in range(110)]
    reads += [(seen, t0 + dt.timedelta(hours=i), "Occupied" if i % 2 else "Vacant") for i in range(600)]
    stays = [(10**9 + i, t0 + dt.timedelta(hours=i - 0.5), t0 + dt.timedelta(hours=i + 0.5), None, 1, seen) for i in range(600) if i % 2 and i != 301]
    stays.append((10**9 + 601, t0, t0 + dt.timedelta(hours=110), None, 1, stuck))
    planted = Tables.of(spark, parking_spot=t.parking_spot,
                        availability_record=t.availability_record.unionAll(spark.createDataFrame(reads, STORED_TABLES["availability_record"].schema)),
                        parking_event=t.parking_event.unionAll(spark.createDataFrame(stays, STORED_TABLES["parking_event"].schema)))
    got = models.reading_anomalies(spark, planted).collect()
    first = {kind: max((r for r in got if r.kind == kind), key=lambda r: r.score) for kind in ("stuck_sensor", "phantom_occupancy")}
    assert (first["stuck_sensor"].SpotID, first["stuck_sensor"].at) == (stuck, t0 + dt.timedelta(hours=60))
    assert (first["phantom_occupancy"].SpotID, first["phantom_occupancy"].at) == (seen, t0 + dt.timedelta(hours=301))
    ordinary = [r for r in got if r.SpotID not in (stuck, seen) and r.kind != "unusual_fee"]
    assert len(ordinary) <= 0.001 * t.availability_record.count()


DURATION_ERRORS = """
  WITH e AS (SELECT EventID, LotID, SpotType, DriverID, hour(EntryTime) AS hr, isodow(EntryTime) AS wd, EntryTime < TIMESTAMP '2025-11-01' AS tr,
                    ln(date_diff('microsecond', EntryTime, ExitTime) / 6e7) AS y FROM events JOIN parking_spot USING (SpotID) WHERE ExitTime > EntryTime),
  p AS (SELECT e.*, median(y) FILTER (tr) OVER () AS m0, median(y) FILTER (tr) OVER (PARTITION BY LotID) AS m1,
               median(y) FILTER (tr) OVER (PARTITION BY SpotType) AS m2, median(y) FILTER (tr) OVER (PARTITION BY DriverID) AS m3,
               median(y) FILTER (tr) OVER (PARTITION BY hr) AS m4, median(y) FILTER (tr) OVER (PARTITION BY wd) AS m5 FROM e)
  SELECT avg(abs(ln(predicted_minutes) - y)),
         least(avg(abs(y - m0)), avg(abs(y - coalesce(m1, m0))), avg(abs(y - coalesce(m2, m0))), avg(abs(y - coalesce(m3, m0))), avg(abs(y - coalesce(m4, m0))), avg(abs(y - coalesce(m5, m0))))
  FROM p JOIN got USING (EventID) WHERE NOT tr"""


@pytest.mark.parametrize("feature", ["nothing", "SpotType", "weekday"])
def test_stay_duration_model_follows_each_feature(spark, mid, duck, feature):
    """As good as the best median by one feature, on the given stays and on stays whose length is made to follow one."""
    length = {"nothing": "ExitTime", "SpotType": "EntryTime + to_minutes(20 * (1 + length(coalesce(SpotType, ''))))",
              "weekday": "EntryTime + to_minutes(30 * isodow(EntryTime))"}[feature]
    duck.execute(f"""CREATE OR REPLACE TABLE events AS SELECT EventID, EntryTime, {length} AS ExitTime, FeeCharged, DriverID, e.SpotID
                     FROM parking_event e JOIN parking_spot s USING (SpotID) WHERE EntryTime IS NOT NULL AND ExitTime > EntryTime""")
    folder = tempfile.mkdtemp(prefix="curbside-case-")
    duck.execute(f"COPY events TO '{folder}/events.parquet'")
    events = spark.read.schema(STORED_TABLES["parking_event"].schema).parquet(f"{folder}/events.parquet")
    source = Tables.of(spark, parking_event=events, parking_spot=Tables.at(spark, mid).parking_spot)
    duck.register("got", models.stay_duration_model(spark, source).toPandas())
    error, best = duck.execute(DURATION_ERRORS).fetchall()[0]
    assert error <= 1.02 * best + 1e-9
