"""A six-row feed through normalization, reload and the five lookups, plus loader edge cases.

All feeds here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from curbside.plans import load, lookups, normalize
from curbside.sources.tables import FEED_COLUMNS, FEED_SCHEMA, Tables

GOLDEN = [
    (1, "2024-03-01 08:00:00", "7", "North", "Standard", "Occupied", "Staff", "Active", "2024-03-01 08:00:00", "2024-03-01 10:00:00", "1.005"),
    (2, "2024-03-01 09:00:00", "3", "East", "Compact", "Vacant", "Guest", "0", "2024-03-01 09:00:00", "2024-03-01 12:00:00", "2.675"),
    (3, "2024-03-01 08:00:00", "7", "East", "Standard", "Vacant", "Guest", "1", "2024-03-01 11:00:00", "2024-03-01 12:00:01", "4"),
    (4, None, "5", "North", "Oversized", "Occupied", "Staff", None, "2024-03-01 07:00:00", None, None),
    (5, "2024-03-01 10:00:00", "3", "East", "Compact", "Vacant", "Guest", "0", "2024-03-01 18:00:00", "2024-03-01 09:00:00", "0.004"),
    (6, "2024-03-01 11:00:00", "7", "North", "Standard", "Occupied", "Staff", "0", None, None, None),
]


def _feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


@pytest.fixture()
def golden_store(spark, scratch):
    store = os.path.join(scratch, "store")
    report = load.refresh_from_feed(spark, Tables.of(spark, parking_feed=_feed(spark, GOLDEN)), store_dir=store)
    return store, {r.table_name: (r.loaded, r.skipped) for r in report.collect()}


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_golden_tables(spark, golden_store):
    store, report = golden_store
    t = load.stored_tables(spark, store)
    assert _rows(t.parking_lot, "LotID") == [(1, "North"), (2, "East")]
    assert _rows(t.driver, "DriverID") == [(1, "Staff"), (2, "Guest")]
    assert _rows(t.parking_spot, "SpotID") == [(3, "Compact", "Vacant", 2), (5, "Oversized", "Occupied", 1),
                                               (7, "Standard", "Occupied", 1)]
    assert _rows(t.sensor, "SensorID") == [(1, 7), (2, 3), (3, 5)]
    res = _rows(t.reservation, "ReservationID")
    assert [r[0] for r in res] == [1, 2, 3, 4, 5] and [r[3] for r in res] == ["Active", "0", "1", "0", "0"]
    ev = _rows(t.parking_event, "EventID")
    assert [r[3] for r in ev] == [Decimal("1.01"), Decimal("2.68"), Decimal("4.00"), None, Decimal("0.00")]
    assert ev[3][2] is None
    assert t.availability_record.count() == 4 and report["AvailabilityRecord"] == (4, 0)


def test_golden_lookups(spark, golden_store):
    store, _ = golden_store
    t = load.stored_tables(spark, store)
    q1 = lookups.reservations_within(spark, t, "2024-03-01 08:00:00", "2024-03-01 12:00:00")
    assert sorted(r.ReservationID for r in q1.collect()) == [1, 2, 4]
    assert sorted(r.EventID for r in lookups.driver_history(spark, t, 1).collect()) == [1, 4]
    q3 = lookups.spot_reservations(spark, t, 7).collect()
    assert [(r.position, r.ReservationID) for r in q3] == [(1, 5), (2, 3), (3, 1)]
    assert sorted(r.SpotID for r in lookups.spots_without_active_reservation(spark, t).collect()) == [3, 5]
    assert [r.SpotID for r in lookups.occupied_reserved_spots(spark, t).collect()] == [7, 7, 7]


def test_golden_staging_counts(spark, scratch):
    counts = dict(normalize.normalize_feed(spark, Tables.of(spark, parking_feed=_feed(spark, GOLDEN)),
                                           staging_dir=os.path.join(scratch, "staging")).collect())
    assert counts == {"lots": 2, "drivers": 2, "spots": 4, "sensors": 3, "reservations": 5, "events": 5,
                      "availability": 5}


def _row(i, **kw):
    base = dict(zip(FEED_COLUMNS, ["2024-03-01 08:00:00", "1", "A", "Standard", "Vacant", "Staff", None, None, None, None]))
    base.update(kw)
    return tuple([i] + [base[c] for c in FEED_COLUMNS])


def _load(spark, scratch, rows, repair=False):
    store = os.path.join(scratch, "edge")
    report = load.refresh_from_feed(spark, Tables.of(spark, parking_feed=_feed(spark, rows)), store_dir=store,
                                    repair_hours=repair)
    return load.stored_tables(spark, store), {r.table_name: (r.loaded, r.skipped) for r in report.collect()}, store


def test_conversion_edge_cases(spark, scratch):
    rows = [
        _row(1, Entry_Time="18", Exit_Time="20"),                                   # bare hours: rejected
        _row(2, Entry_Time="2024", Exit_Time=None),                                 # year only: rejected
        _row(3, Entry_Time="2024-13-01 00:00:00"),                                  # impossible date: rejected
        _row(4, Entry_Time="2024-03-01 08:00:00", Payment_Amount="99999999.995"),  # overflows once rounded
        _row(5, Entry_Time="2024-03-01 08:00:00", Payment_Amount="12,50"),         # not a number
        _row(6, Entry_Time="2024-03-01 08:00:00", Payment_Amount="1e3"),
        _row(7, Parking_Spot_ID="20.0", Spot_Size="x" * 50),
        _row(8, Parking_Spot_ID="21", Spot_Size="y" * 51),
    ]
    t, report, store = _load(spark, scratch, rows)
    assert report["ParkingEvent"] == (1, 5)
    assert [r.FeeCharged for r in t.parking_event.collect()] == [Decimal("1000.00")]
    spots = {r.SpotID: r.SpotType for r in t.parking_spot.collect()}
    assert 20 in spots and 21 not in spots
    reasons = {r.reject_reason for r in load.skipped_rows(spark, store, "parking_event").collect()}
    assert any("EntryTime" in x for x in reasons) and any("FeeCharged" in x for x in reasons)


def test_same_second_readings_collide_on_the_key(spark, scratch):
    rows = [_row(1, Timestamp="2024-03-01 08:00:00.1"), _row(2, Timestamp="2024-03-01 08:00:00.2")]
    t, report, _ = _load(spark, scratch, rows)
    assert report["AvailabilityRecord"] == (1, 1)


def test_unique_zone_allows_many_nulls(spark, scratch):
    from curbside.plans.normalize import Staged

    def s(rows, schema):
        return spark.createDataFrame(rows, schema)

    staged = Staged(
        lots=s([("A", 1, 1), ("A", 2, 2), (None, 3, 3), (None, 4, 4)], "Zone string, LotID bigint, first_ord bigint"),
        drivers=s([("Staff", 1, 1)], "UserType string, DriverID bigint, first_ord bigint"),
        spots=s([("1", "Standard", "Vacant", 9, 1), ("1", "Standard", "Vacant", 1, 2), ("2", None, None, None, 3)],
                "SpotID string, SpotType string, Status string, LotID bigint, first_ord bigint"),
        sensors=s([("1", 1)], "SpotID string, first_ord bigint"),
        reservations=s([("2024-03-01 08:00:00", "2024-03-01 09:00:00", "0", 1, "99", 1),
                        ("2024-03-01 08:00:00", "2024-03-01 09:00:00", "0", 1, None, 2)],
                       "StartTime string, EndTime string, Status string, DriverID bigint, SpotID string, row_ord bigint"),
        events=s([], "EntryTime string, ExitTime string, FeeCharged string, DriverID bigint, SpotID string, row_ord bigint"),
        availability=s([("1", "2024-03-01 08:00:00", "Vacant", 1)],
                       "SpotID string, RecordTimestamp string, AvailabilityStatus string, row_ord bigint"))
    report = {r.table_name: (r.loaded, r.skipped) for r in load.load_staged(spark, staged, os.path.join(scratch, "s")).collect()}
    assert report["ParkingLot"] == (3, 1)
    # Spot 1's first row names an unknown lot, so the spot is lost and so are its children.
    assert report["ParkingSpot"] == (0, 2)
    assert report["Sensor"] == (0, 1) and report["AvailabilityRecord"] == (0, 1)
    # A reservation of an unknown spot is rejected; one without a spot is accepted.
    assert report["Reservation"] == (1, 1)


def test_hour_repair_moves_an_earlier_exit_to_the_next_day(spark, scratch):
    rows = [_row(1, Timestamp="2024-03-01 10:00:00", Entry_Time="18", Exit_Time="9")]
    t, report, _ = _load(spark, scratch, rows, repair=True)
    ev = t.parking_event.collect()[0]
    assert (ev.EntryTime, ev.ExitTime) == (dt.datetime(2024, 3, 1, 18), dt.datetime(2024, 3, 2, 9))
    got = normalize.repair_feed_hours(spark, Tables.of(spark, parking_feed=_feed(spark, rows))).collect()
    assert got[0].repaired_exit == dt.datetime(2024, 3, 2, 9)


def test_load_ignores_partitioning(spark, scratch):
    feed = _feed(spark, GOLDEN)
    a = load.refresh_from_feed(spark, Tables.of(spark, parking_feed=feed.repartition(5)), store_dir=os.path.join(scratch, "a"))
    b = load.refresh_from_feed(spark, Tables.of(spark, parking_feed=feed.coalesce(1)), store_dir=os.path.join(scratch, "b"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    one, two = (load.stored_tables(spark, os.path.join(scratch, s)) for s in "ab")
    for name in ("parking_spot", "reservation", "parking_event"):
        x, y = one[name], two[name]
        x, y = x.orderBy(F.col(x.columns[0])), y.orderBy(F.col(x.columns[0]))
        assert [tuple(r) for r in x.collect()] == [tuple(r) for r in y.collect()], name
