"""The laws of the booking plan, checked on a busy lot; all bookings are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from curbside.plans import bookings
from curbside.sources.tables import STORED_TABLES, Tables

START = dt.datetime(2025, 3, 1)


def overlap(a, b):
    return a[0] < b[1] and b[0] < a[1]


def check_plan(rows, reservations, spots):
    """``reservations``: {id: (spot, start, end)} of those that take part; ``spots``: {spot: (lot, type)}."""
    assert sorted(r.ReservationID for r in rows) == sorted(reservations)
    kept, plan = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: r.ReservationID):
        spot, *period = reservations[r.ReservationID]
        assert r.SpotID == spot
        assert r.kept == (not any(overlap(period, k) for k in kept[spot])), r
        if r.kept:
            kept[spot].append(period)
            assert r.planned_spot == spot
        if r.planned_spot is not None:
            assert spots[r.planned_spot] == spots[spot]
            assert not any(overlap(period, k) for k in plan[r.planned_spot]), r
            plan[r.planned_spot].append(period)
    for r in rows:
        if r.planned_spot is None:
            spot, *period = reservations[r.ReservationID]
            assert all(any(overlap(period, k) for k in plan[s]) for s in spots if spots[s] == spots[spot]), r


@pytest.mark.parametrize("batch, pairs", [(10_000, 10**8), (7, 0)])
def test_both_laws_hold_on_a_busy_lot(spark, monkeypatch, batch, pairs):
    monkeypatch.setattr(bookings, "SPOT_BATCH", batch)
    monkeypatch.setattr(bookings, "MAX_PAIRS", pairs)
    monkeypatch.setattr(bookings, "RANDOM_TRIES", 2)
    pick = random.Random(8)
    spots = {s: (1 + s % 2, None if s % 3 == 0 else "Compact") for s in range(1, 13)}
    rows = []
    for i in range(1, 301):
        start = START + dt.timedelta(minutes=30 * pick.randrange(300))
        end = start + dt.timedelta(minutes=30 * pick.randrange(-1, 12))
        rows.append((i, start, None if i % 50 == 0 else end, "Active" if i % 9 else "active", 1, 7 if i % 3 else pick.randrange(1, 15)))
    rows += [(1000 + k, *rows[4][1:]) for k in range(20)]
    tables = Tables.of(spark, reservation=spark.createDataFrame(rows, STORED_TABLES["reservation"].schema),
                       parking_spot=spark.createDataFrame([(s, kind, None, lot) for s, (lot, kind) in spots.items()], STORED_TABLES["parking_spot"].schema))
    taking_part = {r[0]: (r[5], r[1], r[2]) for r in rows if r[3] == "Active" and r[2] and r[2] > r[1] and r[5] in spots}
    plan = bookings.resolve_double_bookings(spark, tables).collect()
    check_plan(plan, taking_part, spots)
    assert {r.planned_spot is None for r in plan} == {True, False}


def test_odd_tables(spark, data_root):
    t = Tables.at(spark, f"{data_root}/odd")
    spots = {r.SpotID: (r.LotID, r.SpotType) for r in t.parking_spot.collect()}
    live = {r.ReservationID: (r.SpotID, r.StartTime, r.EndTime) for r in t.reservation.where("Status = 'Active' AND EndTime > StartTime").collect() if r.SpotID in spots}
    check_plan(bookings.resolve_double_bookings(spark, t).collect(), live, spots)
    assert bookings.resolve_double_bookings(spark, Tables.of(spark, reservation=t.reservation.limit(0), parking_spot=t.parking_spot)).isEmpty()
