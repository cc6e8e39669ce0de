"""Loads that change seven tables at once: stops midway, additions and restarts. All feeds are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from curbside.plans import load
from curbside.sources.tables import FEED_SCHEMA, LOAD_ORDER, STORED_TABLES, Tables
from tests.conftest import same_rows
from tests.test_golden import GOLDEN


class Stopped(Exception):
    pass


@pytest.fixture()
def stop_at(monkeypatch):
    """Make loads stop before they write a table; None lets them pass again."""
    finish = load._Loader.finish

    def set_stop(table):
        def stopping(self, name, *rest):
            if name == table:
                raise Stopped
            finish(self, name, *rest)

        monkeypatch.setattr(load._Loader, "finish", stopping)

    return set_stop


def contents(tables):
    return {n: sorted(map(str, tables[n].collect())) for n in LOAD_ORDER}


def delivery(spark, rows):
    return Tables.of(spark, parking_feed=spark.createDataFrame(rows, FEED_SCHEMA))


SECOND = [
    (1, "2024-03-02 08:00:00", "7", "North", "Standard", "Vacant", "Staff", "Active", "2024-03-02 08:00:00", "2024-03-02 10:00:00", "1"),
    (2, "2024-03-02 09:00:00", "9", "West", "Compact", "Vacant", "Guest", None, None, None, None),
    (3, "2024-03-01 08:00:00.2", "7.0", "West", "Compact", "Vacant", "Fleet", None, "18", None, None),
    (4, "2024-03-02 09:00:00", "ten", "x" * 51, "Compact", "Vacant", None, "1", None, None, None),
]


def test_a_stopped_reload_leaves_the_old_store_whole(spark, scratch, stop_at):
    load.refresh_from_feed(spark, delivery(spark, GOLDEN), store_dir=scratch)
    before = contents(load.stored_tables(spark, scratch))
    for table in ("driver", "availability_record"):
        stop_at(table)
        with pytest.raises(Stopped):
            load.refresh_from_feed(spark, delivery(spark, SECOND), store_dir=scratch)
        assert contents(load.stored_tables(spark, scratch)) == before
    stop_at(None)
    load.refresh_from_feed(spark, delivery(spark, SECOND), store_dir=scratch)
    assert {r.Zone for r in load.stored_tables(spark, scratch).parking_lot.collect()} == {"North", "West"}


def test_deliveries_are_added_once_with_a_stop_between(spark, scratch, stop_at):
    load.refresh_from_feed(spark, delivery(spark, GOLDEN), store_dir=scratch)
    before = contents(load.stored_tables(spark, scratch))
    stop_at("parking_event")
    with pytest.raises(Stopped):
        load.add_feed_to_store(spark, delivery(spark, SECOND), store_dir=scratch)
    assert contents(load.stored_tables(spark, scratch)) == before
    stop_at(None)
    report = {r[0]: tuple(r[1:]) for r in load.add_feed_to_store(spark, delivery(spark, SECOND), store_dir=scratch).collect()}
    assert report == {
        "ParkingLot": (1, 1, 1, 3),            # West is new; the name of 51 characters is not loaded
        "Driver": (2, 2, 0, 4),                # Fleet and the missing category are new
        "ParkingSpot": (1, 2, 1, 4),           # 7 and 7.0 are one stored spot; ten is no number
        "Sensor": (1, 2, 1, 4),
        "Reservation": (1, 0, 1, 6),
        "ParkingEvent": (1, 0, 1, 6),
        "AvailabilityRecord": (2, 1, 1, 6),    # the reading at 08:00:00.2 rounds to a stored one
    }
    t = load.stored_tables(spark, scratch)
    assert {r.LotID: r.Zone for r in t.parking_lot.collect()} == {1: "North", 2: "East", 3: "West"}
    assert {r.UserType: r.DriverID for r in t.driver.collect()} == {"Staff": 1, "Guest": 2, "Fleet": 3, None: 4}
    assert t.parking_event.agg(F.max("EventID")).first()[0] == 6
    after = contents(t)
    assert all(set(before[n]) <= set(after[n]) for n in LOAD_ORDER)
    again = load.add_feed_to_store(spark, delivery(spark, SECOND), store_dir=scratch)
    assert {r[0]: tuple(r[1:]) for r in again.collect()} == report and contents(load.stored_tables(spark, scratch)) == after


def test_adding_to_empty_tables_equals_a_reload(spark, small, scratch):
    empty = {n: spark.createDataFrame([], STORED_TABLES[n].schema) for n in LOAD_ORDER}
    feed = Tables.at(spark, small).parking_feed
    source = Tables.of(spark, parking_feed=feed, **empty)
    added = load.add_feed_to_store(spark, source, store_dir=os.path.join(scratch, "a")).collect()
    loaded = load.refresh_from_feed(spark, small, store_dir=os.path.join(scratch, "b")).collect()
    assert [(r.table_name, r.inserted, r.present, r.skipped, r.total) for r in added] == [(r.table_name, r.loaded, 0, r.skipped, r.loaded) for r in loaded]
    one, two = load.stored_tables(spark, os.path.join(scratch, "a"), source), load.stored_tables(spark, os.path.join(scratch, "b"))
    for n in LOAD_ORDER:
        assert same_rows([tuple(r) for r in one[n].collect()], [tuple(r) for r in two[n].collect()]), n


def test_staging_report_adds_up(spark, small, scratch):
    rows = load.reload_through_staging(spark, small, store_dir=scratch).collect()
    assert all(r.staged == r.repeats + r.loaded + r.skipped for r in rows)
    assert {r.table_name for r in rows if r.repeats} <= {"ParkingSpot", "Sensor", "AvailabilityRecord"} and rows[2].repeats > 0
    skipped = load.skipped_rows(spark, scratch, "parking_event")
    assert skipped.count() == rows[5].skipped and skipped.where("reject_reason IS NULL").isEmpty()
