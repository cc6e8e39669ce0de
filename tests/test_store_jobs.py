"""Jobs that keep state: reruns, restarts after a stop, and incremental merges."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from curbside.functions.feed_text import MISSING_TOKENS
from curbside.plans import load, normalize, upkeep
from curbside.sources.tables import FEED_SCHEMA, LOAD_ORDER, STORED_TABLES, Tables
from tests.conftest import same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_append_readings_rerun_inserts_nothing_and_ignores_uncommitted(spark, small, scratch):
    first = upkeep.append_readings_from_feed(spark, small, store_dir=scratch)
    n = first.count()
    assert n > 0
    # A stopped run leaves a batch folder without its commit marker; it must be ignored.
    stale = os.path.join(scratch, "availability_record", "batch=99999999-deadbeef0000")
    first.limit(3).write.parquet(stale)
    os.remove(os.path.join(stale, "_SUCCESS"))
    assert upkeep.append_readings_from_feed(spark, small, store_dir=scratch).count() == 0
    rejects = spark.read.parquet(os.path.join(scratch, "rejects", "availability_record", "*"))
    assert set(r.reason for r in rejects.select("reason").distinct().collect()) <= {"no reading time", "unknown spot"}


def test_append_events_continue_numbering_and_skip_done_feed_rows(spark, small, scratch):
    t = Tables.at(spark, small)
    top = t.parking_event.agg(F.max("EventID")).first()[0]
    cut = t.parking_feed.agg(F.percentile_approx("row_ord", 0.5)).first()[0]
    head = Tables.of(spark, parking_feed=t.parking_feed.where(F.col("row_ord") <= cut),
                     parking_event=t.parking_event, parking_spot=t.parking_spot, driver=t.driver)
    a = upkeep.append_events_from_feed(spark, head, store_dir=scratch)
    b = upkeep.append_events_from_feed(spark, small, store_dir=scratch)
    c = upkeep.append_events_from_feed(spark, small, store_dir=scratch)
    ids = sorted(r.EventID for r in a.unionByName(b).collect())
    assert ids == list(range(top + 1, top + 1 + len(ids)))
    assert c.count() == 0
    whole = upkeep.append_events_from_feed(spark, small, store_dir=os.path.join(scratch, "other"))
    assert same_rows(_rows(a.unionByName(b)), _rows(whole))


def test_upsert_spot_status_second_run_changes_nothing(spark, small, scratch):
    first = upkeep.upsert_spot_status(spark, small, store_dir=scratch)
    assert first.where("changed").count() > 0
    second = upkeep.upsert_spot_status(spark, small, store_dir=scratch)
    assert second.where("changed").count() == 0
    assert same_rows(_rows(first.drop("changed")), _rows(second.drop("changed")))


def test_status_history_merges_incrementally(spark, small, scratch):
    t = Tables.at(spark, small)
    cut = t.availability_record.agg(F.percentile_approx("RecordTimestamp", 0.5)).first()[0]
    early = Tables.of(spark, availability_record=t.availability_record.where(F.col("RecordTimestamp") <= cut))
    upkeep.spot_status_history(spark, early, store_dir=scratch)
    merged = upkeep.spot_status_history(spark, small, store_dir=scratch)
    again = upkeep.spot_status_history(spark, small, store_dir=scratch)
    whole = upkeep.spot_status_history(spark, small, store_dir=os.path.join(scratch, "whole"))
    assert same_rows(_rows(merged), _rows(whole))
    assert same_rows(_rows(again), _rows(whole))
    per_spot = whole.groupBy("SpotID").agg(F.count_if("is_current").alias("c"))
    assert per_spot.where("c != 1").count() == 0


def test_status_history_takes_in_late_readings(spark, small, scratch):
    t = Tables.at(spark, small)
    on_time = Tables.of(spark, availability_record=t.availability_record.where(F.xxhash64("SpotID", "RecordTimestamp") % 50 != 0))
    before = _rows(upkeep.spot_status_history(spark, on_time, store_dir=scratch))
    merged = _rows(upkeep.spot_status_history(spark, small, store_dir=scratch))
    whole = _rows(upkeep.spot_status_history(spark, small, store_dir=os.path.join(scratch, "whole")))
    assert not same_rows(before, whole)
    assert same_rows(merged, whole)


def test_second_delivery_numbered_from_one_is_appended(spark, scratch):
    """Two made-up deliveries, both numbered from 1; the second has a spot number beyond the int range."""
    big = 3_000_000_000

    def delivered(hour, spot):
        rows = [(k, f"2025-01-01 {hour}:0{k}:00", str(spot), None, None, "Vacant", "Staff", None, f"2025-01-01 {hour}:0{k}:00", None, "1.50")
                for k in (1, 2, 3)]
        given = {"driver": [(1, "Staff")], "parking_spot": [(7, None, None, 1), (big, None, None, 1)], "parking_event": [], "availability_record": []}
        return Tables.of(spark, parking_feed=spark.createDataFrame(rows, FEED_SCHEMA),
                         **{n: spark.createDataFrame(r, STORED_TABLES[n].schema) for n, r in given.items()})

    first, second = delivered(10, 7), delivered(11, f"{big}.0")
    ids = [sorted((r.EventID, r.SpotID) for r in upkeep.append_events_from_feed(spark, t, store_dir=scratch).collect())
           for t in (first, second, first, second)]
    assert ids == [[(1, 7), (2, 7), (3, 7)], [(4, big), (5, big), (6, big)], [], []]
    readings = upkeep.append_readings_from_feed(spark, second, store_dir=scratch)
    assert [r.SpotID for r in readings.collect()] == [big] * 3


def test_empty_feed_is_valid(spark):
    empty = Tables.of(spark, parking_feed=spark.createDataFrame([], FEED_SCHEMA))
    assert normalize.validate_feed(spark, empty).isEmpty()


def test_refresh_twice_gives_identical_tables(spark, small, scratch):
    r1 = _rows(load.refresh_from_feed(spark, small, store_dir=scratch))
    first = {n: _rows(df) for n, df in load.stored_tables(spark, scratch)._frames.items()}
    r2 = _rows(load.refresh_from_feed(spark, small, store_dir=scratch))
    second = {n: _rows(df) for n, df in load.stored_tables(spark, scratch)._frames.items()}
    assert r1 == r2
    for name in first:
        assert same_rows(first[name], second[name]), name
    ids = sorted(r[0] for r in first["parking_event"])
    assert ids == list(range(1, len(ids) + 1))
    report = {r[0]: (r[1], r[2]) for r in r1}
    assert report["ParkingEvent"][0] == len(first["parking_event"])


def test_refresh_checks_input_before_changing_anything(spark, scratch):
    import pytest
    with pytest.raises(FileNotFoundError):
        load.refresh_from_feed(spark, os.path.join(scratch, "missing"), store_dir=os.path.join(scratch, "store"))
    assert not os.path.exists(os.path.join(scratch, "store"))


def test_staging_csv_round_trip_loads_like_the_direct_reload(spark, small, scratch):
    from curbside.plans import normalize
    staging = os.path.join(scratch, "staging")
    normalize.normalize_feed(spark, small, staging_dir=staging)
    via_csv = load.load_from_staging(spark, staging, os.path.join(scratch, "a")).collect()
    direct = _rows(load.refresh_from_feed(spark, small, store_dir=os.path.join(scratch, "b")))
    assert [(r.table_name, r.loaded, r.skipped) for r in via_csv] == direct
    a, b = (load.stored_tables(spark, os.path.join(scratch, x)) for x in "ab")
    for name in LOAD_ORDER:
        assert same_rows(_rows(a[name]), _rows(b[name])), name


def test_feed_csv_scan_numbers_rows_in_file_order(spark, small, scratch):
    from curbside.sources.files import csv_sink, feed_csv_scan
    from curbside.sources.tables import FEED_COLUMNS
    feed = spark.read.parquet(f"{small}/parking_feed.parquet")
    folder = os.path.join(scratch, "feed_csv")
    csv_sink(feed.orderBy("row_ord").select(*FEED_COLUMNS).coalesce(1), folder)
    got = feed_csv_scan(spark, folder)
    assert [r.row_ord for r in got.select("row_ord").orderBy("row_ord").collect()] == list(range(1, feed.count() + 1))
    a = got.orderBy("row_ord").select(*FEED_COLUMNS).collect()
    b = feed.orderBy("row_ord").select(*FEED_COLUMNS).collect()
    assert [tuple(r) for r in a] == [tuple(None if v in MISSING_TOKENS else v for v in r) for r in b]


def test_catalog_tables_round_trip(spark, small, scratch):
    from curbside.sources import catalog
    ns = "curbside_case_" + os.path.basename(scratch).replace("-", "_")
    catalog.drop_tables(spark, ns)
    catalog.create_tables(spark, ns)
    lots = spark.read.parquet(f"{small}/parking_lot.parquet").select("Zone", "LotID")  # header order differs
    catalog.insert_by_name(lots, ns, "parking_lot")
    assert same_rows(_rows(catalog.table_scan(spark, ns, "parking_lot")), _rows(lots.select("LotID", "Zone")))
    catalog.truncate_tables(spark, ns)
    assert catalog.table_scan(spark, ns, "parking_lot").count() == 0
    catalog.drop_tables(spark, ns)
    spark.sql(f"DROP DATABASE IF EXISTS `{ns}`")


def test_catalog_report_counts_every_column(spark, data_root):
    from curbside.sources import catalog
    folder = f"{data_root}/odd"
    report = {(r.table_name, r.column_name): r for r in catalog.catalog_round_trip(spark, folder).collect()}
    assert len(report) == sum(len(s.columns) for s in STORED_TABLES.values())
    for name, spec in STORED_TABLES.items():
        rows = Tables.at(spark, folder)[name].collect()
        for k, column in enumerate(spec.columns):
            values = [r[column] for r in rows if r[column] is not None]
            counts = (len(rows), len(rows)) if column == spec.generated_key else (len(values), len(set(values)))
            assert tuple(report[spec.ddl_name, column])[1:] == (k + 1, column, len(rows), *counts, 0)
    assert not spark.catalog.listTables("curbside_round_trip")


def test_keys_left_out_continue_above_stored_ones(spark, scratch):
    from curbside.sources import catalog
    ns = "curbside_keys_" + os.path.basename(scratch).replace("-", "_")
    catalog.create_tables(spark, ns)
    for spots in ([5, 6, 7], [8, 9]):
        catalog.insert_by_name(spark.createDataFrame([(x,) for x in spots], "SpotID long").repartition(3), ns, "sensor")
    found = catalog.table_scan(spark, ns, "sensor").collect()
    assert sorted(r.SensorID for r in found) == [1, 2, 3, 4, 5]
    assert {r.SpotID for r in found if r.SensorID > 3} == {8, 9}
    catalog.drop_tables(spark, ns)
    spark.sql(f"DROP DATABASE IF EXISTS `{ns}`")


def test_publish_store_fills_catalog_tables(spark, small, scratch):
    from curbside.sources import catalog
    store = os.path.join(scratch, "store")
    load.refresh_from_feed(spark, small, store_dir=store)
    ns = "curbside_publish_" + os.path.basename(scratch).replace("-", "_")
    tables = load.stored_tables(spark, store)
    catalog.publish_tables(spark, tables, ns)
    for name in ("parking_lot", "reservation"):
        assert same_rows(_rows(catalog.table_scan(spark, ns, name)), _rows(tables[name])), name
    catalog.drop_tables(spark, ns)
    spark.sql(f"DROP DATABASE IF EXISTS `{ns}`")


def test_validate_feed_splits_every_row_once(spark, small, scratch):
    from curbside.plans import normalize
    out = os.path.join(scratch, "checked")
    bad = normalize.validate_feed(spark, small, out_dir=out)
    clean = normalize.clean_table(spark, out)
    quarantined = normalize.quarantine_table(spark, out)
    total = spark.read.parquet(f"{small}/parking_feed.parquet").count()
    assert bad.count() == quarantined.count() and clean.count() + quarantined.count() == total
    assert "reason_column" not in clean.columns and quarantined.where("reason_column IS NULL").count() == 0


def test_feed_csv_scan_is_the_same_with_many_splits(spark, small, scratch):
    from curbside.sources.files import csv_sink, feed_csv_scan
    from curbside.sources.tables import FEED_COLUMNS
    feed = spark.read.parquet(f"{small}/parking_feed.parquet")
    folder = os.path.join(scratch, "feed_csv")
    csv_sink(feed.orderBy("row_ord").select(*FEED_COLUMNS).coalesce(1), folder)
    whole = [tuple(r) for r in feed_csv_scan(spark, folder).orderBy("row_ord").collect()]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
        split = feed_csv_scan(spark, folder)
        starts = spark.read.option("header", "true").csv(folder).select("_metadata.file_block_start").distinct()
        assert starts.count() > 4
        assert [tuple(r) for r in split.orderBy("row_ord").collect()] == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
