"""Streaming jobs give the same final result for any delivery split, and survive restarts."""

from __future__ import annotations

import os
import time
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from curbside.streaming import jobs
from tests.conftest import same_rows

JOBS = [jobs.stream_feed_ingest, jobs.stream_zone_occupancy_windows, jobs.stream_current_spot_status,
        jobs.stream_silent_spots, jobs.stream_dedup_feed, jobs.stream_full_zone_alerts,
        jobs.stream_hourly_feed_revenue, jobs.stream_blocked_bookings]


def _deliver(small, folder, parts, only=None):
    """Split the feed in row_ord order into ``parts`` delivery files, oldest first."""
    table = pq.read_table(f"{small}/parking_feed.parquet").sort_by("row_ord")
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 1000
    for i in range(parts):
        if only is not None and i not in only:
            continue
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = f"{folder}/parking_feed-{i:04d}.parquet"
        pq.write_table(chunk, path)
        os.utime(path, (base + i, base + i))
    return f"{folder}/parking_feed-*.parquet"


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_result_does_not_depend_on_batches(spark, small, scratch, job):
    whole = job(spark, small, out_dir=f"{scratch}/whole").collect()
    glob = _deliver(small, f"{scratch}/feed", 5)
    split = job(spark, small, out_dir=f"{scratch}/split", feed_path=glob, max_files_per_trigger=1).collect()
    assert same_rows(split, whole)


def test_only_windows_that_raise_an_alert_are_written(spark, small, scratch):
    found = jobs.stream_full_zone_alerts(spark, small, out_dir=scratch)
    (folder,) = [d for d, names, _ in os.walk(scratch) if os.path.basename(d) == "emitted"]
    written = spark.read.parquet(folder).drop("batch")
    assert written.where("occupied < 0.9 * readings OR readings < 2").isEmpty()
    assert written.count() <= found.count()


def test_restart_neither_loses_nor_repeats(spark, small, scratch):
    whole = jobs.stream_dedup_feed(spark, small, out_dir=f"{scratch}/whole").collect()
    feed = f"{scratch}/feed"
    glob = _deliver(small, feed, 4, only={0, 1})
    out = f"{scratch}/run"
    jobs.stream_dedup_feed(spark, small, out_dir=out, feed_path=glob, max_files_per_trigger=1)
    # Simulate a stop after the last batch wrote its output but before Spark committed it.
    commits = f"{out}/_checkpoint/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    _deliver(small, feed, 4, only={2, 3})
    resumed = jobs.stream_dedup_feed(spark, small, out_dir=out, feed_path=glob, max_files_per_trigger=1).collect()
    assert same_rows(resumed, whole)
    assert len({r.row_ord for r in resumed}) == len(resumed)


def test_processing_time_trigger_gives_the_same_result(spark, small, scratch):
    whole = jobs.stream_current_spot_status(spark, small, out_dir=f"{scratch}/once").collect()
    running = jobs.stream_current_spot_status(spark, small, out_dir=f"{scratch}/kept", trigger_seconds=1,
                                              run_seconds=20).collect()
    assert same_rows(running, whole)


def test_each_warning_is_written_once_when_due(spark, small, scratch):
    """Bookings made up to begin shortly after readings; the result is that of the SQL, and most of it is written when due."""
    duck = duckdb.connect()
    duck.execute(f"CREATE VIEW parking_feed AS FROM '{small}/parking_feed.parquet'")
    duck.execute("""CREATE TABLE reservation AS SELECT row_ord AS ReservationID, t + INTERVAL (row_ord % 90) MINUTE AS StartTime, t + INTERVAL 5 HOUR AS EndTime,
        if(row_ord % 7 = 0, 'Expired', 'Active') AS Status, 1::BIGINT AS DriverID, TRY_CAST(Parking_Spot_ID AS BIGINT) AS SpotID
        FROM (SELECT *, TRY_CAST(Timestamp AS TIMESTAMP) AS t FROM parking_feed) WHERE t IS NOT NULL""")
    duck.execute(f"COPY reservation TO '{scratch}/reservation.parquet'")
    glob = _deliver(small, f"{scratch}/feed", 5)
    found = [tuple(r) for r in jobs.stream_blocked_bookings(spark, scratch, out_dir=f"{scratch}/run", feed_path=glob, max_files_per_trigger=1).collect()]
    assert same_rows(found, duck.execute((Path(jobs.__file__).parent / "stream_blocked_bookings.sql").read_text()).fetchall())
    written = [tuple(r) for r in spark.read.parquet(f"{scratch}/run/warnings").drop("batch").collect()]
    assert len(set(written)) == len(written) > 0.9 * len(found) > 0 and set(written) <= set(found)


def test_only_the_last_states_are_kept(spark, small, scratch):
    glob = _deliver(small, f"{scratch}/feed", 5)
    jobs.stream_silent_spots(spark, small, out_dir=f"{scratch}/run", feed_path=glob, max_files_per_trigger=1)
    for state in ("times", "max_time"):
        assert len([d for d in os.listdir(f"{scratch}/run/{state}") if d.startswith("batch=")]) == 2


def test_deliveries_out_of_order_are_an_error(spark, small, scratch):
    feed = f"{scratch}/feed"
    glob = _deliver(small, feed, 3, only={1})
    jobs.stream_silent_spots(spark, small, out_dir=f"{scratch}/run", feed_path=glob)
    _deliver(small, feed, 3, only={0})
    with pytest.raises(Exception, match="was delivered before it"):
        jobs.stream_silent_spots(spark, small, out_dir=f"{scratch}/run", feed_path=glob)
