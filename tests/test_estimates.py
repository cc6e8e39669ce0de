"""Approximate queries stay within their stated error bounds against exact answers."""

from __future__ import annotations

import math

import duckdb
import pytest

from curbside.plans import estimates


@pytest.fixture(scope="module")
def mid(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def duck(mid):
    con = duckdb.connect()
    for t in ["parking_spot", "parking_event", "availability_record"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{mid}/{t}.parquet')")
    return con


def test_approx_occupied_spots_bounds(spark, mid, duck):
    exact = dict(((r[0], r[1]), r[2]) for r in duck.execute(
        "SELECT s.LotID, date_trunc('hour', a.RecordTimestamp), count(DISTINCT a.SpotID) FROM availability_record a "
        "JOIN parking_spot s USING (SpotID) WHERE a.AvailabilityStatus = 'Occupied' GROUP BY 1, 2").fetchall())
    got = {(r.LotID, r.hour_start): r.approx_spots
           for r in estimates.approx_occupied_spots_per_lot_hour(spark, mid).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        if v < 50:
            assert got[k] == v
        assert abs(got[k] - v) <= 0.15 * v


def test_approx_stay_quantiles_rank_error(spark, mid, duck):
    durs = {}
    for lot, d in duck.execute(
            "SELECT s.LotID, date_diff('second', e.EntryTime, e.ExitTime) FROM parking_event e "
            "JOIN parking_spot s USING (SpotID) WHERE e.EntryTime IS NOT NULL AND e.ExitTime >= e.EntryTime").fetchall():
        durs.setdefault(lot, []).append(d)
    for r in estimates.approx_stay_quantiles(spark, mid).collect():
        values = sorted(durs[r.LotID])
        n = len(values)
        assert r.stays == n
        for p, v in ((0.5, r.p50_seconds), (0.9, r.p90_seconds), (0.99, r.p99_seconds)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n


def test_heavy_hitters_bounds(spark, mid, duck):
    counts = dict(duck.execute("SELECT SpotID, count(*) FROM availability_record GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.SpotID: r.approx_readings for r in estimates.heavy_hitter_spots(spark, mid).collect()}
    for s, c in counts.items():
        if c >= 0.01 * n:
            assert s in got
        if c < 0.005 * n:
            assert s not in got
    for s, c in got.items():
        assert abs(c - counts[s]) <= 0.001 * n


def test_sampled_mean_fee_is_reproducible_and_close(spark, mid, duck):
    a = {r.LotID: (r.sampled, r.mean_fee) for r in estimates.sampled_mean_fee(spark, mid).collect()}
    b = {r.LotID: (r.sampled, r.mean_fee) for r in estimates.sampled_mean_fee(spark, mid).collect()}
    assert a == b
    stats = {r[0]: (r[1], r[2]) for r in duck.execute(
        "SELECT s.LotID, avg(e.FeeCharged), stddev_pop(e.FeeCharged) FROM parking_event e "
        "JOIN parking_spot s USING (SpotID) WHERE e.FeeCharged IS NOT NULL GROUP BY 1").fetchall()}
    for lot, (n, mean) in a.items():
        if n >= 100:
            mu, sd = stats[lot]
            assert abs(mean - float(mu)) <= 4 * float(sd) / math.sqrt(n)
