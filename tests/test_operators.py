"""Operators checked against brute-force Python on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from curbside.functions.feed_text import amount, canonical_label, feed_spot_id, feed_time, integral_key
from curbside.operators.intervals import day_pieces, flag_stabbed, overlapping_pairs
from curbside.operators.joins import not_in
from curbside.operators.keys import keep_first, number_by_first_seen
from curbside.operators.sequences import next_values, number_rows, previous_values, running

T0 = dt.datetime(2025, 3, 1)


def _readings(n=400, keys=3, seed=7):
    rnd = random.Random(seed)
    rows, seen = [], set()
    while len(rows) < n:
        k = rnd.randint(1, keys)
        t = T0 + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 6))
        if (k, t) in seen:
            continue
        seen.add((k, t))
        rows.append((k, t, rnd.choice(["a", "b", None])))
    return rows


def test_previous_next_and_running_cross_day_boundaries(spark):
    rows = _readings()
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, v string").withColumn("d", F.to_date("t"))
    df = df.withColumn("one", F.lit(1).cast("bigint"))
    got = previous_values(df, ["k"], ["t"], ["v", "t"], "d", flag="has_prev")
    got = next_values(got, ["k"], ["t"], ["t"], "d")
    got = running(got, ["k"], ["t"], "one", "d", "sum", "pos")
    got = running(got, ["k"], ["t"], "v", "d", "last", "last_v")
    got = running(got, ["k"], ["t"], "one", "d", "sum", "before", include_current=False)
    out = {(r.k, r.t): r for r in got.collect()}
    by_key = {}
    for k, t, v in rows:
        by_key.setdefault(k, []).append((t, v))
    for k, seq in by_key.items():
        seq.sort()
        last = None
        for i, (t, v) in enumerate(seq):
            r = out[(k, t)]
            prev = seq[i - 1] if i else (None, None)
            assert (r.prev_t, r.prev_v) == prev
            assert r.has_prev == (i > 0)
            assert r.next_t == (seq[i + 1][0] if i + 1 < len(seq) else None)
            assert r.pos == i + 1 and r.before == i
            last = v if v is not None else last
            assert r.last_v == last


def test_number_rows_has_no_gaps_across_buckets(spark):
    ords = random.Random(3).sample(range(10_000), 500)
    df = spark.createDataFrame([(o,) for o in ords], "o long")
    got = sorted((r.o, r.n) for r in number_rows(df, "o", "n", bucket_width=64).collect())
    assert [n for _, n in got] == list(range(1, 501))


def test_keep_first_and_first_seen_numbering(spark):
    df = spark.createDataFrame(
        [(5, "x", "late"), (1, "x", "first"), (2, None, "n1"), (3, None, "n2"), (4, "y", "y")],
        "row_ord long, k string, v string")
    kept = {r.k: r.v for r in keep_first(df, ["k"]).collect()}
    assert kept == {"x": "first", None: "n1", "y": "y"}
    ids = {r.k: r.id for r in number_by_first_seen(df, ["k"], "id").collect()}
    assert ids == {"x": 1, None: 2, "y": 3}


def test_not_in_follows_sql_null_rules(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    some = spark.createDataFrame([(2,)], "k long")
    with_null = spark.createDataFrame([(2,), (None,)], "k long")
    empty = spark.createDataFrame([], "k long")
    assert sorted(r.k for r in not_in(left, "k", some).collect()) == [1]
    assert not_in(left, "k", with_null).count() == 0
    assert sorted((r.k is None, r.k) for r in not_in(left, "k", empty).collect()) == [(False, 1), (False, 2), (True, None)]


def _intervals(n, seed, spots=2):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        s = T0 + dt.timedelta(minutes=rnd.randint(0, 60 * 48))
        e = s + dt.timedelta(minutes=rnd.choice([0, 5, 30, 90, 600, 2000, -30]))
        if rnd.random() < 0.05:
            e = None
        out.append((i, rnd.randint(1, spots) if rnd.random() > 0.03 else None, s, e))
    out.append((n, 1, T0, T0 + dt.timedelta(hours=1)))
    out.append((n + 1, 1, T0, T0 + dt.timedelta(hours=1)))  # an exact repeat overlaps its twin
    out.append((n + 2, 1, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=2)))  # touching only
    return out


def test_overlapping_pairs_equal_brute_force(spark):
    rows = _intervals(300, 11)
    df = spark.createDataFrame(rows, "id long, k long, s timestamp_ntz, e timestamp_ntz")
    got = {(r.first_id, r.second_id): (r.k, r.overlap_start, r.overlap_end)
           for r in overlapping_pairs(df, "k", "id", "s", "e", bucket_seconds=1800).collect()}
    ok = [r for r in rows if r[1] is not None and r[3] is not None and r[3] > r[2]]
    want = {}
    for a in ok:
        for b in ok:
            if a[0] < b[0] and a[1] == b[1] and a[2] < b[3] and b[2] < a[3]:
                want[(a[0], b[0])] = (a[1], max(a[2], b[2]), min(a[3], b[3]))
    assert got == want
    assert (300, 301) in got and (300, 302) not in got


def test_flag_stabbed_equals_brute_force(spark):
    ivs = _intervals(200, 5)
    probes = [(i, k, s, e) for i, k, s, e in _intervals(150, 9) if k is not None and e is not None and e >= s]
    iv_df = spark.createDataFrame(ivs, "id long, k long, s timestamp_ntz, e timestamp_ntz")
    pr_df = spark.createDataFrame(probes, "pid long, k long, ps timestamp_ntz, pe timestamp_ntz")
    got = {r.pid: r.matched for r in flag_stabbed(pr_df, "k", "ps", "pe", iv_df, "k", "s", "e").collect()}
    want = {}
    for pid, k, ps, pe in probes:
        want[pid] = any(ik == k and s <= pe and (e is None or e >= ps) for _, ik, s, e in ivs if ik is not None)
    assert got == want


def test_day_pieces_cover_each_interval_exactly(spark):
    rows = [(1, dt.datetime(2025, 1, 1, 22), dt.datetime(2025, 1, 3, 1)),
            (2, dt.datetime(2025, 1, 1, 10), dt.datetime(2025, 1, 2, 0)),
            (3, dt.datetime(2025, 1, 1, 10), dt.datetime(2025, 1, 1, 10))]
    df = spark.createDataFrame(rows, "id long, s timestamp_ntz, e timestamp_ntz")
    got = sorted((r.id, str(r.day), r.piece_start.hour, r.piece_end.isoformat())
                 for r in day_pieces(df, "s", "e").collect())
    assert got == [(1, "2025-01-01", 22, "2025-01-02T00:00:00"), (1, "2025-01-02", 0, "2025-01-03T00:00:00"),
                   (1, "2025-01-03", 0, "2025-01-03T01:00:00"), (2, "2025-01-01", 10, "2025-01-02T00:00:00")]


def test_feed_text_rules(spark):
    # Made-up raw feed values covering the dirty forms a delivery may carry.
    texts = ["2025-03-01 10:00:00", "2025-03-01 10:00:00.6", "2025-02-30 10:00:00", "18", "2025-03-01",
             None, " 123", "123.0", "S123", "12,50", "1e3", "99999999.995", "1.005", "-1.5", "3000000000", "7\n", "2025-03-01 10:00:00\n", "20.0", "Zone  A "]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = {r.x: r for r in df.select(
        "x", feed_time("x").alias("t"), feed_spot_id("x").alias("spot"), amount("x").alias("amt"),
        integral_key("x").alias("key"), canonical_label("x").alias("canon")).collect()}
    assert got["2025-03-01 10:00:00"].t == dt.datetime(2025, 3, 1, 10)
    assert got["2025-03-01 10:00:00.6"].t == dt.datetime(2025, 3, 1, 10, 0, 1)
    assert got["2025-02-30 10:00:00"].t is None and got["18"].t is None and got["2025-03-01"].t is None
    assert got[" 123"].spot == 123 and got["123.0"].spot == 123 and got["S123"].spot is None
    assert got["12,50"].amt is None and float(got["1e3"].amt) == 1000.0
    assert got["99999999.995"].amt is None and float(got["1.005"].amt) == 1.01 and float(got["-1.5"].amt) == -1.5
    assert got["3000000000"].spot == 3_000_000_000 and got["3000000000"].key is None
    assert got["7\n"].spot is None and got["7\n"].amt is None and got["2025-03-01 10:00:00\n"].t is None
    assert got["20.0"].key == 20 and got["S123"].key is None
    assert got["Zone  A "].canon == "zone a"


def test_kmv_sketch_is_exact_below_k_and_close_above(spark):
    from curbside.plans.estimates import approx_distinct_per_group
    rows = [(g, v) for g, n in ((1, 37), (2, 900), (3, 20_000)) for v in range(n)]
    rows += [(1, 5)] * 10  # repeats must not count twice
    df = spark.createDataFrame(rows, "g long, v long")
    got = {r.g: r.est for r in approx_distinct_per_group(df, ["g"], "v", "est").collect()}
    assert got[1] == 37 and got[2] == 900
    assert abs(got[3] - 20_000) / 20_000 < 0.06


def test_second_differences_ignore_the_session_time_zone(spark):
    from curbside.functions.time import epoch_micros, seconds_between
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        got = []
        for tz in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            # 02:06:19 on 9 March 2025 falls in New York's daylight-saving gap.
            df = spark.sql("SELECT timestamp_ntz'2025-03-08 00:20:54' a, timestamp_ntz'2025-03-09 02:06:19' b")
            got.append(tuple(df.select(seconds_between("a", "b"), epoch_micros("b")).first()))
        expected_micros = int((dt.datetime(2025, 3, 9, 2, 6, 19) - dt.datetime(1970, 1, 1)).total_seconds()) * 10 ** 6
        assert got[0] == got[1] == (92725, expected_micros)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
