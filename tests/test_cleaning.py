"""The typed feed against a plain reading of the same rows."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from curbside.functions.feed_text import MISSING_TOKENS
from curbside.plans.cleaning import LABELS, set_aside_rows, typed_feed
from curbside.plans.normalize import repair_feed_hours
from curbside.sources.tables import FEED_COLUMNS, Tables


def plain_labels(rows):
    """Per row_ord, the labels of each first-sent row in their usual spelling."""
    same = lambda x: re.sub(r"\s+", " ", x).strip().lower()
    usual = {}
    for c in LABELS:
        sent = [r[c] for r in rows if r[c] is not None and r[c] not in MISSING_TOKENS]
        for label, _ in Counter(sent).most_common():  # equally common ones come in feed order
            usual.setdefault((c, same(label)), label if same(label) else None)
    seen, out = set(), {}
    for r in rows:
        if (key := tuple(r[c] for c in FEED_COLUMNS)) not in seen:
            seen.add(key)
            out[r.row_ord] = tuple(None if r[c] is None or r[c] in MISSING_TOKENS else usual[c, same(r[c])] for c in LABELS)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_labels_and_rows_equal_a_plain_reading(spark, data_root, scratch, folder):
    source = f"{data_root}/{folder}"
    rows = spark.read.parquet(f"{source}/parking_feed.parquet").orderBy("row_ord").collect()
    clean = typed_feed(spark, source, f"{scratch}/out")
    apart = set_aside_rows(spark, f"{scratch}/out")
    expected = plain_labels(rows)
    got = {r.row_ord: tuple(r[c] for c in LABELS.values()) for r in clean.collect()}
    left = {r.row_ord for r in apart.collect()}
    assert got and got.keys() | left == expected.keys() and not got.keys() & left
    assert got == {k: expected[k] for k in got}
    repaired = repair_feed_hours(spark, source).join(clean, "row_ord")
    assert repaired.where(~F.col("repaired_entry").eqNullSafe(F.col("EntryTime")) | ~F.col("repaired_exit").eqNullSafe(F.col("ExitTime"))).isEmpty()


def test_made_up_rows(spark, scratch):
    """Rows made up for this test: a repeat, a bare hour, labels in several spellings, and unreadable values."""
    base = dict.fromkeys(FEED_COLUMNS) | {"Timestamp": "2025-01-02 10:00:00.5", "Parking_Spot_ID": " 7.0 ", "Payment_Amount": "1.005"}
    sent = [base | {"Parking_Lot_Section": "zone\u00a0 a"}, base | {"Parking_Lot_Section": "Zone A"}, base | {"Parking_Lot_Section": "Zone A"},
            base | {"Parking_Lot_Section": " ", "Entry_Time": "23", "Exit_Time": "1"}, base | {"Timestamp": "soon"}, base | {"Parking_Spot_ID": "x"},
            base | {"Entry_Time": "9", "Exit_Time": "2025-01-02 11:00:00"}]
    feed = spark.createDataFrame([(k, *(r[c] for c in FEED_COLUMNS)) for k, r in enumerate(sent)],
                                 "row_ord long, " + ", ".join(f"`{c}` string" for c in FEED_COLUMNS))
    got = {r.row_ord: r for r in typed_feed(spark, Tables.of(spark, parking_feed=feed), f"{scratch}/out").collect()}
    assert set(got) == {0, 1, 3, 6} and {got[0].Zone, got[1].Zone} == {"Zone A"} and got[3].Zone is None
    assert str(got[0].reading_time) == "2025-01-02 10:00:01" and got[0].SpotID == 7 and str(got[0].FeeCharged) == "1.01"
    assert (str(got[3].EntryTime), str(got[3].ExitTime)) == ("2025-01-02 23:00:00", "2025-01-03 01:00:00") and got[6].ExitTime is None
    assert {r.row_ord: r.reason for r in set_aside_rows(spark, f"{scratch}/out").collect()} == {4: "no reading time", 5: "no spot number"}
    assert typed_feed(spark, Tables.of(spark, parking_feed=feed.limit(0)), f"{scratch}/none").isEmpty()
