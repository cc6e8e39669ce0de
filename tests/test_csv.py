"""CSV files read by splits give back every value; all rows here are made up for the tests."""

from __future__ import annotations

import csv
import os
import random
import re

import pytest

from curbside.functions.feed_text import MISSING_TOKENS
from curbside.sources.files import csv_scan, csv_sink, feed_csv_scan
from curbside.sources.tables import FEED_COLUMNS
from tests.test_plans import plan

ODD = [None, "", " ", "  two  ", "a,b", 'say "hi"', '"', '""', "\\", 'back\\"slash', "two\nlines", "\n", "x\n\n\ny", "carriage\r\nreturn", "tab\t", "#note", "NA", "nan",
       "naïve  ", "1e3", "'", ",", '",\n"', "\r"]


def made_rows(n: int) -> list[tuple]:
    pick = random.Random(5)
    return [tuple(pick.choice(ODD) if pick.random() < 0.3 else f"v{i}" for _ in FEED_COLUMNS) for i in range(n - 1)] + [(None,) * len(FEED_COLUMNS)]


def kept(row: tuple) -> tuple:
    return tuple(None if v in MISSING_TOKENS else v for v in row)


@pytest.fixture()
def small_splits(spark):
    """Splits of about 2 kB, so that many of them begin inside a value."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def numbered(df) -> list[tuple]:
    return [tuple(r) for r in df.orderBy("row_ord").collect()]


@pytest.mark.parametrize("files", [1, 4])
def test_sink_and_scan_keep_every_value(spark, scratch, small_splits, files):
    rows = made_rows(900)
    schema = "at long, " + ", ".join(f"`{c}` string" for c in FEED_COLUMNS)
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], schema)
    df = df.coalesce(1).sortWithinPartitions("at") if files == 1 else df.repartitionByRange(files, "at").sortWithinPartitions("at")
    csv_sink(df.drop("at"), os.path.join(scratch, "feed"))
    assert numbered(feed_csv_scan(spark, os.path.join(scratch, "feed"))) == [(i, *kept(r)) for i, r in enumerate(rows, 1)]


def test_files_of_other_writers_with_reordered_headers(spark, scratch, small_splits):
    rows = made_rows(600)
    orders = [list(range(10)), list(range(9, -1, -1)), [3, 1, 2, 0, 4, 5, 6, 7, 8, 9]]
    for k, order in enumerate(orders):
        with open(os.path.join(scratch, f"delivery-{k}.csv"), "w", newline="", encoding="utf-8-sig" if k == 1 else "utf-8") as f:
            out = csv.writer(f, lineterminator="\r\n" if k == 2 else "\n")
            out.writerow([FEED_COLUMNS[i] for i in order])
            out.writerows([r[i] for i in order] for r in rows[200 * k:200 * (k + 1)])
            f.write("\n")
    got = feed_csv_scan(spark, scratch)
    assert got.columns == ["row_ord", *FEED_COLUMNS]
    assert numbered(got) == [(i, *kept(r)) for i, r in enumerate(rows, 1)]


def test_scan_binds_names_and_may_keep_tokens(spark, scratch):
    with open(os.path.join(scratch, "a.csv"), "w") as f:
        f.write('Zone,LotID\n"North ""1""",1\nNA,2\n')
    assert sorted(map(tuple, csv_scan(spark, scratch, null_tokens=False).collect())) == [("NA", "2"), ('North "1"', "1")]
    assert csv_scan(spark, scratch).where("Zone IS NULL").first().LotID == "2"


def test_header_without_rows(spark, scratch):
    with open(os.path.join(scratch, "a.csv"), "w") as f:
        f.write(",".join(FEED_COLUMNS) + "\n")
    assert feed_csv_scan(spark, scratch).collect() == []


def test_lines_are_read_without_a_shuffle(spark, scratch):
    path = os.path.join(scratch, "spots")
    csv_sink(spark.createDataFrame([(1, "North"), (2, "two\nlines")], "LotID long, Zone string"), path)
    text = plan(csv_scan(spark, path))
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", text)
    assert shuffled and not any("value#" in columns for columns in shuffled)
