"""Every query that ships reference SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest

from curbside.plans import demand, load, lookups, normalize, occupancy, quality, readings, upkeep
from curbside.streaming import jobs as streams
from tests.conftest import same_rows

PLANS = Path(normalize.__file__).parent
STREAMS = Path(streams.__file__).parent


def SQL_GLOB():
    return list(PLANS.glob("*.sql")) + list(STREAMS.glob("*.sql"))
MODULES = [lookups, normalize, load, demand, readings, occupancy, quality, upkeep, streams]
TABLES = ["parking_feed", "parking_lot", "driver", "parking_spot", "sensor", "reservation",
          "parking_event", "availability_record"]


def _query(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


SQL_FILES = sorted(SQL_GLOB())


# sf0.001 is the smallest regular scale; odd is a small copy with NULLs, repeated rows and repeated keys.
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = f"{folder}/{t}.parquet"
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return folder, con


def test_every_sql_file_has_a_query():
    assert SQL_FILES
    for f in SQL_FILES:
        assert callable(_query(f.stem))


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[f.stem for f in SQL_FILES])
def test_query_matches_sql(spark, tables, sql_file):
    folder, duck = tables
    got = _query(sql_file.stem)(spark, folder).collect()
    expected = duck.execute(sql_file.read_text()).fetchall()
    assert same_rows(got, expected), sql_file.stem
