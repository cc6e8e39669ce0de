"""Physical plans: no Python evaluation, filters and columns pushed to the scans, hot keys split."""

from __future__ import annotations

import contextlib
import io

import pytest

from curbside.plans import demand, lookups, occupancy, quality, readings


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


LAZY = [lookups.reservations_within, lookups.driver_history, lookups.spot_reservations,
        demand.peak_hours, demand.lot_daily_summary, demand.dwell_time_quantiles,
        readings.status_runs, readings.reading_before_entry, readings.event_reading_mismatch,
        occupancy.reservation_no_show, occupancy.overlapping_stays, occupancy.max_concurrent_stays,
        quality.late_feed_rows, quality.spot_profile]


@pytest.mark.parametrize("job", LAZY, ids=[j.__name__ for j in LAZY])
def test_no_python_in_plan(spark, small, job):
    text = plan(job(spark, small))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_period_filter_reaches_the_scan(spark, small):
    text = plan(lookups.reservations_within(spark, small))
    assert "PushedFilters: [IsNotNull(StartTime), IsNotNull(EndTime), GreaterThanOrEqual(StartTime" in text


def test_scan_reads_only_needed_columns(spark, small):
    text = plan(demand.peak_hours(spark, small))
    scans = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")]
    # EventID is read only to spread a table that scans in fewer tasks than cores.
    wanted = {"ReadSchema: struct<EntryTime:timestamp_ntz,SpotID:bigint>",
              "ReadSchema: struct<EventID:bigint,EntryTime:timestamp_ntz,SpotID:bigint>"}
    assert any(line.strip() in wanted for line in scans)
    assert not any("FeeCharged" in line or "ExitTime" in line for line in scans)


def test_per_spot_scans_split_by_day(spark, small):
    text = plan(readings.status_runs(spark, small))
    windows = [line for line in text.splitlines() if line.startswith("Arguments: [") and "windowspecdefinition(" in line]
    per_reading = [w for w in windows if "windowspecdefinition(SpotID" in w and "RecordTimestamp" in w]
    assert per_reading and all("__day" in w for w in per_reading)
