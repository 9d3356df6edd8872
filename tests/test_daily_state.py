import datetime as dt

import pytest

from rollcall import jobs
from rollcall.plans.daily_state import DASHBOARD_SQL, daily_state, dashboard, refresh_state
from rollcall.sources.files import write_parquet
from tests.compare import assert_matches_sql

SUNDAY = dt.date(2025, 3, 2)
SCHEMA = "child_id long, service_name string, attendance_date date, was_present boolean"


@pytest.mark.parametrize("tables", ["odd", "sf001"])
def test_dashboard_equals_a_count_of_all_attendance(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(jobs.dashboard_from_daily_state(spark, folder), folder, DASHBOARD_SQL)


def _visits(weeks, service="First Service"):
    return [(child, service, SUNDAY + dt.timedelta(days=7 * w), True) for w, children in weeks.items() for child in children]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_refresh_after_changes_equals_a_full_recount(spark, tmp_path):
    before = _visits({0: [1, 2, 70_000], 1: [2, 3], 5: [1]})
    # Week 0 gains a child, week 1 loses all its rows, and week 60 is new.
    after = _visits({0: [1, 2, 4, 70_000], 5: [1], 60: [-9, 9]}) + _visits({0: [1]}, "Evening Service")
    for name, rows in (("before", before), ("after", after)):
        write_parquet(spark.createDataFrame(rows, SCHEMA), f"{tmp_path}/{name}", partition_by=["attendance_date"])
    stored = {name: spark.read.parquet(f"{tmp_path}/{name}") for name in ("before", "after")}
    state = f"{tmp_path}/state"
    refresh_state(stored["before"], state, {r[2] for r in before})
    changed = [SUNDAY + dt.timedelta(days=7 * w) for w in (0, 1, 60)]
    found = refresh_state(stored["after"], state, changed)
    full = _rows(dashboard(daily_state(stored["after"])))
    assert _rows(dashboard(found)) == full and len(full) == 61
    # Without changes nothing is added.
    assert _rows(dashboard(refresh_state(stored["after"], state, []))) == full


def test_a_refresh_reads_only_the_changed_dates(spark, tmp_path):
    write_parquet(spark.createDataFrame(_visits({w: [1] for w in range(9)}), SCHEMA), f"{tmp_path}/a", partition_by=["attendance_date"])
    stored = spark.read.parquet(f"{tmp_path}/a")
    refresh_state(stored, f"{tmp_path}/state", [SUNDAY])
    # Only one of nine dates was asked for: the state knows of no other.
    assert [r[0] for r in dashboard(refresh_state(stored, f"{tmp_path}/state", [])).collect()] == [SUNDAY - dt.timedelta(days=6)]
    plan = daily_state(stored.where(stored.attendance_date.isin([SUNDAY])))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(attendance_date" in plan or "PartitionFilters: [(attendance_date" in plan
