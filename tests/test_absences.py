"""Absences followed in a stream, against those found in the whole table."""

import datetime as dt
import os
import random

import pytest

from rollcall import jobs
from rollcall.plans.history import lapsed_children
from rollcall.sources.tables import Tables
from rollcall.streaming.absences import GROUPS, STREAM_LAPSED_CHILDREN_SQL, read_attendance_stream, stream_lapsed_children
from tests.compare import assert_matches_sql, duckdb_rows

SUNDAY = dt.date(2025, 3, 2)
SCHEMA = "child_id long, attendance_date date, was_present boolean"


@pytest.mark.parametrize("tables", ["odd", "sf001"])
def test_stream_equals_the_whole_table(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(jobs.stream_lapsed_children(spark, folder), folder, STREAM_LAPSED_CHILDREN_SQL)


def _land(spark, folder, number, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    for name in os.listdir(folder):
        path = os.path.join(folder, name)
        if name.endswith(".parquet") and os.path.getmtime(path) > 1_700_000_000:  # Not dated yet.
            os.utime(path, (1_600_000_000 + number, 1_600_000_000 + number))


def _visits(child, weeks, present=True):
    return [(child, SUNDAY + dt.timedelta(weeks=w), present) for w in weeks]


def _found(df):
    return {(r.child_id, (r.last_date - SUNDAY).days // 7): (r.earlier_dates, r.returned_date and (r.returned_date - SUNDAY).days // 7) for r in df.collect()}


def test_late_rows_change_and_withdraw_absences_across_restarts(spark, tmp_path):
    landing, work = f"{tmp_path}/landing", f"{tmp_path}/work"

    def run():
        return _found(stream_lapsed_children(spark, read_attendance_stream(spark, landing, files_per_batch=1), work))

    # Children 1 to 3 came three times; only child 9 keeps the calendar going, and others' absences end quietly.
    _land(spark, landing, 1, [v for c in (1, 2, 3) for v in _visits(c, [0, 1, 2])] + _visits(9, range(5)))
    assert run() == {}
    _land(spark, landing, 2, _visits(9, range(5, 7)) + _visits(1, [6], present=False))
    assert run() == {(c, 2): (3, None) for c in (1, 2, 3)}
    # Late rows: child 1 had been there in week 4, child 2 once more at the start; child 3 returns.
    _land(spark, landing, 3, _visits(1, [4]) + _visits(2, [-1]) + _visits(3, [7]))
    assert run() == {(2, 2): (4, None), (3, 2): (3, 7)}
    # Nothing new has landed.
    assert run() == {(2, 2): (4, None), (3, 2): (3, 7)}


def test_any_batching_ends_in_the_result_of_the_whole_table(spark, tmp_path):
    rnd = random.Random(3)
    rows = [v for c in range(40) for v in _visits(c, rnd.sample(range(60), rnd.randrange(30)), True)]
    rnd.shuffle(rows)
    landing = f"{tmp_path}/landing"
    for number in range(4):
        _land(spark, landing, number, rows[number::4])
    got = stream_lapsed_children(spark, read_attendance_stream(spark, landing, files_per_batch=1), f"{tmp_path}/work")
    spark.createDataFrame(rows, SCHEMA).toPandas().to_parquet(f"{tmp_path}/attendance.parquet")
    want = duckdb_rows(str(tmp_path), STREAM_LAPSED_CHILDREN_SQL)[1]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want)) and len(want) > 20


def test_many_children_share_few_states(spark, tmp_path):
    """Also visits without a child are followed."""
    landing, work = f"{tmp_path}/landing", f"{tmp_path}/work"
    _land(spark, landing, 1, [v for c in [None, *range(3 * GROUPS)] for v in _visits(c, [0, 1, 2])] + _visits(-1, [9]))
    found = _found(stream_lapsed_children(spark, read_attendance_stream(spark, landing), work))
    assert found == {(c, 2): (3, None) for c in [None, *range(3 * GROUPS)]}
    assert spark.read.format("statestore").load(f"{work}/checkpoint").count() <= GROUPS + 1


def test_an_alert_comes_on_the_first_day_that_lists_the_child_as_lapsed(spark, sf001):
    alerts = jobs.stream_lapsed_children(spark, sf001).collect()
    attendance = Tables(spark, sf001).attendance.cache()
    for day in sorted({a.alert_date for a in alerts})[::40]:
        listed, before = ({(r.child_id, r.last_date) for r in lapsed_children(attendance, d).collect()} for d in (day, day - dt.timedelta(days=1)))
        assert {(a.child_id, a.last_date) for a in alerts if a.alert_date == day} == listed - before
    attendance.unpersist()
