"""Predicted attendance of past weeks against who came."""

import datetime as dt

from rollcall import jobs
from rollcall.plans.forecast import backtest_attendance_predictions, predict_next_attendance
from rollcall.sources.tables import Tables
from tests.compare import duckdb_rows

# Active children with an earlier visit, and those of them who came, in each held-out week.
SCORED_SQL = """
WITH present AS (
  SELECT DISTINCT child_id, date_trunc('week', attendance_date)::DATE AS week
  FROM attendance JOIN children USING (child_id) WHERE was_present AND children.is_active),
weeks AS (SELECT unnest(generate_series(DATE '2026-10-05', DATE '2026-12-21', INTERVAL 7 DAY))::DATE AS week_start)
SELECT week_start, count(DISTINCT child_id) FILTER (week < week_start),
  (SELECT count(*) FROM present p WHERE p.week = week_start
   AND EXISTS (SELECT 1 FROM present e WHERE e.child_id = p.child_id AND e.week < week_start))
FROM weeks, present GROUP BY week_start ORDER BY week_start
"""


def test_every_scored_child_is_in_one_band(spark, sf01):
    totals = {}
    for r in jobs.backtest_attendance_predictions(spark, sf01).collect():
        assert r.band / 10 <= r.mean_probability <= (r.band + 1) / 10
        children, attended = totals.get(r.week_start, (0, 0))
        totals[r.week_start] = (children + r.children, attended + r.attended)
    assert sorted((week, *both) for week, both in totals.items()) == duckdb_rows(sf01, SCORED_SQL)[1]


def test_predictions_are_calibrated_and_beat_a_constant_guess(spark, sf01):
    r = jobs.attendance_prediction_error(spark, sf01).first()
    print(r)
    assert r.predictions > 500
    assert abs(r.mean_probability - r.share_who_came) < 0.05
    assert r.squared_error < r.constant_guess_error


def test_later_weeks_change_no_earlier_prediction(spark, sf001):
    t = Tables(spark, sf001)
    day = dt.date(2026, 6, 28)
    known = t.attendance.where(f"attendance_date <= DATE '{day}'")
    for run in (backtest_attendance_predictions, predict_next_attendance):
        assert sorted(map(str, run(t.children, known, day).collect())) == sorted(map(str, run(t.children, t.attendance, day).collect()))


def test_empty_tables_give_no_bands(spark, sf001):
    t = Tables(spark, sf001)
    assert backtest_attendance_predictions(t.children, t.attendance.where("false")).count() == 0
    assert {r.score for r in predict_next_attendance(t.children, t.attendance.where("false")).collect()} == {0.0}
