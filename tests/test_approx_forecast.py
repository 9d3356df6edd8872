import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from rollcall.functions.dates import week_start
from rollcall.plans import forecast
from rollcall.plans.reports import present
from rollcall.sources.tables import Tables


def test_forecast_recovers_a_linear_trend(spark):
    # Made-up attendance for the test: week i has 10 + 2i distinct children at one service.
    start = dt.date(2025, 1, 5)
    rows = []
    aid = 0
    for i in range(30):
        for c in range(10 + 2 * i):
            aid += 1
            rows.append((aid, c, "First Service", start + dt.timedelta(days=7 * i), True))
    att = spark.createDataFrame(rows, "attendance_id long, child_id long, service_name string, attendance_date date, was_present boolean")
    out = forecast.forecast_weekly_attendance(att, horizon=2).orderBy("weeks_ahead").collect()
    assert [r.forecast_children for r in out] == [10 + 2 * 30, 10 + 2 * 31]
    assert out[0].week_start == start + dt.timedelta(days=7 * 30) - dt.timedelta(days=6)


def test_forecast_starts_after_the_last_week_of_any_service(spark):
    # Made-up attendance: one service stops in week 3, the other begins in week 10.
    start = dt.date(2025, 1, 5)
    rows = [(w * 10 + c, c, name, start + dt.timedelta(days=7 * w), True)
            for name, weeks in (("early", range(4)), ("late", range(10, 20))) for w in weeks for c in range(6)]
    att = spark.createDataFrame(rows, "attendance_id long, child_id long, service_name string, attendance_date date, was_present boolean")
    out = forecast.forecast_weekly_attendance(att).collect()
    assert min(r.week_start for r in out) > start + dt.timedelta(days=7 * 19)
    assert {r.forecast_children for r in out if r.service_name == "late"} == {6.0}
    assert all(r.weekly_trend < 0 for r in out if r.service_name == "early")


def test_child_last_seen_long_ago_keeps_a_score(spark):
    as_of = dt.date(2026, 6, 28)
    seen = as_of - dt.timedelta(weeks=20)
    kids = spark.createDataFrame([(1, 5, True), (2, 5, True)], "child_id long, parent_id long, is_active boolean")
    att = spark.createDataFrame([(1, 1, "First Service", seen, True)], "attendance_id long, child_id long, service_name string, attendance_date date, was_present boolean")
    rows = {r.child_id: r for r in forecast.predict_next_attendance(kids, att, as_of=as_of).collect()}
    assert rows[1].last_attended == seen and rows[1].score > 0
    assert rows[2].last_attended is None and rows[2].score == 0


def test_prediction_ranks_next_week_attendees_first(spark, sf01):
    t = Tables(spark, sf01)
    cutoff = dt.date(2026, 6, 28)
    scores = forecast.predict_next_attendance(t.children, t.attendance, as_of=cutoff)
    nxt = (
        present(t.attendance)
        .where(F.col("attendance_date").between(cutoff + dt.timedelta(days=1), cutoff + dt.timedelta(days=7)))
        .select("child_id").distinct().withColumn("came", F.lit(1))
    )
    rows = scores.join(nxt, "child_id", "left").select("score", F.coalesce("came", F.lit(0)).alias("came")).collect()
    pos = [r.score for r in rows if r.came]
    neg = [r.score for r in rows if not r.came]
    assert pos and neg
    # Area under the ROC curve on the held-out week, by pairwise comparison.
    neg_sorted = sorted(neg)
    import bisect

    wins = sum(bisect.bisect_left(neg_sorted, p) + 0.5 * (bisect.bisect_right(neg_sorted, p) - bisect.bisect_left(neg_sorted, p)) for p in pos)
    auc = wins / (len(pos) * len(neg))
    assert auc > 0.6, auc
