"""Attendance outlook: each child's chance of coming next Sunday, how far such chances
could be trusted in past weeks, and per-service forecasts for the coming weeks.

Both are aggregations over weekly attendance, so they scale with the number of
children and weeks, not with raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import date_lit, week_start
from rollcall.operators.ordering import materialize
from rollcall.plans.reports import present

AS_OF = dt.date(2026, 12, 27)
HELD_OUT_WEEKS = 12
FIT_WEEKS = 26  # Weeks that the chances of coming are learned from.
PRIOR_WEIGHT = 10  # How many children of a situation weigh as much as the share of all.
HORIZON_WEEKS = 4


def _week(date) -> Column:
    """Number of the Monday-to-Sunday week of ``date``."""
    return F.floor((F.unix_date(date) + 3) / 7).cast("int")


def child_weeks(children: DataFrame, attendance: DataFrame, as_of=AS_OF) -> DataFrame:
    """``(child_id, weeks)``: the weeks in which each active child came until ``as_of``, ascending."""
    seen = present(attendance).where(F.col("attendance_date") <= date_lit(as_of))
    weeks = seen.groupBy("child_id").agg(F.array_sort(F.collect_set(_week("attendance_date"))).alias("weeks"))
    return weeks.join(children.where("is_active").select("child_id"), "child_id", "left_semi")


def _situations(weeks: DataFrame, first: Column, last: Column) -> DataFrame:
    """What was known of each child before each week, and whether it came.

    A situation is the share of weeks attended since the first visit (in tenths), how many of
    the last eight weeks were attended, and how long ago the last visit was.
    """
    week, before = F.col("week"), F.col("before")
    gap = week - F.element_at(before, -1)
    return (
        weeks.withColumn("week", F.explode(F.sequence(first, last)))
        .withColumn("before", F.filter("weeks", lambda w: w < week))
        .where(F.size("before") > 0)
        .select(
            "child_id",
            "week",
            F.array_contains("weeks", week).cast("int").alias("came"),
            F.least(F.floor(F.size(before) * 10 / (week - F.element_at(before, 1))), F.lit(9)).alias("share"),
            F.size(F.filter(before, lambda w: w >= week - 8)).alias("recent"),
            F.when(gap == 1, 0).when(gap <= 4, 1).when(gap <= 12, 2).otherwise(3).alias("away"),
        )
    )


_SITUATION = ["share", "recent", "away"]


def with_probability(weeks: DataFrame, first: Column, last: Column, fit_until: Column, fit_weeks: int = FIT_WEEKS) -> DataFrame:
    """Each child's situation in the weeks from ``first`` to ``last`` with its chance to come.

    That chance is the share who came among all children in the same situation, in the
    ``fit_weeks`` weeks that end with ``fit_until``.  Rare situations lean towards the share of all.
    """
    past = _situations(weeks, fit_until - (fit_weeks - 1), fit_until)
    overall = past.agg(F.coalesce((F.sum("came") + 1) / (F.count("came") + 2), F.lit(0.5)).alias("overall")).scalar()
    sums = past.groupBy(*_SITUATION).agg(F.sum("came").alias("_came"), F.count("came").alias("_all"))
    fitted = sums.select(*_SITUATION, ((F.col("_came") + PRIOR_WEIGHT * overall) / (F.col("_all") + PRIOR_WEIGHT)).alias("fitted"))
    # There are 10 x 9 x 4 situations at most.
    return (
        _situations(weeks, first, last)
        .join(F.broadcast(fitted), _SITUATION, "left")
        .select("child_id", "week", "came", F.coalesce("fitted", overall).alias("probability"))
    )


def predict_next_attendance(children: DataFrame, attendance: DataFrame, as_of=AS_OF) -> DataFrame:
    """Each active child's probability of coming in the week of the Sunday after ``as_of``.

    See :func:`with_probability`; children who never came score 0.
    """
    today = date_lit(as_of)
    sunday = F.next_day(today, "Sun")
    weeks = materialize(child_weeks(children, attendance, as_of))
    scores = with_probability(weeks, _week(sunday), _week(sunday), _week(sunday) - 1)
    seen = present(attendance).where(F.col("attendance_date") <= today)
    per_child = seen.groupBy("child_id").agg(
        F.count_distinct(_week("attendance_date")).alias("weeks_attended"), F.max("attendance_date").alias("last_attended")
    )
    active = children.where(F.col("is_active")).select("child_id", "parent_id")
    return active.join(per_child, "child_id", "left").join(scores, "child_id", "left").select(
        "child_id",
        "parent_id",
        F.coalesce("probability", F.lit(0.0)).alias("score"),
        F.coalesce("weeks_attended", F.lit(0)).cast("bigint").alias("weeks_attended"),
        "last_attended",
        sunday.alias("next_sunday"),
    )


def _held_out(children: DataFrame, attendance: DataFrame, as_of) -> DataFrame:
    """The last weeks until that of ``as_of``, predicted from what was known before the first of them was over."""
    last = _week(date_lit(as_of))
    # The whole week of that date counts.
    weeks = materialize(child_weeks(children, attendance, as_of + dt.timedelta(days=6 - as_of.weekday())))
    return with_probability(weeks, last - (HELD_OUT_WEEKS - 1), last, last - HELD_OUT_WEEKS)


def backtest_attendance_predictions(children: DataFrame, attendance: DataFrame, as_of=AS_OF) -> DataFrame:
    """Predictions for past weeks beside who came, per week and tenth of probability.

    The model is fitted on weeks before the held-out ones only, and each week is predicted from earlier ones.
    """
    rows = _held_out(children, attendance, as_of)
    came, chance = F.col("came"), F.col("probability")
    return rows.groupBy(
        F.date_from_unix_date(F.col("week") * 7 - 3).alias("week_start"),
        F.least(F.floor(chance * 10), F.lit(9)).cast("int").alias("band"),
    ).agg(
        F.count(F.lit(1)).alias("children"),
        F.avg(chance).alias("mean_probability"),
        F.sum(came).alias("attended"),
        F.sum(F.pow(chance - came, F.lit(2))).alias("squared_error"),
    )


def attendance_prediction_error(children: DataFrame, attendance: DataFrame, as_of=AS_OF) -> DataFrame:
    """The predictions' mean squared error over all held-out weeks, beside that of a constant guess.

    The guess gives every child the share who came in as many weeks before the held-out ones.
    """
    first = _week(date_lit(as_of)) - (HELD_OUT_WEEKS - 1)
    earlier = _situations(child_weeks(children, attendance, as_of), first - HELD_OUT_WEEKS, first - 1)
    guess = earlier.agg(F.avg("came")).scalar()
    came, chance = F.col("came"), F.col("probability")
    return _held_out(children, attendance, as_of).withColumn("guess", guess).agg(
        F.count(F.lit(1)).alias("predictions"),
        F.avg(chance).alias("mean_probability"),
        F.avg(came).alias("share_who_came"),
        F.avg(F.pow(chance - came, F.lit(2))).alias("squared_error"),
        F.avg(F.pow(F.col("guess") - came, F.lit(2))).alias("constant_guess_error"),
    )


def weekly_service_counts(attendance: DataFrame) -> DataFrame:
    return (
        present(attendance)
        .groupBy("service_name", week_start("attendance_date").alias("week_start"))
        .agg(F.count_distinct("child_id").alias("children"))
    )


def forecast_weekly_attendance(attendance: DataFrame, horizon: int = HORIZON_WEEKS) -> DataFrame:
    """Least-squares linear trend per service, for the weeks after the last one recorded.

    A service's series runs from its first week to the last week of any service;
    weeks without attendance count as zero.  As zeros add nothing to the sums of
    attendance, and the sums over the week numbers are known, no gaps are filled.
    """
    weekly = weekly_service_counts(attendance)
    latest = weekly.agg(F.max("week_start")).scalar()
    first = weekly.groupBy(F.col("service_name").alias("name")).agg(F.min("week_start").alias("first_week"))
    x = F.datediff("week_start", "first_week") / 7
    sums = (
        weekly.join(first, F.col("service_name").eqNullSafe(F.col("name")))
        .groupBy("service_name", "first_week")
        .agg(F.sum("children").cast("double").alias("sy"), F.sum(x * F.col("children")).alias("sxy"))
        .withColumn("last_week", latest)
        .withColumn("n", F.datediff("last_week", "first_week") / 7 + 1)
    )
    n, middle = F.col("n"), (F.col("n") - 1) / 2
    spread = n * (n * n - 1) / 12
    slope = F.when(n > 1, (F.col("sxy") - middle * F.col("sy")) / spread).otherwise(F.lit(0.0))
    ahead = sums.withColumn("slope", slope).withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    expected = F.col("sy") / n + F.col("slope") * (n - 1 + F.col("h") - middle)
    return ahead.select(
        "service_name",
        F.date_add("last_week", F.col("h") * 7).alias("week_start"),
        F.col("h").cast("int").alias("weeks_ahead"),
        F.round(F.greatest(F.lit(0.0), expected), 3).alias("forecast_children"),
        F.round("slope", 6).alias("weekly_trend"),
    )
