"""Attendance history per child and family: first visits, streaks, lapses.

All reports first reduce attendance to distinct (child, date) or
(child, week) pairs.  A child attends at most one row per week there, so the
per-child window of the streak report holds at most one row per calendar
week, however many rows the raw table holds for that child.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import date_lit, week_start
from rollcall.plans import sqlterms as q
from rollcall.plans.reports import present

AS_OF = dt.date(2026, 12, 27)
_EPOCH_MONDAY = dt.date(1970, 1, 5)


def child_attendance_history(attendance: DataFrame) -> DataFrame:
    rows = present(attendance)
    return rows.groupBy("child_id").agg(
        F.count_distinct("service_name", "attendance_date").alias("services_attended"),
        F.min("attendance_date").alias("first_date"),
        F.max("attendance_date").alias("last_date"),
        F.count_distinct(week_start("attendance_date")).alias("weeks_attended"),
    )


def family_attendance_summary(children: DataFrame, attendance: DataFrame) -> DataFrame:
    rows = present(attendance).join(children.select("child_id", "parent_id"), "child_id")
    return rows.groupBy("parent_id").agg(
        F.count_distinct("child_id").alias("children_attended"),
        F.count_distinct("child_id", "service_name", "attendance_date").alias("visits"),
        F.max("attendance_date").alias("last_date"),
    )


def first_time_attendees_by_week(attendance: DataFrame) -> DataFrame:
    firsts = present(attendance).groupBy("child_id").agg(F.min("attendance_date").alias("first_date"))
    return (
        firsts.groupBy(week_start("first_date").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("new_children"))
    )


def lapsed_children(attendance: DataFrame, as_of=AS_OF, min_dates: int = 3) -> DataFrame:
    """Regular in the earlier window (as_of-83 .. as_of-28) but absent in the last four weeks."""
    today = date_lit(as_of)
    early_lo, early_hi = F.date_sub(today, 83), F.date_sub(today, 28)
    recent_lo = F.date_sub(today, 27)
    # Whoever is listed came in the earlier window, so older rows can't matter.
    rows = present(attendance).where(F.col("attendance_date").between(early_lo, today))
    d = F.col("attendance_date")
    per_child = rows.groupBy("child_id").agg(
        F.count_distinct(F.when(d.between(early_lo, early_hi), d)).alias("earlier_dates"),
        F.count_if(d.between(recent_lo, today)).alias("_recent"),
        F.max(d).alias("last_date"),
    )
    return per_child.where(
        (F.col("earlier_dates") >= min_dates) & (F.col("_recent") == 0)
    ).select("child_id", "earlier_dates", "last_date")


def attendance_retention(attendance: DataFrame) -> DataFrame:
    """How many children of each month's newcomers attend in every later month.

    A child belongs to the month of its first attendance and counts once a month.
    Rows run to the latest month with any attendance, 0 children included.
    """
    months = present(attendance).select("child_id", F.trunc("attendance_date", "month").alias("month")).distinct()
    firsts = months.groupBy("child_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = (
        months.join(firsts, "child_id")
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("children_attending"))
    )
    # One row per month from here on.
    latest = months.agg(F.max("month")).scalar()
    span = F.sequence(F.lit(0), F.months_between(latest, "cohort_month").cast("int"))
    cohorts = firsts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        cohorts.select("cohort_month", "cohort_size", F.explode(span).alias("months_since"))
        .join(active, ["cohort_month", "months_since"], "left")
        .withColumn("children_attending", F.coalesce("children_attending", F.lit(0).cast("long")))
        .select(
            "cohort_month", "months_since", "cohort_size", "children_attending",
            (F.col("children_attending") / F.col("cohort_size")).alias("retention"),
        )
    )


def attendance_streaks(attendance: DataFrame) -> DataFrame:
    """Longest run of consecutive attended weeks per child (gaps and islands)."""
    weeks = (
        present(attendance)
        .select("child_id", week_start("attendance_date").alias("week_start"))
        .distinct()
        .withColumn(
            "week_no", (F.datediff("week_start", date_lit(_EPOCH_MONDAY)) / 7).cast("bigint")
        )
    )
    ordered = Window.partitionBy("child_id").orderBy("week_no")
    islands = weeks.withColumn("island", F.col("week_no") - F.row_number().over(ordered))
    runs = islands.groupBy("child_id", "island").agg(
        F.count(F.lit(1)).alias("length"), F.min("week_start").alias("start")
    )
    best = runs.groupBy("child_id").agg(
        F.min(F.struct((-F.col("length")).alias("neg"), F.col("start"))).alias("best"),
        F.sum("length").alias("weeks_attended"),
    )
    return best.select(
        "child_id",
        (-F.col("best.neg")).cast("int").alias("longest_streak"),
        F.col("best.start").alias("streak_start"),
        F.col("weeks_attended").cast("bigint").alias("weeks_attended"),
    )


def weekly_service_age_matrix(children: DataFrame, attendance: DataFrame) -> DataFrame:
    rows = present(attendance).join(children.select("child_id", "age_group"), "child_id")
    return rows.groupBy(
        week_start("attendance_date").alias("week_start"), "service_name", "age_group"
    ).agg(F.count_distinct("child_id").alias("children"))


# Plain-SQL statements of the same results.

_PRESENT = "(SELECT * FROM attendance WHERE was_present)"

CHILD_ATTENDANCE_HISTORY_SQL = f"""
SELECT child_id, count(DISTINCT (service_name, attendance_date)) AS services_attended,
       min(attendance_date) AS first_date, max(attendance_date) AS last_date,
       count(DISTINCT {q.week_start('attendance_date')}) AS weeks_attended
FROM {_PRESENT} GROUP BY child_id
"""

FAMILY_ATTENDANCE_SUMMARY_SQL = f"""
SELECT c.parent_id, count(DISTINCT a.child_id) AS children_attended,
       count(DISTINCT (a.child_id, a.service_name, a.attendance_date)) AS visits,
       max(a.attendance_date) AS last_date
FROM {_PRESENT} a JOIN children c ON a.child_id = c.child_id GROUP BY c.parent_id
"""

FIRST_TIME_ATTENDEES_BY_WEEK_SQL = f"""
SELECT {q.week_start('first_date')} AS week_start, count(*) AS new_children
FROM (SELECT child_id, min(attendance_date) AS first_date FROM {_PRESENT} GROUP BY child_id)
GROUP BY 1
"""


def lapsed_children_sql(as_of: str = AS_OF.isoformat()) -> str:
    t = f"DATE '{as_of}'"
    return f"""
SELECT child_id,
       count(DISTINCT attendance_date) FILTER (WHERE attendance_date BETWEEN {t} - INTERVAL 83 DAY
                                                AND {t} - INTERVAL 28 DAY) AS earlier_dates,
       max(attendance_date) AS last_date
FROM {_PRESENT} WHERE attendance_date <= {t}
GROUP BY child_id
HAVING count(DISTINCT attendance_date) FILTER (WHERE attendance_date BETWEEN {t} - INTERVAL 83 DAY
                                                AND {t} - INTERVAL 28 DAY) >= 3
   AND count(*) FILTER (WHERE attendance_date BETWEEN {t} - INTERVAL 27 DAY AND {t}) = 0
"""


LAPSED_CHILDREN_SQL = lapsed_children_sql()

ATTENDANCE_STREAKS_SQL = f"""
WITH weeks AS (
  SELECT DISTINCT child_id, {q.week_start('attendance_date')} AS week_start FROM {_PRESENT}
),
islands AS (
  SELECT *, date_diff('day', DATE '1970-01-05', week_start) / 7
            - row_number() OVER (PARTITION BY child_id ORDER BY week_start) AS island
  FROM weeks
),
runs AS (SELECT child_id, island, count(*) AS length, min(week_start) AS start FROM islands GROUP BY ALL)
SELECT child_id, CAST(max(length) AS INTEGER) AS longest_streak,
       arg_min(start, (-length, start)) AS streak_start, CAST(sum(length) AS BIGINT) AS weeks_attended
FROM runs GROUP BY child_id
"""

WEEKLY_SERVICE_AGE_MATRIX_SQL = f"""
SELECT {q.week_start('a.attendance_date')} AS week_start, a.service_name, c.age_group,
       count(DISTINCT a.child_id) AS children
FROM {_PRESENT} a JOIN children c ON a.child_id = c.child_id GROUP BY ALL
"""

ATTENDANCE_RETENTION_SQL = """
WITH months AS (
  SELECT DISTINCT child_id, CAST(date_trunc('month', attendance_date) AS DATE) AS month
  FROM attendance WHERE was_present),
firsts AS (SELECT child_id, min(month) AS cohort_month FROM months GROUP BY child_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month),
steps AS (
  SELECT cohort_month, cohort_size, CAST(unnest(range(0, date_diff('month', cohort_month, (SELECT max(month) FROM months)) + 1)) AS INTEGER) AS m
  FROM sizes)
SELECT s.cohort_month, s.m AS months_since, s.cohort_size, count(a.child_id) AS children_attending,
       count(a.child_id) / s.cohort_size AS retention
FROM steps s LEFT JOIN (
  SELECT child_id, cohort_month, date_diff('month', cohort_month, month) AS m FROM months JOIN firsts USING (child_id)
) a ON a.cohort_month = s.cohort_month AND a.m = s.m
GROUP BY s.cohort_month, s.m, s.cohort_size
"""
