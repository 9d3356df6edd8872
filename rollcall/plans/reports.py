"""Registry views, dashboard scorecards and charts, and rosters.

Every report is an aggregation or join over the three registry tables.  Where
a report needs a total order (roster positions) ids come from range-partitioned
numbering, never from an unpartitioned window; windows only run over results
already reduced to one row per group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import date_lit, week_start
from rollcall.functions.text import clean
from rollcall.operators.ordering import dense_ids
from rollcall.operators.scalars import count_of
from rollcall.plans import sqlterms as q

AS_OF = dt.date(2026, 12, 27)
ROSTER_TERM = "kw"


def present(attendance: DataFrame) -> DataFrame:
    """Attendance rows that count: ``was_present`` true (false and null do not)."""
    return attendance.where(F.col("was_present"))


def _count(name: str):
    return F.count(F.lit(1)).alias(name)


def _parent_contacts(parents: DataFrame) -> DataFrame:
    return parents.select(
        "parent_id",
        F.col("full_name").alias("parent_name"),
        F.col("email").alias("parent_email"),
        F.col("phone_number").alias("parent_phone"),
        F.col("secondary_phone_number").alias("secondary_phone"),
        "role_in_church",
        "department_in_church",
        F.col("is_active").alias("parent_active"),
    )


def children_with_parents(parents: DataFrame, children: DataFrame) -> DataFrame:
    """Every active child with its active parent's contact details.

    The walk-in desk parent can hold a large share of all children; adaptive
    execution splits its partition of the join.
    """
    kids = children.where(F.col("is_active")).select(
        "child_id",
        F.col("full_name").alias("child_name"),
        "age",
        "age_group",
        F.col("gender").alias("child_gender"),
        "date_of_birth",
        "special_needs",
        "relationship_to_parent",
        "parent_id",
    )
    adults = _parent_contacts(parents).where(F.col("parent_active"))
    return kids.join(adults, "parent_id").select(
        "child_id",
        "child_name",
        "age",
        "age_group",
        "child_gender",
        "date_of_birth",
        "special_needs",
        "relationship_to_parent",
        "parent_id",
        "parent_name",
        "parent_email",
        "parent_phone",
        "role_in_church",
        "department_in_church",
    )


def attendance_detail(parents: DataFrame, children: DataFrame, attendance: DataFrame) -> DataFrame:
    """Each attendance row with its child and parent, unfiltered.

    Children meet their parents first, so attendance is read and joined once,
    by child, and a parent with very many children is no key of that join.
    """
    kids = children.select(
        "child_id", F.col("full_name").alias("child_name"), "age", "age_group", "parent_id"
    )
    visits = attendance.select("attendance_id", "attendance_date", "service_name", "child_id")
    adults = parents.select("parent_id", F.col("full_name").alias("parent_name"), F.col("phone_number").alias("parent_phone"))
    return visits.join(kids.join(adults, "parent_id"), "child_id").select(
        "attendance_id",
        "attendance_date",
        "service_name",
        "child_id",
        "child_name",
        "age",
        "age_group",
        "parent_id",
        "parent_name",
        "parent_phone",
    )


def _rounded_mean_1dp(total, n):
    """Exact mean ``total / n`` rounded to one decimal, halves away from zero.

    Integer arithmetic, ``floor((20|total| + n) / 2n)`` tenths, avoids rounding
    twice through an intermediate decimal scale.
    """
    numerator = (F.abs(total) * 20 + n).cast("decimal(38,0)")
    tenths = F.floor(numerator / (F.lit(2) * n).cast("decimal(38,0)"))
    signed = F.when(total < 0, -tenths).otherwise(tenths)
    return F.when(n > 0, (signed / F.lit(10)).cast("double"))


def age_group_stats(children: DataFrame) -> DataFrame:
    """Count, mean, minimum and maximum age of active children per stored age group."""
    grouped = (
        children.where(F.col("is_active"))
        .groupBy("age_group")
        .agg(
            _count("total_children"),
            F.sum("age").alias("_sum"),
            F.count("age").alias("_n"),
            F.min("age").alias("min_age"),
            F.max("age").alias("max_age"),
        )
    )
    return grouped.select(
        "age_group",
        "total_children",
        _rounded_mean_1dp(F.col("_sum"), F.col("_n")).alias("avg_age"),
        "min_age",
        "max_age",
    ).orderBy(F.asc_nulls_last("min_age"), F.asc_nulls_last("age_group"))


def total_children(children: DataFrame) -> DataFrame:
    return children.agg(
        _count("total_children"), F.count_if(F.col("is_active")).alias("active_children")
    )


def total_parents(parents: DataFrame) -> DataFrame:
    return parents.agg(
        _count("total_parents"), F.count_if(F.col("is_active")).alias("active_parents")
    )


def _week_of(as_of):
    start = week_start(date_lit(as_of))
    return start, F.date_add(start, 6)


def weekly_attendance(attendance: DataFrame, as_of=AS_OF) -> DataFrame:
    """Distinct children present in the Monday-to-Sunday week holding ``as_of``."""
    start, end = _week_of(as_of)
    week = present(attendance).where(F.col("attendance_date").between(start, end))
    return week.agg(F.count_distinct("child_id").alias("children_attended")).select(
        start.alias("week_start"), "children_attended"
    )


def attendance_rate(children: DataFrame, attendance: DataFrame, as_of=AS_OF) -> DataFrame:
    """Children present this week as a percentage of all child rows."""
    attended = weekly_attendance(attendance, as_of)
    return attended.withColumn("total_children", count_of(children)).select(
        "week_start",
        "children_attended",
        "total_children",
        F.when(
            F.col("total_children") > 0,
            F.col("children_attended") * 100.0 / F.col("total_children"),
        ).alias("attendance_rate"),
    )


def refresh_dashboard(parents: DataFrame, children: DataFrame, attendance: DataFrame, as_of=AS_OF) -> DataFrame:
    """The dashboard's scorecards for the week holding ``as_of``."""
    rate = attendance_rate(children, attendance, as_of)
    return rate.withColumn("total_parents", count_of(parents)).select(
        "week_start", "total_children", "total_parents", "children_attended", "attendance_rate"
    )


def age_group_distribution(children: DataFrame) -> DataFrame:
    """Number and share of all child rows per stored age group."""
    groups = children.groupBy("age_group").agg(_count("children"))
    return groups.withColumn("_total", count_of(children)).select(
        "age_group", "children", (F.col("children") * 100.0 / F.col("_total")).alias("share_pct")
    )


def service_comparison(attendance: DataFrame) -> DataFrame:
    """Counting attendance per stored service name, most attended first."""
    from pyspark.sql import Window

    per_service = present(attendance).groupBy("service_name").agg(
        _count("attendance_rows"), F.count_distinct("child_id").alias("children")
    )
    # One row per distinct service name: a tiny frame, so a global rank is cheap.
    rank = F.rank().over(Window.orderBy(F.desc("attendance_rows")))
    return per_service.select("service_name", "attendance_rows", "children", rank.alias("rank"))


def relationship_preview(children: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` children with the smallest ids: gender and relationship as stored."""
    return (
        children.orderBy("child_id")
        .limit(n)
        .select("child_id", "full_name", "gender", "relationship_to_parent")
    )


def roster_search(parents: DataFrame, children: DataFrame, term: str = ROSTER_TERM) -> DataFrame:
    """Active children whose name, parent's name or parent's phone matches ``term``.

    Positions number the matches by child name (binary order, nulls last), then id.
    """
    rows = children_with_parents(parents, children)
    if term:
        needle = F.lit(term.lower())
        rows = rows.where(
            F.coalesce(F.lower("child_name").contains(needle), F.lit(False))
            | F.coalesce(F.lower("parent_name").contains(needle), F.lit(False))
            | F.coalesce(F.col("parent_phone").contains(F.lit(term)), F.lit(False))
        )
    rows = rows.select(
        "child_id", "child_name", "age", "age_group", "parent_name", "parent_phone", "parent_email"
    )
    return dense_ids(rows, [F.asc_nulls_last("child_name"), F.col("child_id")], "position").select(
        "child_id", "child_name", "age", "age_group", "parent_name", "parent_phone", "parent_email", "position"
    )


def special_needs_roster(parents: DataFrame, children: DataFrame) -> DataFrame:
    """Active children with special needs, their allergies and every parent contact."""
    kids = children.where(F.col("is_active") & clean("special_needs").isNotNull()).select(
        "child_id",
        F.col("full_name").alias("child_name"),
        "age",
        clean("special_needs").alias("special_needs"),
        "allergies",
        "parent_id",
    )
    adults = _parent_contacts(parents).where(F.col("parent_active"))
    return kids.join(adults, "parent_id").select(
        "child_id",
        "child_name",
        "age",
        "special_needs",
        "allergies",
        "parent_id",
        "parent_name",
        "parent_phone",
        "secondary_phone",
        "parent_email",
    )


def weekly_trend(attendance: DataFrame) -> DataFrame:
    """Distinct children per week, gaps filled, with change against the previous week."""
    weekly = (
        present(attendance)
        .withColumn("week_start", week_start("attendance_date"))
        .groupBy("week_start")
        .agg(F.count_distinct("child_id").alias("children"), _count("attendance_rows"))
    )
    span = weekly.agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
    weeks = span.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_start")
    )
    filled = weeks.join(weekly, "week_start", "left").select(
        "week_start",
        F.coalesce("children", F.lit(0)).alias("children"),
        F.coalesce("attendance_rows", F.lit(0)).alias("attendance_rows"),
    )
    previous = filled.select(
        F.date_add("week_start", 7).alias("week_start"), F.col("children").alias("_prev")
    )
    out = filled.join(previous, "week_start", "left")
    change = F.col("children") - F.col("_prev")
    return out.select(
        "week_start",
        "children",
        "attendance_rows",
        change.alias("change"),
        F.when(F.col("_prev") > 0, change * 100.0 / F.col("_prev")).alias("pct_change"),
    )


def service_attendance_by_date(attendance: DataFrame) -> DataFrame:
    return (
        present(attendance)
        .groupBy("attendance_date", "service_name")
        .agg(_count("attendance_rows"), F.count_distinct("child_id").alias("children"))
    )


def parents_without_children(parents: DataFrame, children: DataFrame) -> DataFrame:
    has_children = children.select("parent_id").where(F.col("parent_id").isNotNull())
    return parents.join(has_children, "parent_id", "left_anti").select(
        "parent_id", "full_name", "phone_number", "email", "is_active"
    )


# Plain-SQL statements of the same results.

def _present_sql() -> str:
    return "(SELECT * FROM attendance WHERE was_present)"


CHILDREN_WITH_PARENTS_SQL = """
SELECT c.child_id, c.full_name AS child_name, c.age, c.age_group, c.gender AS child_gender,
       c.date_of_birth, c.special_needs, c.relationship_to_parent, p.parent_id,
       p.full_name AS parent_name, p.email AS parent_email, p.phone_number AS parent_phone,
       p.role_in_church, p.department_in_church
FROM children c JOIN parents p ON c.parent_id = p.parent_id
WHERE c.is_active AND p.is_active
"""

ATTENDANCE_DETAIL_SQL = """
SELECT a.attendance_id, a.attendance_date, a.service_name, c.child_id, c.full_name AS child_name,
       c.age, c.age_group, p.parent_id, p.full_name AS parent_name, p.phone_number AS parent_phone
FROM attendance a JOIN children c ON a.child_id = c.child_id JOIN parents p ON c.parent_id = p.parent_id
"""

AGE_GROUP_STATS_SQL = """
SELECT age_group, count(*) AS total_children,
       CASE WHEN count(age) > 0 THEN
         (CASE WHEN sum(age) < 0 THEN -1 ELSE 1 END)
         * floor((abs(sum(age)) * 20 + count(age)) / (2 * count(age))) / 10.0 END AS avg_age,
       min(age) AS min_age, max(age) AS max_age
FROM children WHERE is_active GROUP BY age_group
"""

TOTAL_CHILDREN_SQL = """
SELECT count(*) AS total_children, count(*) FILTER (WHERE is_active) AS active_children FROM children
"""

TOTAL_PARENTS_SQL = """
SELECT count(*) AS total_parents, count(*) FILTER (WHERE is_active) AS active_parents FROM parents
"""


def weekly_attendance_sql(as_of: str = AS_OF.isoformat()) -> str:
    ws = q.week_start(f"DATE '{as_of}'")
    return f"""
SELECT {ws} AS week_start, count(DISTINCT child_id) AS children_attended
FROM attendance WHERE was_present AND attendance_date BETWEEN {ws} AND {ws} + INTERVAL 6 DAY
"""


WEEKLY_ATTENDANCE_SQL = weekly_attendance_sql()

ATTENDANCE_RATE_SQL = f"""
WITH w AS ({WEEKLY_ATTENDANCE_SQL}), t AS (SELECT count(*) AS total_children FROM children)
SELECT week_start, children_attended, total_children,
       CASE WHEN total_children > 0 THEN children_attended * 100.0 / total_children END AS attendance_rate
FROM w, t
"""

REFRESH_DASHBOARD_SQL = f"""
WITH r AS ({ATTENDANCE_RATE_SQL}), p AS (SELECT count(*) AS total_parents FROM parents)
SELECT week_start, total_children, total_parents, children_attended, attendance_rate FROM r, p
"""

AGE_GROUP_DISTRIBUTION_SQL = """
SELECT age_group, count(*) AS children, count(*) * 100.0 / (SELECT count(*) FROM children) AS share_pct
FROM children GROUP BY age_group
"""

SERVICE_COMPARISON_SQL = f"""
SELECT service_name, count(*) AS attendance_rows, count(DISTINCT child_id) AS children,
       CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM {_present_sql()} GROUP BY service_name
"""

RELATIONSHIP_PREVIEW_SQL = """
SELECT child_id, full_name, gender, relationship_to_parent FROM children ORDER BY child_id LIMIT 10
"""

ROSTER_SEARCH_SQL = f"""
WITH cwp AS ({CHILDREN_WITH_PARENTS_SQL})
SELECT child_id, child_name, age, age_group, parent_name, parent_phone, parent_email,
       row_number() OVER (ORDER BY child_name ASC NULLS LAST, child_id) AS position
FROM cwp
WHERE coalesce(contains(lower(child_name), 'kw'), false) OR coalesce(contains(lower(parent_name), 'kw'), false)
   OR coalesce(contains(parent_phone, 'kw'), false)
"""

SPECIAL_NEEDS_ROSTER_SQL = f"""
SELECT c.child_id, c.full_name AS child_name, c.age, {q.clean('c.special_needs')} AS special_needs,
       c.allergies, p.parent_id, p.full_name AS parent_name, p.phone_number AS parent_phone,
       p.secondary_phone_number AS secondary_phone, p.email AS parent_email
FROM children c JOIN parents p ON c.parent_id = p.parent_id
WHERE c.is_active AND p.is_active AND {q.clean('c.special_needs')} IS NOT NULL
"""

WEEKLY_TREND_SQL = f"""
WITH weekly AS (
  SELECT {q.week_start('attendance_date')} AS week_start, count(DISTINCT child_id) AS children,
         count(*) AS attendance_rows
  FROM {_present_sql()} GROUP BY 1
),
weeks AS (
  SELECT CAST(unnest(generate_series((SELECT min(week_start) FROM weekly),
                                     (SELECT max(week_start) FROM weekly), INTERVAL 7 DAY)) AS DATE) AS week_start
),
filled AS (
  SELECT w.week_start, coalesce(k.children, 0) AS children, coalesce(k.attendance_rows, 0) AS attendance_rows
  FROM weeks w LEFT JOIN weekly k USING (week_start)
)
SELECT week_start, children, attendance_rows,
       children - lag(children) OVER (ORDER BY week_start) AS change,
       CASE WHEN lag(children) OVER (ORDER BY week_start) > 0 THEN
         (children - lag(children) OVER (ORDER BY week_start)) * 100.0 / lag(children) OVER (ORDER BY week_start)
       END AS pct_change
FROM filled
"""

SERVICE_ATTENDANCE_BY_DATE_SQL = f"""
SELECT attendance_date, service_name, count(*) AS attendance_rows, count(DISTINCT child_id) AS children
FROM {_present_sql()} GROUP BY attendance_date, service_name
"""

PARENTS_WITHOUT_CHILDREN_SQL = """
SELECT parent_id, full_name, phone_number, email, is_active FROM parents p
WHERE NOT EXISTS (SELECT 1 FROM children c WHERE c.parent_id = p.parent_id)
"""
