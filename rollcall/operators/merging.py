"""Merging records that the registry holds twice.

Parents registered twice under one phone become the earliest of them and bring
their children along; then a parent's children with one name and age become the
earliest, and so does their attendance of the same service.  Each step groups
its records by key (combined map-side) and joins only groups of two or more back
to their rows, so the result is the list of records merged away and what each
became.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import clean, name_key
from rollcall.operators.ordering import materialize
from rollcall.plans import sqlterms as q

VISIT = ("child_id", "service_name", "attendance_date")


def _merged_away(rows: DataFrame, row_id: str, keys: tuple[str, ...], *extra) -> DataFrame:
    """``(row_id, kept_id)`` of every row that shares its ``keys`` with a smaller id; null keys share nothing."""
    keyed = rows.dropna(subset=list(keys))
    groups = keyed.groupBy(*keys).agg(F.min(row_id).alias("kept_id"), F.count(F.lit(1)).alias("_n"), *extra)
    repeated = groups.where(F.col("_n") > 1).drop("_n")
    return keyed.select(row_id, *keys).join(repeated, list(keys)).drop(*keys)


def _moved(rows: DataFrame, merged: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``key`` pointing to the kept record."""
    kept = merged.select(key, "kept_id")
    return rows.join(kept, key, "left").withColumn(key, F.coalesce("kept_id", key)).drop("kept_id").select(*rows.columns)


class DuplicateMerge:
    """The records merged away in each table, and the tables without them."""

    def __init__(self, tables: dict[str, DataFrame]) -> None:
        self.tables = tables

    @cached_property
    def merged_parents(self) -> DataFrame:
        phones = self.tables["parents"].select("parent_id", clean("phone_number").alias("phone"))
        return materialize(_merged_away(phones, "parent_id", ("phone",)).where("parent_id > kept_id"))

    @cached_property
    def moved_children(self) -> DataFrame:
        return _moved(self.tables["children"], self.merged_parents, "parent_id")

    @cached_property
    def merged_children(self) -> DataFrame:
        named = self.moved_children.select("child_id", "parent_id", name_key(clean("full_name")).alias("name"), "age")
        return materialize(_merged_away(named, "child_id", ("parent_id", "name", "age")).where("child_id > kept_id"))

    @cached_property
    def moved_attendance(self) -> DataFrame:
        return _moved(self.tables["attendance"], self.merged_children, "child_id")

    @cached_property
    def repeated_visits(self) -> DataFrame:
        """Every row of a repeated visit, the kept one too, with whether any of them was present."""
        visits = self.moved_attendance.select("attendance_id", *VISIT, "was_present")
        return materialize(_merged_away(visits, "attendance_id", VISIT, F.bool_or("was_present").alias("present")))

    @cached_property
    def merged_attendance(self) -> DataFrame:
        return self.repeated_visits.where("attendance_id > kept_id")

    @cached_property
    def merged(self) -> DataFrame:
        """``(table_name, row_id, kept_id)`` of every record merged away."""

        def named(table: str, rows: DataFrame, key: str) -> DataFrame:
            return rows.select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"), "kept_id")

        parents = named("parents", self.merged_parents, "parent_id")
        children = named("children", self.merged_children, "child_id")
        return parents.union(children).union(named("attendance", self.merged_attendance, "attendance_id"))

    @cached_property
    def new_tables(self) -> dict[str, DataFrame]:
        """The three tables after the merge; a kept visit was present if any of its copies was."""
        present = self.repeated_visits.where("attendance_id = kept_id AND present").select("attendance_id", "present")
        visits = self.moved_attendance.join(self.merged_attendance, "attendance_id", "left_anti")
        visits = visits.join(present, "attendance_id", "left").withColumn("was_present", F.coalesce("present", "was_present"))
        return {
            "parents": self.tables["parents"].join(self.merged_parents, "parent_id", "left_anti"),
            "children": self.moved_children.join(self.merged_children, "child_id", "left_anti"),
            "attendance": visits.select(*self.tables["attendance"].columns),
        }


MERGE_DUPLICATE_RECORDS_SQL = f"""
WITH p AS (
    SELECT parent_id, min(parent_id) OVER (PARTITION BY {q.clean('phone_number')}) AS first_id, {q.clean('phone_number')} AS phone
    FROM parents
),
pm AS (SELECT parent_id, first_id AS kept_id FROM p WHERE phone IS NOT NULL AND parent_id > first_id),
c AS (
    SELECT child_id, coalesce(kept_id, c.parent_id) AS parent_id, upper({q.clean('full_name')}) AS name, age
    FROM children c LEFT JOIN pm ON c.parent_id = pm.parent_id
),
cm AS (
    SELECT a.child_id, min(b.child_id) AS kept_id
    FROM c a JOIN c b ON a.parent_id = b.parent_id AND a.name = b.name AND a.age = b.age AND b.child_id < a.child_id
    GROUP BY a.child_id
),
v AS (
    SELECT attendance_id, coalesce(kept_id, v.child_id) AS child_id, service_name, attendance_date
    FROM attendance v LEFT JOIN cm ON v.child_id = cm.child_id
),
vm AS (
    SELECT attendance_id, min(attendance_id) OVER (PARTITION BY child_id, service_name, attendance_date) AS kept_id FROM v
    WHERE child_id IS NOT NULL AND service_name IS NOT NULL AND attendance_date IS NOT NULL
)
SELECT 'parents' AS table_name, parent_id AS row_id, kept_id FROM pm
UNION ALL SELECT 'children', child_id, kept_id FROM cm
UNION ALL SELECT 'attendance', attendance_id, kept_id FROM vm WHERE attendance_id > kept_id
"""
