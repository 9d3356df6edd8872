"""One-time migration: workbook sheet rows become the registry's three tables.

Every sheet row is one parent with up to three children.  Arrival order is
``(workbook, sheet_idx, row_idx)``.  A parent is identified by the workbook's
own ``src_id``; rows without a usable id are set aside.  Children are keyed by
``(parent, upper-case name, age)`` and attendance is recorded for every
checked-in slot on the migration date.

Plan shape: the parent dedupe and the child dedupe are map-side combined
aggregations; the only other shuffles are the range partitions of the id
numbering and two key joins (source key -> parent id, child key -> child id).
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import date_lit
from rollcall.functions.text import clean, decimal_int_or_zero, is_checked_in, name_key, source_key
from rollcall.operators.ordering import dense_ids, keep_first, materialize
from rollcall.operators.scalars import count_of, one_row, scalar
from rollcall.operators.slots import unpivot_slots
from rollcall.plans import sqlterms as q
from rollcall.schemas import SLOTS

MIGRATION_DATE = dt.date(2026, 1, 26)
ARRIVAL = ("workbook", "sheet_idx", "row_idx")
PARENT_CELLS = (
    "full_name",
    "email",
    "gender",
    "role_in_church",
    "department_in_church",
    "phone_number",
    "secondary_phone_number",
    "address",
)
SLOT_FIELDS = {
    "name": "child{k}_name",
    "age": "child{k}_age",
    "gender": "child{k}_gender",
    "special_needs": "child{k}_special_needs",
    "relationship": "child{k}_relationship",
    "check_in": "child{k}_check_in",
}


def with_source_key(sheets: DataFrame) -> DataFrame:
    return sheets.withColumn("source_key", source_key("src_id"))


def rejected_rows(sheets: DataFrame) -> DataFrame:
    """Sheet rows whose ``src_id`` is null, blank or not an integer."""
    return with_source_key(sheets).where(F.col("source_key").isNull()).drop("source_key")


def sheet_child_slots(sheets: DataFrame) -> DataFrame:
    """One cleaned row per filled child slot of every sheet row."""
    slots = unpivot_slots(sheets, list(ARRIVAL), SLOT_FIELDS)
    return slots.where(clean("name").isNotNull()).select(
        *ARRIVAL,
        "slot",
        clean("name").alias("child_name"),
        decimal_int_or_zero("age").alias("age"),
        clean("gender").alias("gender"),
        clean("special_needs").alias("special_needs"),
        clean("relationship").alias("relationship"),
        is_checked_in("check_in").alias("checked_in"),
    )


def _slot_structs():
    return [
        F.struct(
            F.lit(k).cast("int").alias("slot"),
            clean(f"child{k}_name").alias("full_name"),
            name_key(clean(f"child{k}_name")).alias("name_key"),
            decimal_int_or_zero(f"child{k}_age").alias("age"),
            clean(f"child{k}_gender").alias("gender"),
            clean(f"child{k}_special_needs").alias("special_needs"),
            F.coalesce(clean(f"child{k}_relationship"), F.lit("Child")).alias("relationship_to_parent"),
            is_checked_in(f"child{k}_check_in").alias("checked_in"),
        )
        for k in SLOTS
    ]


def prepared_rows(sheets: DataFrame) -> DataFrame:
    """Every sheet row with its source key, parent cells and cleaned named slots."""
    return sheets.select(
        *ARRIVAL,
        "sheet_name",
        source_key("src_id").alias("source_key"),
        *PARENT_CELLS,
        F.array(*_slot_structs()).alias("slots"),
    )


class Migration:
    """All frames of one migration run, built lazily and shared.

    The cleaned sheet rows are written once (checkpoint) and every table is
    built from them, so the raw text is parsed a single time.
    """

    def __init__(self, sheets: DataFrame, attendance_date=MIGRATION_DATE):
        self.sheets = sheets
        self.attendance_date = attendance_date

    @cached_property
    def rows(self) -> DataFrame:
        return materialize(prepared_rows(self.sheets))

    @cached_property
    def keyed(self) -> DataFrame:
        return self.rows.where(F.col("source_key").isNotNull())

    @cached_property
    def slots(self) -> DataFrame:
        """Named slots of keyed rows, with the row's source key and service."""
        return self.keyed.select(*ARRIVAL, "source_key", "sheet_name", F.inline("slots")).where(
            F.col("full_name").isNotNull()
        )

    @cached_property
    def parent_rows(self) -> DataFrame:
        firsts = keep_first(self.keyed.select("source_key", *ARRIVAL, *PARENT_CELLS), ["source_key"], ARRIVAL)
        return dense_ids(firsts, ["source_key"], "parent_id")

    @cached_property
    def child_rows(self) -> DataFrame:
        slots = self.slots.drop("checked_in", "sheet_name")
        firsts = keep_first(slots, ["source_key", "name_key", "age"], [*ARRIVAL, "slot"])
        numbered = dense_ids(firsts, [*ARRIVAL, "slot"], "child_id")
        return numbered.join(self.parent_rows.select("source_key", "parent_id"), "source_key")

    @cached_property
    def parents(self) -> DataFrame:
        return self.parent_rows.select(
            "parent_id",
            "full_name",
            F.coalesce("email", F.lit("")).alias("email"),
            "gender",
            "role_in_church",
            "department_in_church",
            F.coalesce("phone_number", F.lit("")).alias("phone_number"),
            F.coalesce("secondary_phone_number", F.lit("")).alias("secondary_phone_number"),
            "address",
        )

    @cached_property
    def children(self) -> DataFrame:
        return self.child_rows.select(
            "child_id", "parent_id", "full_name", "age", "gender", "special_needs", "relationship_to_parent"
        )

    @cached_property
    def attendance(self) -> DataFrame:
        child_map = self.child_rows.select("source_key", "name_key", "age", "child_id")
        checked = (
            self.slots.where("checked_in")
            .select(*ARRIVAL, "slot", "source_key", "name_key", "age", F.col("sheet_name").alias("service_name"))
            .join(child_map, ["source_key", "name_key", "age"])
        )
        numbered = dense_ids(checked, [*ARRIVAL, "slot"], "attendance_id")
        return numbered.select(
            "attendance_id",
            "child_id",
            "service_name",
            date_lit(self.attendance_date).alias("attendance_date"),
            F.lit(None).cast("string").alias("check_in_time"),
            F.lit(None).cast("string").alias("check_out_time"),
            F.lit(True).alias("was_present"),
        )

    @cached_property
    def statistics(self) -> DataFrame:
        return one_row(
            self.rows.sparkSession,
            parents=count_of(self.parents),
            child_slots=count_of(self.slots),
            children=count_of(self.children),
            attendance=count_of(self.attendance),
            rejected_rows=scalar(self.rows, F.count_if(F.col("source_key").isNull())),
        )

    def tables(self) -> dict[str, DataFrame]:
        return {"parents": self.parents, "children": self.children, "attendance": self.attendance}


def migrate_parents(sheets: DataFrame) -> DataFrame:
    """One parent per source id, first row in arrival order, numbered by ascending id."""
    return Migration(sheets).parents


def migrate_children(sheets: DataFrame) -> DataFrame:
    """One child per (parent, upper-case name, age), first slot wins, numbered by arrival."""
    return Migration(sheets).children


def migrate_attendance(sheets: DataFrame, attendance_date=MIGRATION_DATE) -> DataFrame:
    """One attendance row per checked-in slot, on ``attendance_date`` and the sheet's service."""
    return Migration(sheets, attendance_date).attendance


def migration_tables(sheets: DataFrame, attendance_date=MIGRATION_DATE) -> dict[str, DataFrame]:
    return Migration(sheets, attendance_date).tables()


def migration_statistics(sheets: DataFrame, attendance_date=MIGRATION_DATE) -> DataFrame:
    """Counts of one migration run, as a one-row frame."""
    return Migration(sheets, attendance_date).statistics


def dedupe_parents_by_phone(sheets: DataFrame) -> DataFrame:
    """One row per distinct cleaned primary phone (first in arrival order);
    rows without a phone never merge and are all kept."""
    rows = sheets.select(*ARRIVAL, clean("phone_number").alias("phone"), "full_name", "email")
    with_phone = keep_first(rows.where(F.col("phone").isNotNull()), ["phone"], ARRIVAL)
    without = rows.where(F.col("phone").isNull())
    cols = [*ARRIVAL, "phone", "full_name", "email"]
    return with_phone.select(*cols).unionByName(without.select(*cols))


# Plain-SQL statements of the same results, over the raw ``service_sheets`` table.

_KEYED_SQL = f"""
keyed AS (
  SELECT *, {q.source_key('src_id')} AS source_key FROM service_sheets
  WHERE {q.source_key('src_id')} IS NOT NULL
),
parent_ids AS (
  SELECT source_key, row_number() OVER (ORDER BY source_key) AS parent_id
  FROM (SELECT DISTINCT source_key FROM keyed)
),
raw_slots AS (
{q.slot_union('keyed', 'workbook, sheet_idx, row_idx, source_key, sheet_name', {
    'name': 'child{k}_name', 'age': 'child{k}_age', 'gender': 'child{k}_gender',
    'special_needs': 'child{k}_special_needs', 'relationship': 'child{k}_relationship',
    'check_in': 'child{k}_check_in'})}
),
slots AS (
  SELECT *, {q.clean('name')} AS cname, upper({q.clean('name')}) AS ukey,
         {q.decimal_int_or_zero('age')} AS cage
  FROM raw_slots WHERE {q.clean('name')} IS NOT NULL
),
child_firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_key, ukey, cage
                                 ORDER BY workbook, sheet_idx, row_idx, slot) AS rn
    FROM slots) WHERE rn = 1
),
child_ids AS (
  SELECT c.*, row_number() OVER (ORDER BY workbook, sheet_idx, row_idx, slot) AS child_id,
         p.parent_id
  FROM child_firsts c JOIN parent_ids p USING (source_key)
)"""

MIGRATE_PARENTS_SQL = f"""
WITH {_KEYED_SQL},
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_key ORDER BY workbook, sheet_idx, row_idx) AS rn
    FROM keyed) WHERE rn = 1
)
SELECT p.parent_id, full_name, coalesce(email, '') AS email, gender, role_in_church,
       department_in_church, coalesce(phone_number, '') AS phone_number,
       coalesce(secondary_phone_number, '') AS secondary_phone_number, address
FROM firsts JOIN parent_ids p USING (source_key)
"""

MIGRATE_CHILDREN_SQL = f"""
WITH {_KEYED_SQL}
SELECT child_id, parent_id, cname AS full_name, cage AS age, {q.clean('gender')} AS gender,
       {q.clean('special_needs')} AS special_needs,
       coalesce({q.clean('relationship')}, 'Child') AS relationship_to_parent
FROM child_ids
"""

MIGRATE_ATTENDANCE_SQL = f"""
WITH {_KEYED_SQL}
SELECT row_number() OVER (ORDER BY s.workbook, s.sheet_idx, s.row_idx, s.slot) AS attendance_id,
       c.child_id, s.sheet_name AS service_name, DATE '2026-01-26' AS attendance_date,
       CAST(NULL AS VARCHAR) AS check_in_time, CAST(NULL AS VARCHAR) AS check_out_time,
       true AS was_present
FROM slots s JOIN child_ids c ON s.source_key = c.source_key AND s.ukey = c.ukey AND s.cage = c.cage
WHERE {q.checked_in('s.check_in')}
"""

MIGRATION_STATISTICS_SQL = f"""
WITH {_KEYED_SQL}
SELECT (SELECT count(*) FROM parent_ids) AS parents,
       (SELECT count(*) FROM slots) AS child_slots,
       (SELECT count(*) FROM child_ids) AS children,
       (SELECT count(*) FROM slots WHERE {q.checked_in('check_in')}) AS attendance,
       (SELECT count(*) FROM service_sheets WHERE {q.source_key('src_id')} IS NULL) AS rejected_rows
"""

SHEET_CHILD_SLOTS_SQL = f"""
WITH raw_slots AS (
{q.slot_union('service_sheets', 'workbook, sheet_idx, row_idx', {
    'name': 'child{k}_name', 'age': 'child{k}_age', 'gender': 'child{k}_gender',
    'special_needs': 'child{k}_special_needs', 'relationship': 'child{k}_relationship',
    'check_in': 'child{k}_check_in'})}
)
SELECT workbook, sheet_idx, row_idx, slot, {q.clean('name')} AS child_name,
       {q.decimal_int_or_zero('age')} AS age, {q.clean('gender')} AS gender,
       {q.clean('special_needs')} AS special_needs, {q.clean('relationship')} AS relationship,
       {q.checked_in('check_in')} AS checked_in
FROM raw_slots WHERE {q.clean('name')} IS NOT NULL
"""

DEDUPE_PARENTS_BY_PHONE_SQL = f"""
WITH rows AS (
  SELECT workbook, sheet_idx, row_idx, {q.clean('phone_number')} AS phone, full_name, email
  FROM service_sheets
)
SELECT workbook, sheet_idx, row_idx, phone, full_name, email FROM (
  SELECT *, row_number() OVER (PARTITION BY phone ORDER BY workbook, sheet_idx, row_idx) AS rn
  FROM rows WHERE phone IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT workbook, sheet_idx, row_idx, phone, full_name, email FROM rows WHERE phone IS NULL
"""
