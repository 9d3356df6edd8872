"""The staff change log: field updates, deactivations and deletions.

Changes are applied as set operations that produce new table versions; the
stored tables are never modified in place.  A change names one record
(``parent_id`` or ``child_id``).  Changes to unknown records, and updates whose
value cannot be stored in the column, are set aside with a reason.  Per
(record, field) the change with the latest ``changed_at`` wins (ties go to the
larger ``change_id``), so late-recorded changes count by when they take effect.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import age_from_dob, date_lit
from rollcall.functions.registry import age_group, default_relationship
from rollcall.operators.ordering import keep_last, materialize
from rollcall.operators.scalars import count_of, one_row
from rollcall.plans import sqlterms as q

AS_OF = dt.date(2026, 12, 27)
ENTITY_TABLES = {"parent": ("parents", "parent_id"), "child": ("children", "child_id")}
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DMY_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_change_date(c) -> "F.Column":
    """``yyyy-MM-dd`` or ``d/M/yyyy`` text as a date, else null."""
    v = F.col(c) if isinstance(c, str) else c
    return (
        F.when(v.rlike(_ISO_DATE), F.to_date(F.try_to_timestamp(v, F.lit("yyyy-MM-dd"))))
        .when(v.rlike(_DMY_DATE), F.to_date(F.try_to_timestamp(v, F.lit("d/M/yyyy"))))
    )


def _typed_value_ok(field, value):
    return (
        field.isNull()
        | value.isNull()
        | ((field == "age") & value.rlike(_INTEGER_TEXT) & value.try_cast("int").isNotNull())
        | ((field == "date_of_birth") & parse_change_date(value).isNotNull())
        | ~field.isin("age", "date_of_birth")
    )


def classified_changes(changes: DataFrame, parents: DataFrame, children: DataFrame) -> DataFrame:
    """Distinct changes with entity, record_id and a ``problem`` (null when usable).

    The change log is small next to the registry, so known records are found
    by joining the tables' id columns to the distinct ids the log names (a
    join adaptive execution can broadcast from the log's side), not by
    shuffling every id of the registry.
    """
    distinct = changes.dropDuplicates(["change_id"])
    tagged = distinct.select(
        "*",
        F.when(F.col("parent_id").isNotNull(), F.lit("parent"))
        .when(F.col("child_id").isNotNull(), F.lit("child"))
        .alias("entity"),
        F.coalesce("parent_id", "child_id").alias("record_id"),
    )
    named = tagged.select("entity", "record_id").where(F.col("entity").isNotNull()).distinct()
    known_parents = parents.select(F.col("parent_id").alias("record_id")).join(
        named.where(F.col("entity") == "parent").select("record_id"), "record_id"
    ).select(F.lit("parent").alias("entity"), "record_id")
    known_children = children.select(F.col("child_id").alias("record_id")).join(
        named.where(F.col("entity") == "child").select("record_id"), "record_id"
    ).select(F.lit("child").alias("entity"), "record_id")
    known = known_parents.unionByName(known_children).distinct().withColumn("_known", F.lit(True))
    joined = tagged.join(known, ["entity", "record_id"], "left")
    field, value = F.col("field_name"), F.col("new_value")
    problem = (
        F.when(F.col("_known").isNull(), F.lit("unknown_record"))
        .when(~F.col("action").isin("update", "deactivate", "delete"), F.lit("unknown_action"))
        .when((F.col("action") == "update") & ~_typed_value_ok(field, value), F.lit("bad_value"))
    )
    return joined.withColumn("problem", problem).drop("_known")


def set_aside_changes(changes, parents, children) -> DataFrame:
    return ChangeSet(changes, parents, children).set_aside


class ChangeSet:
    """The change log resolved against the registry, each derived set written once.

    The log is small next to the tables; writing its classified rows, latest
    field values, deactivations and removed ids once keeps every later step
    (new table versions, summaries) a join against a small, stored frame.
    """

    def __init__(self, changes: DataFrame, parents: DataFrame, children: DataFrame):
        self.changes = changes
        self.parents = parents
        self.children = children

    @cached_property
    def classified(self) -> DataFrame:
        return materialize(classified_changes(self.changes, self.parents, self.children))

    @cached_property
    def usable(self) -> DataFrame:
        return self.classified.where(F.col("problem").isNull())

    @cached_property
    def set_aside(self) -> DataFrame:
        return self.classified.where(F.col("problem").isNotNull())

    @cached_property
    def field_updates(self) -> DataFrame:
        """Latest value per (entity, record, field)."""
        updates = self.usable.where(F.col("action") == "update")
        latest = keep_last(
            updates.select("entity", "record_id", "field_name", "changed_at", "change_id", "new_value"),
            ["entity", "record_id", "field_name"],
            ["changed_at", "change_id"],
        )
        return materialize(latest.select("entity", "record_id", "field_name", "new_value", "changed_at"))

    @cached_property
    def deactivations(self) -> DataFrame:
        """Records with a deactivation: is_active false, stamped with the latest one."""
        rows = self.usable.where(F.col("action") == "deactivate")
        return materialize(
            rows.groupBy("entity", "record_id").agg(
                F.lit(False).alias("is_active"), F.max("changed_at").alias("updated_at")
            )
        )

    @cached_property
    def dead_parents(self) -> DataFrame:
        deletes = self.usable.where((F.col("action") == "delete") & (F.col("entity") == "parent"))
        return materialize(deletes.select(F.col("record_id").alias("parent_id")).distinct())

    @cached_property
    def dead_children(self) -> DataFrame:
        """Children named by a deletion, and every child of a deleted parent."""
        named = self.usable.where((F.col("action") == "delete") & (F.col("entity") == "child")).select(
            F.col("record_id").alias("child_id")
        )
        cascaded = self.children.join(self.dead_parents, "parent_id", "left_semi").select("child_id")
        return materialize(named.unionByName(cascaded).distinct())


def apply_field_updates(changes: DataFrame, parents: DataFrame, children: DataFrame) -> DataFrame:
    """Latest value per (entity, record, field)."""
    return ChangeSet(changes, parents, children).field_updates


def soft_delete(changes: DataFrame, parents: DataFrame, children: DataFrame) -> DataFrame:
    """Records with a deactivation: is_active false, stamped with the latest one."""
    return ChangeSet(changes, parents, children).deactivations


def _removal_rows(cs: ChangeSet, attendance: DataFrame) -> DataFrame:
    visits = attendance.join(cs.dead_children, "child_id", "left_semi").select(
        F.lit("attendance").alias("table_name"), F.col("attendance_id").alias("row_id")
    )
    return (
        cs.dead_parents.select(F.lit("parents").alias("table_name"), F.col("parent_id").alias("row_id"))
        .unionByName(cs.dead_children.select(F.lit("children").alias("table_name"), F.col("child_id").alias("row_id")))
        .unionByName(visits.distinct())
    )


def cascade_delete(changes: DataFrame, parents: DataFrame, children: DataFrame, attendance: DataFrame) -> DataFrame:
    """Rows removed by deletions: named parents and children, a deleted parent's
    children, and every removed child's attendance."""
    return _removal_rows(ChangeSet(changes, parents, children), attendance)


def derived_columns(as_of=AS_OF) -> dict[str, Column]:
    """Age from the birth date, the age group, and the default relationship, by column name."""
    age = F.when(F.col("date_of_birth").isNotNull(), age_from_dob("date_of_birth", as_of)).otherwise(F.col("age"))
    return {
        "age": age,
        "age_group": F.when(age.isNotNull(), age_group(age)).otherwise(F.col("age_group")),
        "relationship_to_parent": default_relationship("relationship_to_parent", "gender"),
    }


def derive_child_fields(children: DataFrame, as_of=AS_OF) -> DataFrame:
    """Each child's age from its birth date, age group and default relationship."""
    return children.select("child_id", *[c.alias(name) for name, c in derived_columns(as_of).items()])


def refresh_child_fields(children: DataFrame, as_of=AS_OF) -> DataFrame:
    """The children table with derived fields rewritten, other columns unchanged."""
    return children.withColumns(derived_columns(as_of))


def stale_age_groups(children: DataFrame, as_of=AS_OF) -> DataFrame:
    """Children whose stored age or age group differs from the derived one."""
    derived = derived_columns(as_of)
    both = children.select(
        "child_id",
        F.col("age").alias("stored_age"),
        derived["age"].alias("derived_age"),
        F.col("age_group").alias("stored_group"),
        derived["age_group"].alias("derived_group"),
    )
    return both.where(
        ~F.col("stored_age").eqNullSafe(F.col("derived_age"))
        | ~F.col("stored_group").eqNullSafe(F.col("derived_group"))
    )


_EDITED = "__edited"


def _apply_to_table(table: DataFrame, key: str, entity: str, updates: DataFrame, deactivations: DataFrame) -> DataFrame:
    """Set updated fields, deactivate, and stamp ``updated_at`` on changed records.

    A column is added that tells whether the record has field updates.
    """
    mine = updates.where(F.col("entity") == entity)
    per_record = mine.groupBy(F.col("record_id").alias(key)).agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("field_name").isNotNull(), F.struct("field_name", "new_value")))
        ).alias("_set"),
        F.max("changed_at").alias("_stamp"),
    )
    off = deactivations.where(F.col("entity") == entity).select(
        F.col("record_id").alias(key), F.col("updated_at").alias("_off_at")
    )
    joined = table.join(per_record, key, "left").join(off, key, "left")
    columns = {}
    for field in table.schema.fields:
        name = field.name
        if name in (key, "created_at", "updated_at", "is_active"):
            continue
        present_ = F.map_contains_key(F.col("_set"), F.lit(name))
        raw = F.col("_set")[name]
        if name == "date_of_birth":
            value = parse_change_date(raw)
        else:
            value = raw.try_cast(field.dataType)
        columns[name] = F.when(F.coalesce(present_, F.lit(False)), value).otherwise(F.col(name))
    stamp = F.greatest("_stamp", "_off_at")
    columns["updated_at"] = F.coalesce(stamp, F.col("updated_at"))
    columns["is_active"] = F.when(F.col("_off_at").isNotNull(), F.lit(False)).otherwise(F.col("is_active"))
    return joined.withColumns(columns).select(*table.columns, F.col("_set").isNotNull().alias(_EDITED))


def apply_admin_changes(
    changes: DataFrame, parents: DataFrame, children: DataFrame, attendance: DataFrame, as_of=AS_OF,
    change_set: ChangeSet | None = None,
) -> dict[str, DataFrame]:
    """New versions of the three tables after the change log."""
    cs = change_set or ChangeSet(changes, parents, children)
    updates, deactivations = cs.field_updates, cs.deactivations
    changed_parents = _apply_to_table(parents, "parent_id", "parent", updates, deactivations).drop(_EDITED)
    new_parents = changed_parents.join(cs.dead_parents, "parent_id", "left_anti")
    changed_children = _apply_to_table(children, "child_id", "child", updates, deactivations)
    # Fields are derived anew for edited children only, in the same pass over the table.
    derived = {c: F.when(F.col(_EDITED), value).otherwise(F.col(c)) for c, value in derived_columns(as_of).items()}
    new_children = changed_children.withColumns(derived).drop(_EDITED).join(cs.dead_children, "child_id", "left_anti")
    new_attendance = attendance.join(cs.dead_children, "child_id", "left_anti")
    return {"parents": new_parents, "children": new_children, "attendance": new_attendance}


def change_summary(changes, parents, children, attendance, change_set: ChangeSet | None = None) -> DataFrame:
    """Per table: records updated (not deleted), rows deleted, rows after."""
    cs = change_set or ChangeSet(changes, parents, children)
    changed = (
        cs.field_updates.select("entity", "record_id")
        .unionByName(cs.deactivations.select("entity", "record_id"))
        .distinct()
    )

    def summary(table_name, table, key, entity, dead):
        updated = count_of(
            changed.where(F.col("entity") == entity).select(F.col("record_id").alias(key)).join(dead, key, "left_anti")
        )
        rows = count_of(table)
        deleted = count_of(table.select(key).join(dead, key, "left_semi"))
        return one_row(
            table.sparkSession,
            table_name=F.lit(table_name),
            rows_updated=updated,
            rows_deleted=deleted,
            rows_after=rows - deleted,
        )

    return (
        summary("parents", parents, "parent_id", "parent", cs.dead_parents)
        .unionByName(summary("children", children, "child_id", "child", cs.dead_children))
        .unionByName(
            summary("attendance", attendance, "child_id", "none", cs.dead_children).withColumn(
                "rows_updated", F.lit(0).cast("bigint")
            )
        )
    )


# Plain-SQL statements of the same results.

_CHANGES_SQL = r"""
distinct_changes AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_id) AS rn FROM admin_changes) WHERE rn = 1
),
tagged AS (
  SELECT *, CASE WHEN parent_id IS NOT NULL THEN 'parent' WHEN child_id IS NOT NULL THEN 'child' END AS entity,
         coalesce(parent_id, child_id) AS record_id
  FROM distinct_changes
),
usable AS (
  SELECT * FROM tagged t
  WHERE ((entity = 'parent' AND EXISTS (SELECT 1 FROM parents p WHERE p.parent_id = t.record_id))
      OR (entity = 'child' AND EXISTS (SELECT 1 FROM children c WHERE c.child_id = t.record_id)))
    AND action IN ('update', 'deactivate', 'delete')
    AND NOT (action = 'update' AND new_value IS NOT NULL AND field_name IS NOT NULL AND (
          (field_name = 'age' AND NOT (regexp_full_match(new_value, '[+-]?[0-9]+') AND try_cast(new_value AS INTEGER) IS NOT NULL))
       OR (field_name = 'date_of_birth' AND NOT (
             (regexp_full_match(new_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(new_value, '%Y-%m-%d') IS NOT NULL)
          OR (regexp_full_match(new_value, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(new_value, '%d/%m/%Y') IS NOT NULL)))))
),
latest AS (
  SELECT entity, record_id, field_name, new_value, changed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY entity, record_id, field_name ORDER BY changed_at DESC, change_id DESC) AS rk
    FROM usable WHERE action = 'update') WHERE rk = 1
),
deactivated AS (
  SELECT entity, record_id, false AS is_active, max(changed_at) AS updated_at
  FROM usable WHERE action = 'deactivate' GROUP BY entity, record_id
),
dead_parents AS (SELECT DISTINCT record_id AS parent_id FROM usable WHERE action = 'delete' AND entity = 'parent'),
dead_children AS (
  SELECT record_id AS child_id FROM usable WHERE action = 'delete' AND entity = 'child'
  UNION SELECT child_id FROM children WHERE parent_id IN (SELECT parent_id FROM dead_parents)
)"""

APPLY_FIELD_UPDATES_SQL = f"WITH {_CHANGES_SQL}\nSELECT entity, record_id, field_name, new_value, changed_at FROM latest"

SOFT_DELETE_SQL = f"WITH {_CHANGES_SQL}\nSELECT entity, record_id, is_active, updated_at FROM deactivated"

CASCADE_DELETE_SQL = f"""WITH {_CHANGES_SQL}
SELECT 'parents' AS table_name, parent_id AS row_id FROM dead_parents
UNION ALL SELECT 'children', child_id FROM dead_children
UNION ALL SELECT DISTINCT 'attendance', attendance_id FROM attendance WHERE child_id IN (SELECT child_id FROM dead_children)
"""

APPLY_ADMIN_CHANGES_SQL = f"""WITH {_CHANGES_SQL},
changed AS (SELECT entity, record_id FROM latest UNION SELECT entity, record_id FROM deactivated)
SELECT 'parents' AS table_name,
       (SELECT count(*) FROM changed WHERE entity = 'parent' AND record_id NOT IN (SELECT parent_id FROM dead_parents)) AS rows_updated,
       (SELECT count(*) FROM parents WHERE parent_id IN (SELECT parent_id FROM dead_parents)) AS rows_deleted,
       (SELECT count(*) FROM parents WHERE parent_id NOT IN (SELECT parent_id FROM dead_parents)) AS rows_after
UNION ALL
SELECT 'children',
       (SELECT count(*) FROM changed WHERE entity = 'child' AND record_id NOT IN (SELECT child_id FROM dead_children)),
       (SELECT count(*) FROM children WHERE child_id IN (SELECT child_id FROM dead_children)),
       (SELECT count(*) FROM children WHERE child_id NOT IN (SELECT child_id FROM dead_children))
UNION ALL
SELECT 'attendance', 0,
       (SELECT count(*) FROM attendance WHERE child_id IN (SELECT child_id FROM dead_children)),
       (SELECT count(*) FROM attendance WHERE child_id NOT IN (SELECT child_id FROM dead_children))
"""


def _derived_sql(as_of: str) -> str:
    age = f"(CASE WHEN date_of_birth IS NOT NULL THEN {q.age_from_dob('date_of_birth', as_of)} ELSE age END)"
    return f"""
SELECT child_id, {age} AS age,
       CASE WHEN {age} IS NOT NULL THEN {q.age_group(age)} ELSE age_group END AS age_group,
       CASE WHEN relationship_to_parent IS NOT NULL AND relationship_to_parent <> '' THEN relationship_to_parent
            WHEN gender = 'Male' THEN 'Son' WHEN gender = 'Female' THEN 'Daughter' ELSE 'Child' END
         AS relationship_to_parent
FROM children"""


DERIVE_CHILD_FIELDS_SQL = _derived_sql(AS_OF.isoformat())

STALE_AGE_GROUPS_SQL = f"""
SELECT DISTINCT c.child_id, c.age AS stored_age, d.age AS derived_age, c.age_group AS stored_group,
       d.age_group AS derived_group
FROM children c JOIN ({DERIVE_CHILD_FIELDS_SQL}) d ON c.child_id = d.child_id
WHERE c.age IS DISTINCT FROM d.age OR c.age_group IS DISTINCT FROM d.age_group
"""
