"""Table rules of the registry, re-aimed as checks that return violating rows.

A relational database enforces these on write; over Parquet tables they run
as scans.  Column-level rules evaluate every column of a row in one pass: rows
failing any check are expanded into one row per check and filtered, so each
table is scanned once per rule family, not once per column.  Key rules are aggregations (combined map-side) and anti
joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.ordering import materialize
from rollcall.operators.scalars import count_of, one_row
from rollcall.schemas import GENDERS, LENGTH_LIMITS, PRIMARY_KEYS, SERVICES

REQUIRED = {
    "parents": ("full_name", "gender"),
    "children": ("parent_id", "full_name", "gender"),
    "attendance": ("child_id", "service_name", "attendance_date"),
}
DOMAINS = {
    "parents": (("gender", GENDERS),),
    "children": (("gender", GENDERS),),
    "attendance": (("service_name", SERVICES),),
}
RULES = (
    "not_null",
    "domain",
    "contact",
    "age_present",
    "time_order",
    "unique_key",
    "length",
    "foreign_key",
)


def _column_failures(
    df: DataFrame, table: str, checks: Sequence[tuple[str, Column, Column]], value_type: str
) -> DataFrame:
    """One row per (row, column) whose check fails: table_name, row_id, column_name, value."""
    if not checks:
        raise ValueError("no checks")
    any_failed = F.lit(False)
    for _, failed, _ in checks:
        any_failed = any_failed | F.coalesce(failed, F.lit(False))
    items = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.coalesce(failed, F.lit(False)).alias("failed"),
                value.cast(value_type).alias("value"),
            )
            for name, failed, value in checks
        ]
    )
    # Only rows failing some check are expanded, one row per check, then kept
    # where that check fails (a generator and a filter, both compiled).
    return (
        df.where(any_failed)
        .select(F.lit(table).alias("table_name"), F.col(PRIMARY_KEYS[table]).alias("row_id"), F.explode(items).alias("_x"))
        .where(F.col("_x.failed"))
        .select("table_name", "row_id", "_x.column_name", "_x.value")
    )


def _nonempty(c: str) -> Column:
    return F.nullif(F.col(c), F.lit(""))


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        _column_failures(
            tables[t], t, [(c, F.col(c).isNull(), F.lit(None)) for c in cols], "string"
        ).drop("value")
        for t, cols in REQUIRED.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def check_domains(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        _column_failures(
            tables[t],
            t,
            [(c, F.col(c).isNotNull() & ~F.col(c).isin(*allowed), F.col(c)) for c, allowed in rules],
            "string",
        )
        for t, rules in DOMAINS.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def check_lengths(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        _column_failures(
            tables[t],
            t,
            [(c, F.coalesce(F.length(c) > limit, F.lit(False)), F.length(c)) for c, limit in limits],
            "int",
        ).withColumnRenamed("value", "length")
        for t, limits in LENGTH_LIMITS.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _unreachable() -> Column:
    return F.coalesce(*map(_nonempty, ("email", "phone_number", "secondary_phone_number"))).isNull()


def check_contact(parents: DataFrame) -> DataFrame:
    """Parents with no email, primary phone or secondary phone (null or empty text)."""
    return parents.where(_unreachable()).select("parent_id", "full_name")


def audit_missing_contact(parents: DataFrame) -> DataFrame:
    """Parents with neither email nor primary phone; the secondary phone is ignored."""
    return parents.where(
        _nonempty("email").isNull() & _nonempty("phone_number").isNull()
    ).select("parent_id", "full_name", "secondary_phone_number")


def check_age_present(children: DataFrame) -> DataFrame:
    return children.where(F.col("date_of_birth").isNull() & F.col("age").isNull()).select(
        "child_id", "parent_id", "full_name"
    )


def check_time_order(attendance: DataFrame) -> DataFrame:
    """Rows whose check-out is earlier than check-in (zero-padded text compares as time)."""
    return attendance.where(F.col("check_out_time") < F.col("check_in_time")).select(
        "attendance_id", "check_in_time", "check_out_time"
    )


def natural_key_text() -> Column:
    return F.concat_ws(
        "|", F.col("child_id").cast("string"), F.col("service_name"), F.col("attendance_date").cast("string")
    )


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by more than one row."""
    parts = []
    for t, key in PRIMARY_KEYS.items():
        parts.append(
            tables[t]
            .groupBy(F.col(key).cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(f"{t}.{key}").alias("key_name"), "key_value", "occurrences")
        )
    parts.append(
        tables["attendance"]
        .groupBy(natural_key_text().alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit("attendance.natural").alias("key_name"), "key_value", "occurrences")
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    parents = tables["parents"].select("parent_id")
    children = tables["children"]
    kids = children.join(parents, "parent_id", "left_anti").select(
        F.lit("children").alias("table_name"), F.col("child_id").alias("row_id"), F.col("parent_id").alias("missing_id")
    )
    visits = (
        tables["attendance"]
        .join(children.select("child_id"), "child_id", "left_anti")
        .select(
            F.lit("attendance").alias("table_name"),
            F.col("attendance_id").alias("row_id"),
            F.col("child_id").alias("missing_id"),
        )
    )
    return kids.unionByName(visits)


def orphan_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct foreign-key values with no referenced row, with how many rows carry them."""
    kids = (
        tables["children"]
        .groupBy("parent_id")
        .agg(F.count(F.lit(1)).alias("referencing_rows"))
        .join(tables["parents"].select("parent_id"), "parent_id", "left_anti")
        .select(F.lit("children.parent_id").alias("relation"), F.col("parent_id").alias("missing_id"), "referencing_rows")
    )
    visits = (
        tables["attendance"]
        .groupBy("child_id")
        .agg(F.count(F.lit(1)).alias("referencing_rows"))
        .join(tables["children"].select("child_id"), "child_id", "left_anti")
        .select(F.lit("attendance.child_id").alias("relation"), F.col("child_id").alias("missing_id"), "referencing_rows")
    )
    return kids.unionByName(visits)


def unique_key_failures(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for t, key in PRIMARY_KEYS.items():
        dup = tables[t].groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        parts.append(dup.select(F.lit(t).alias("table_name"), F.col(key).alias("row_id")))
    triple = ["child_id", "service_name", "attendance_date"]
    att = tables["attendance"]
    # Only repeated triples (usually few) are joined back to their rows.
    repeated = (
        att.groupBy(*triple)
        .agg(F.min("attendance_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .drop("_n")
    )
    repeats = att.join(repeated, triple).where(F.col("attendance_id") > F.col("_first"))
    parts.append(repeats.select(F.lit("attendance").alias("table_name"), F.col("attendance_id").alias("row_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_rules(table: str) -> Column:
    """Names of the rules that a row of ``table`` breaks by its own values."""
    failures = {
        "not_null": [F.col(c).isNull() for c in REQUIRED[table]],
        "domain": [~F.col(c).isin(*allowed) for c, allowed in DOMAINS[table]],
        "length": [F.length(c) > limit for c, limit in LENGTH_LIMITS[table]],
    }
    if table == "parents":
        failures["contact"] = [_unreachable()]
    elif table == "children":
        failures["age_present"] = [F.col("date_of_birth").isNull() & F.col("age").isNull()]
    else:
        failures["time_order"] = [F.col("check_out_time") < F.col("check_in_time")]
    # A comparison with null is no failure, so null counts as false.
    broken = [F.when(F.greatest(F.lit(False), *tests), F.lit(rule)) for rule, tests in failures.items()]
    return F.array_compact(F.array(*broken))


def validate_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Every (table, row, rule) that fails, whatever number of columns fail.

    The rules on a row's own values share one pass over each table.
    """
    parts = [
        tables[t].select(F.lit(t).alias("table_name"), F.col(key).alias("row_id"), F.explode(row_rules(t)).alias("rule"))
        for t, key in PRIMARY_KEYS.items()
    ]
    parts.append(unique_key_failures(tables).withColumn("rule", F.lit("unique_key")))
    parts.append(check_foreign_keys(tables).select("table_name", "row_id", F.lit("foreign_key").alias("rule")))
    return reduce(DataFrame.unionByName, parts).distinct()


def split_valid(tables: dict[str, DataFrame]) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Per table: (rows breaking no rule, rejected rows with their rules as an array)."""
    failures = materialize(validate_tables(tables))
    out = {}
    for t, key in PRIMARY_KEYS.items():
        rules = (
            failures.where(F.col("table_name") == t)
            .groupBy(F.col("row_id").alias(key))
            .agg(F.array_sort(F.collect_set("rule")).alias("rules"))
        )
        valid = tables[t].join(rules, key, "left_anti")
        rejected = tables[t].join(rules, key, "inner")
        out[t] = (valid, rejected)
    return out


def load_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """rows_read, rows_loaded and rows_rejected of each table."""
    parts = []
    for t, (valid, rejected) in split_valid(tables).items():
        read, loaded = count_of(tables[t]), count_of(valid)
        parts.append(
            one_row(
                tables[t].sparkSession,
                table_name=F.lit(t),
                rows_read=read,
                rows_loaded=loaded,
                rows_rejected=read - loaded,
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Plain-SQL statements of the same results.

def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = _union(
    [
        f"SELECT '{t}' AS table_name, {PRIMARY_KEYS[t]} AS row_id, '{c}' AS column_name FROM {t} WHERE {c} IS NULL"
        for t, cols in REQUIRED.items()
        for c in cols
    ]
)

CHECK_DOMAINS_SQL = _union(
    [
        f"SELECT '{t}' AS table_name, {PRIMARY_KEYS[t]} AS row_id, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value"
        f" FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in allowed)})"
        for t, rules in DOMAINS.items()
        for c, allowed in rules
    ]
)

CHECK_LENGTHS_SQL = _union(
    [
        f"SELECT '{t}' AS table_name, {PRIMARY_KEYS[t]} AS row_id, '{c}' AS column_name, CAST(length({c}) AS INTEGER) AS length"
        f" FROM {t} WHERE length({c}) > {limit}"
        for t, limits in LENGTH_LIMITS.items()
        for c, limit in limits
    ]
)

CHECK_CONTACT_SQL = """
SELECT parent_id, full_name FROM parents
WHERE coalesce(nullif(email, ''), nullif(phone_number, ''), nullif(secondary_phone_number, '')) IS NULL
"""

AUDIT_MISSING_CONTACT_SQL = """
SELECT parent_id, full_name, secondary_phone_number FROM parents
WHERE nullif(email, '') IS NULL AND nullif(phone_number, '') IS NULL
"""

CHECK_AGE_PRESENT_SQL = """
SELECT child_id, parent_id, full_name FROM children WHERE date_of_birth IS NULL AND age IS NULL
"""

CHECK_TIME_ORDER_SQL = """
SELECT attendance_id, check_in_time, check_out_time FROM attendance WHERE check_out_time < check_in_time
"""

CHECK_UNIQUE_SQL = _union(
    [
        f"SELECT '{t}.{k}' AS key_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS occurrences"
        f" FROM {t} GROUP BY {k} HAVING count(*) > 1"
        for t, k in PRIMARY_KEYS.items()
    ]
    + [
        "SELECT 'attendance.natural' AS key_name,"
        " concat_ws('|', CAST(child_id AS VARCHAR), service_name, strftime(attendance_date, '%Y-%m-%d')) AS key_value,"
        " count(*) AS occurrences FROM attendance GROUP BY 2 HAVING count(*) > 1"
    ]
)

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'children' AS table_name, child_id AS row_id, parent_id AS missing_id FROM children c
WHERE NOT EXISTS (SELECT 1 FROM parents p WHERE p.parent_id = c.parent_id)
UNION ALL
SELECT 'attendance', attendance_id, child_id FROM attendance a
WHERE NOT EXISTS (SELECT 1 FROM children c WHERE c.child_id = a.child_id)
"""

ORPHAN_KEYS_SQL = """
SELECT 'children.parent_id' AS relation, parent_id AS missing_id, count(*) AS referencing_rows FROM children c
WHERE NOT EXISTS (SELECT 1 FROM parents p WHERE p.parent_id = c.parent_id) GROUP BY parent_id
UNION ALL
SELECT 'attendance.child_id', child_id, count(*) FROM attendance a
WHERE NOT EXISTS (SELECT 1 FROM children c WHERE c.child_id = a.child_id) GROUP BY child_id
"""


def _tagged(sql: str, rule: str) -> str:
    return f"SELECT table_name, row_id, '{rule}' AS rule FROM ({sql})"


VALIDATE_TABLES_SQL = "SELECT DISTINCT * FROM (\n" + _union(
    [
        _tagged(CHECK_NOT_NULL_SQL, "not_null"),
        _tagged(CHECK_DOMAINS_SQL, "domain"),
        f"SELECT 'parents' AS table_name, parent_id AS row_id, 'contact' AS rule FROM ({CHECK_CONTACT_SQL})",
        f"SELECT 'children', child_id, 'age_present' FROM ({CHECK_AGE_PRESENT_SQL})",
        f"SELECT 'attendance', attendance_id, 'time_order' FROM ({CHECK_TIME_ORDER_SQL})",
    ]
    + [
        f"SELECT '{t}', {k}, 'unique_key' FROM {t} WHERE {k} IN (SELECT {k} FROM {t} GROUP BY {k} HAVING count(*) > 1)"
        for t, k in PRIMARY_KEYS.items()
    ]
    + [
        "SELECT 'attendance', attendance_id, 'unique_key' FROM (SELECT attendance_id, min(attendance_id)"
        " OVER (PARTITION BY child_id, service_name, attendance_date) AS first_id FROM attendance)"
        " WHERE attendance_id > first_id",
        _tagged(CHECK_LENGTHS_SQL, "length"),
        _tagged(CHECK_FOREIGN_KEYS_SQL, "foreign_key"),
    ]
) + "\n)"

LOAD_REGISTRY_SNAPSHOT_SQL = f"""
WITH v AS ({VALIDATE_TABLES_SQL}),
bad AS (SELECT DISTINCT table_name, row_id FROM v)
""" + _union(
    [
        f"SELECT '{t}' AS table_name, count(*) AS rows_read,"
        f" count(*) FILTER (WHERE {k} NOT IN (SELECT row_id FROM bad WHERE table_name = '{t}')) AS rows_loaded,"
        f" count(*) FILTER (WHERE {k} IN (SELECT row_id FROM bad WHERE table_name = '{t}')) AS rows_rejected"
        f" FROM {t}"
        for t, k in PRIMARY_KEYS.items()
    ]
)


def rule_violation_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Violating rows per table and rule: the registry's health at a glance."""
    return (
        validate_tables(tables)
        .groupBy("table_name", "rule")
        .agg(F.count(F.lit(1)).alias("violating_rows"))
    )


def off_sunday_attendance(attendance: DataFrame) -> DataFrame:
    """Attendance dated on a day other than Sunday, with the Sunday before it.

    Services are held on Sundays, so such rows are usually typed a day or two
    late; the preceding Sunday is the likely intended date.
    """
    weekday = F.dayofweek("attendance_date")
    return attendance.where(weekday != 1).select(
        "attendance_id",
        "child_id",
        "service_name",
        "attendance_date",
        F.date_format("attendance_date", "EEEE").alias("weekday"),
        F.date_sub("attendance_date", weekday - 1).alias("previous_sunday"),
    )


RULE_VIOLATION_SUMMARY_SQL = f"""
SELECT table_name, rule, count(*) AS violating_rows FROM ({VALIDATE_TABLES_SQL}) GROUP BY table_name, rule
"""

OFF_SUNDAY_ATTENDANCE_SQL = """
SELECT attendance_id, child_id, service_name, attendance_date, dayname(attendance_date) AS weekday,
       CAST(attendance_date - CAST(dayofweek(attendance_date) AS INTEGER) AS DATE) AS previous_sunday
FROM attendance WHERE dayofweek(attendance_date) <> 0
"""
