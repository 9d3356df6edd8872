"""The registry as it stood on any day: every child's versions from the staff change log.

The log becomes validity periods: a version of a child holds from the day of a change
until the day of the next one.  Each attendance then finds the one version that was valid on its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import age_from_dob
from rollcall.functions.registry import age_group
from rollcall.operators.changes import classified_changes, parse_change_date
from rollcall.sources.files import read_parquet, write_parquet

# Fields of a version, among them those that age and age group are derived from.
FIELDS = ("full_name", "special_needs", "allergies", "date_of_birth", "age", "age_group")


def child_versions(children: DataFrame, changes: DataFrame) -> DataFrame:
    """``(child_id, valid_from, valid_to, ...)``: each child's fields and the days on which they held.

    ``valid_from`` is the first day and ``valid_to`` the day after the last; null means
    open.  A field takes the accepted update with the latest time up to that day, then the
    larger ``change_id``; a null value clears it.  A deactivation holds from its day on.
    """
    mine = changes.where(F.col("parent_id").isNull() & F.col("action").isin("update", "deactivate"))
    usable = classified_changes(mine, children.select("parent_id").where(F.lit(False)), children).where(F.col("problem").isNull())
    day = F.to_date("changed_at")
    order = F.struct("changed_at", "change_id")

    def latest(field: str):
        """The day's last value of a field, in a struct that is null where none is set."""
        sets = (F.col("action") == "update") & (F.col("field_name") == field)
        return F.max_by(F.struct(F.col("new_value").alias("value")), F.when(sets, order)).alias(field)

    days = usable.groupBy(F.col("record_id").alias("child_id"), day.alias("valid_from")).agg(
        *map(latest, FIELDS), F.bool_or(F.col("action") == "deactivate").alias("off")
    )
    by_day = Window.partitionBy("child_id").orderBy("valid_from")
    changed = days.select(
        "child_id",
        "valid_from",
        F.lead("valid_from").over(by_day).alias("valid_to"),
        *[F.last(f, ignorenulls=True).over(by_day).alias(f"new_{f}") for f in FIELDS],
        F.max("off").over(by_day).alias("off"),
    )
    first = days.groupBy("child_id").agg(F.min("valid_from").alias("valid_to"))
    stored = children.select("child_id", *FIELDS, "is_active")
    before = stored.join(first, "child_id", "left").withColumn("valid_from", F.lit(None).cast("date"))

    def value(field: str):
        text = F.col(f"new_{field}.value")
        typed = {"date_of_birth": parse_change_date(text), "age": text.try_cast("int")}.get(field, text)
        return F.when(F.col(f"new_{field}").isNotNull(), typed).otherwise(F.col(field)).alias(field)

    after = changed.join(stored, "child_id").select(
        "child_id",
        "valid_from",
        "valid_to",
        *map(value, FIELDS),
        F.when(F.col("off"), F.lit(False)).otherwise(F.col("is_active")).alias("is_active"),
    )
    return before.select(after.columns).unionByName(after)


def attendance_as_of(attendance: DataFrame, versions: DataFrame) -> DataFrame:
    """Every attendance of a known child with the child's details on that day."""
    on = F.col("attendance_date")
    valid = (F.col("valid_from").isNull() | (F.col("valid_from") <= on)) & (F.col("valid_to").isNull() | (on < F.col("valid_to")))
    # Part years are dropped on both sides of the birth date.
    years = F.when(on < F.col("date_of_birth"), -age_from_dob(on, F.col("date_of_birth"))).otherwise(age_from_dob("date_of_birth", on))
    age = F.when(F.col("date_of_birth").isNotNull(), years).otherwise(F.col("age"))
    group = F.when(age.isNotNull(), age_group(age)).otherwise(F.col("age_group"))
    return (
        attendance.select("attendance_id", "child_id", "attendance_date")
        .join(versions, "child_id")
        .where(valid)
        .select(
            "attendance_id", "child_id", "attendance_date", "full_name", "special_needs", "allergies",
            age.alias("age"), group.alias("age_group"), "is_active",
        )
    )


def registry_as_of(attendance: DataFrame, children: DataFrame, changes: DataFrame, out: str) -> DataFrame:
    """Write every child's versions to ``out`` and join each attendance with the one of its day."""
    write_parquet(child_versions(children, changes), out)
    return attendance_as_of(attendance, read_parquet(attendance.sparkSession, out))
