"""Attendance and its children stored in matching buckets, for reports that join them again and again.

Both tables are cut by a hash of the child's id when they are written.  From then on, a join by
child reads bucket beside bucket: years of attendance are never shuffled again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 64


def write_buckets(df: DataFrame, path: str, key: str, buckets: int = BUCKETS) -> str:
    """Store ``df`` under ``path`` in buckets by ``key``; returns the table's name in the session's catalog.

    With more data take more buckets, so that one holds a few hundred megabytes.  Tables that
    are to be joined need the same number.
    """
    name = f"bucketed_{uuid.uuid4().hex}"
    # One task writes one bucket, in one file.
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    return name


def write_attendance_buckets(
    parents: DataFrame, children: DataFrame, attendance: DataFrame, path: str, buckets: int = BUCKETS
) -> tuple[str, str]:
    """Store attendance, and children with their parents' names and phones; returns both tables' names."""
    adults = parents.select("parent_id", F.col("full_name").alias("parent_name"), F.col("phone_number").alias("parent_phone"))
    details = children.select("child_id", F.col("full_name").alias("child_name"), "age", "age_group", "parent_id").join(adults, "parent_id")
    return (
        write_buckets(attendance, f"{path}/attendance", "child_id", buckets),
        write_buckets(details, f"{path}/child_details", "child_id", buckets),
    )


def attendance_from_buckets(attendance: DataFrame, details: DataFrame) -> DataFrame:
    """Each attendance row with its child and parent, from tables of :func:`write_attendance_buckets`."""
    return attendance.join(details, "child_id").select(
        "attendance_id", "attendance_date", "service_name", "child_id", "child_name",
        "age", "age_group", "parent_id", "parent_name", "parent_phone",
    )
