"""Read the registry from, and append new rows to, a relational database.

Reads are split into parallel range scans on the table's numeric key, so no
single task pulls a whole table; appends write only the new rows, batched per
partition.  Connection settings (URL, user, password, driver) always come from
the caller.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.schemas import PRIMARY_KEYS, TABLE_SCHEMAS


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    partitions: int = 64,
) -> DataFrame:
    """Read one registry table with ``partitions`` parallel key-range queries."""
    key = PRIMARY_KEYS[table]
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=dict(properties))
        .first()
    )
    # By position, as databases differ in the case of column names.
    lo, hi = bounds
    if lo is None:
        df = spark.read.jdbc(url, table, properties=dict(properties))
    else:
        df = spark.read.jdbc(
            url,
            table,
            column=key,
            lowerBound=int(lo),
            upperBound=int(hi) + 1,
            numPartitions=partitions,
            properties=dict(properties),
        )
    schema = TABLE_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_new_rows_jdbc(
    new_rows: DataFrame, url: str, table: str, properties: Mapping[str, str], batch_size: int = 1000
) -> None:
    """Append rows (for example a weekly load's delta) to a database table."""
    (
        new_rows.select(*TABLE_SCHEMAS[table].fieldNames())
        .write.option("batchsize", batch_size)
        .mode("append")
        .jdbc(url, table, properties=dict(properties))
    )
