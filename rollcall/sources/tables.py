"""Read the registry's tables from a folder of Parquet tables.

Every table is read with its explicit schema, so columns bind by name and
types never depend on inference; Parquet then prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's schema when known."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).children``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)


# Defaults of the registry's audit columns when a source omits the column
# entirely; an explicit null in a present column stays null.
_DEFAULT_TRUE = ("is_active", "was_present")
_DEFAULT_NOW = ("created_at", "updated_at")


def conform_to_schema(df: DataFrame, schema, as_of=None) -> DataFrame:
    """Bind ``df``'s columns by name to ``schema``'s types.

    Columns the source lacks are added: ``is_active`` and ``was_present`` as
    true, ``created_at`` and ``updated_at`` as ``as_of`` (a timestamp; the
    current time when not given), anything else as null.  Values that do not
    cast become null rather than failing the load.
    """
    from pyspark.sql import functions as F

    now = F.lit(as_of).cast("timestamp_ntz") if as_of is not None else F.localtimestamp()
    present = set(df.columns)
    columns = []
    for field in schema.fields:
        if field.name in present:
            columns.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        elif field.name in _DEFAULT_TRUE:
            columns.append(F.lit(True).alias(field.name))
        elif field.name in _DEFAULT_NOW:
            columns.append(now.alias(field.name))
        else:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*columns)
