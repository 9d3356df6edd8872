"""Landed files as rows, and registry tables as Parquet folders and CSV exports."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Why a landed file gave no rows; null on the rows that were read.
PROBLEM = "problem"

_ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64()}


def landed_files(spark: SparkSession, path: str, pattern: str, name: str) -> DataFrame:
    """``(name, content)`` of every file under ``path`` whose name matches ``pattern``."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", True).load(path)
    )
    return files.select(F.element_at(F.split("path", "/"), -1).alias(name), "content")


def decode_files(
    files: DataFrame, name: str, decode: Callable[[str, bytes], list[dict]], errors: tuple, schema: T.StructType
) -> DataFrame:
    """The rows that ``decode`` finds in each file of ``(name, content)``.

    A file is read whole by one task, and files spread over tasks.  A file that
    raises one of ``errors`` gives one row with only its name and the reason in
    the added column ``problem``.
    """
    types = pa.schema([(f.name, _ARROW_TYPES[f.dataType.simpleString()]) for f in schema] + [(PROBLEM, pa.string())])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for file, content in zip(part.column(0), part.column(1)):
                try:
                    rows = decode(file.as_py(), content.as_py() or b"")
                except errors as error:
                    rows = [{name: file.as_py(), PROBLEM: f"{type(error).__name__}: {error}"}]
                yield pa.RecordBatch.from_pylist(rows, schema=types)

    out = T.StructType([*schema.fields, T.StructField(PROBLEM, T.StringType())])
    return files.select(name, "content").mapInArrow(batches, out)


def readable_rows(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col(PROBLEM).isNull()).drop(PROBLEM)


def unreadable_files(decoded: DataFrame, name: str) -> DataFrame:
    return decoded.where(F.col(PROBLEM).isNotNull()).select(name, PROBLEM)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> str:
    """Write a table folder; ``partition_by`` lays it out as ``col=value`` sub-folders."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_partitioned_attendance(attendance: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Store the attendance fact partitioned by date, so date filters prune folders.

    Rows are range-partitioned on (date, id) before the write: each task holds
    a contiguous run of dates, so it writes few files, and a date with many
    rows is split over several tasks instead of landing in one.
    """
    clustered = attendance.repartitionByRange("attendance_date", "attendance_id")
    return write_parquet(clustered, path, mode=mode, partition_by=["attendance_date"])


def read_partitioned_attendance(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a date-partitioned attendance folder back with the table's column order and types."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def export_csv(df: DataFrame, path: str, columns: Sequence[str], mode: str = "overwrite") -> str:
    """Headered CSV with only ``columns``; null and empty text are both empty fields.

    Text with commas, quotes or line breaks is quoted (``"`` doubled inside).
    """
    (
        df.select(*columns)
        .write.mode(mode)
        .option("header", True)
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("quote", '"')
        .option("escape", '"')
        .option("escapeQuotes", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def folder_exists(spark: SparkSession, path: str) -> bool:
    sc = spark.sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(sc._jsc.hadoopConfiguration()).exists(folder)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV folder with every cell as text; empty cells are null."""
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(path)
    )
    return raw.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in raw.columns])


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export back, binding the header's columns by name to ``schema``'s types."""
    raw = read_csv_text(spark, path)
    types = {f.name: f.dataType for f in schema.fields}
    return raw.select(*[F.col(c).try_cast(types.get(c, T.StringType())).alias(c) for c in raw.columns])
