"""Landed form exports: headered CSV files from the sign-in form.

The form renamed its parent questions part-way through and gained others, so
files in one landing folder carry different headers.  Each file is decoded by
one task under its own header into the same text columns.  Every cell stays as
typed; nothing is inferred.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.operators.ordering import dense_ids
from rollcall.schemas import FORM_RESPONSES, SLOTS
from rollcall.sources.files import decode_files, landed_files

# Each column's headers, the preferred one first, and its value in files without any of them.
FORM_COLUMNS = {
    "submitted": (("Timestamp",), None),
    "parent_name": (("Your Name", "Parent Full Name"), None),
    "parent_phone": (("Your Phone", "Parent Phone Number"), None),
    "parent_gender": (("Your Gender", "Parent Gender"), "Male"),
    "which_service": (("Which Service",), "First Service"),
}
for _k in SLOTS:
    FORM_COLUMNS[f"child{_k}_name"] = ((f"Child {_k} Name",), None)
    FORM_COLUMNS[f"child{_k}_age"] = ((f"Child {_k} Age",), "0")
    FORM_COLUMNS[f"child{_k}_gender"] = ((f"Child {_k} Gender",), "Male")

FORM_EXPORT_ROWS = T.StructType(
    [T.StructField("landed_file", T.StringType()), T.StructField("row_idx", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in FORM_COLUMNS]
)


def decode_form_export(name: str, content: bytes) -> list[dict]:
    """One row per record of a CSV file, in file order; empty lines are skipped."""
    csv.field_size_limit(max(csv.field_size_limit(), len(content)))
    records = filter(None, csv.reader(io.StringIO(content.decode("utf-8-sig"), newline="")))
    places: dict[str, int] = {}
    for i, header in enumerate(next(records, [])):
        places.setdefault(header, i)
    sources = {
        column: ([places[h] for h in headers if h in places], missing)
        for column, (headers, missing) in FORM_COLUMNS.items()
    }
    out = []
    for row_idx, cells in enumerate(records):
        row = {"landed_file": name, "row_idx": row_idx}
        for column, (found, missing) in sources.items():
            filled = (cells[i] for i in found if i < len(cells) and cells[i])
            row[column] = next(filled, None) if found else missing
        out.append(row)
    return out


def decode_form_exports(files: DataFrame) -> DataFrame:
    """Every response of ``(landed_file, content)``; unreadable files carry a ``problem``."""
    return decode_files(files, "landed_file", decode_form_export, (UnicodeDecodeError, csv.Error), FORM_EXPORT_ROWS)


def read_form_exports(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`decode_form_exports`, for every ``.csv`` file under ``path``."""
    return decode_form_exports(landed_files(spark, path, "*.csv", "landed_file"))


def numbered_responses(rows: DataFrame) -> DataFrame:
    """Export rows as the form table: each a response of its own, numbered by file and row."""
    numbered = dense_ids(rows, ["landed_file", "row_idx"], "response_seq")
    named = numbered.withColumnsRenamed(
        {"parent_name": "your_name", "parent_phone": "your_phone", "parent_gender": "your_gender"}
    )
    present = set(named.columns)
    return named.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in FORM_RESPONSES
            if f.name != "parent_gender"
        ],
        F.lit(None).cast("string").alias("parent_gender"),
    ).select(*FORM_RESPONSES.fieldNames())
