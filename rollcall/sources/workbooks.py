"""Service workbooks (``.xlsx``): one row per sheet row, every cell as text.

Each workbook is decoded by one task with the standard library's zip and XML
readers; files spread over tasks, so a folder of workbooks is read in parallel.
A sheet's first row holds the headers, which are renamed to the sheet table's
column names; the sheet name is the service and its tab position the sheet
order.  Text stays as typed, numbers become plain decimal text.
"""

from __future__ import annotations

import io
import posixpath
import re
import xml.etree.ElementTree as ET
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from rollcall.schemas import SERVICE_SHEETS, SLOTS
from rollcall.sources.files import decode_files, landed_files

# Workbook headers and the sheet-table columns they fill.
SHEET_HEADERS = {
    "ID": "src_id",
    "Full Name": "full_name",
    "Email": "email",
    "Gender": "gender",
    "Role In Church": "role_in_church",
    "Department In Church": "department_in_church",
    "Phone Number": "phone_number",
    "Secondary Phone Number": "secondary_phone_number",
    "Address": "address",
}
for _k in SLOTS:
    SHEET_HEADERS[f"Full Name of Child {_k}"] = f"child{_k}_name"
    SHEET_HEADERS[f"Age of Child {_k}"] = f"child{_k}_age"
    SHEET_HEADERS[f"Gender of Child {_k}"] = f"child{_k}_gender"
    SHEET_HEADERS[f"Special Needs of Child {_k}"] = f"child{_k}_special_needs"
    SHEET_HEADERS[f"Relationship With Child {_k}"] = f"child{_k}_relationship"
    SHEET_HEADERS[f"Child {_k} (check-in)"] = f"child{_k}_check_in"
    SHEET_HEADERS[f"Child {_k} (check-out)"] = f"child{_k}_check_out"

# What a file that is no whole workbook raises while it is decoded.
UNREADABLE = (
    zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, KeyError, IndexError, ValueError, ArithmeticError,
    NotImplementedError, RuntimeError,
)
_COLUMN = re.compile(r"[A-Z]+")


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(item: ET.Element) -> str:
    """The text of a string item, its formatted runs joined (phonetic hints are left out)."""
    return "".join(t.text or "" for t in [*item.findall("{*}t"), *item.findall("{*}r/{*}t")])


def _number(text: str) -> str:
    """``8.012345678E9`` as ``8012345678`` and ``7.0`` as ``7``."""
    plain = format(Decimal(text), "f")
    return plain.rstrip("0").rstrip(".") if "." in plain else plain


def _cell(cell: ET.Element, shared: list[str]) -> str | None:
    """A cell as text, null when empty."""
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        return "".join(map(_text, cell.findall("{*}is"))) or None
    value = cell.findtext("{*}v")
    if not value:
        return None
    if kind == "s":
        return shared[int(value)] or None
    return _number(value) if kind == "n" else value


def _sheet_rows(sheet, shared: list[str]) -> Iterator[tuple[int, dict[int, str]]]:
    """``(row number, cells by column)`` of every row with a filled cell."""
    number = 0
    for _, row in ET.iterparse(sheet):
        if row.tag.rpartition("}")[2] != "row":
            continue
        number = int(row.get("r", number + 1))
        cells, column = {}, -1
        for cell in row.findall("{*}c"):
            place = _COLUMN.match(cell.get("r", ""))
            column = _column_number(place.group()) if place else column + 1
            text = _cell(cell, shared)
            if text is not None:
                cells[column] = text
        if cells:
            yield number, cells
        row.clear()


def decode_workbook(name: str, content: bytes) -> list[dict]:
    """Rows of every sheet of one ``.xlsx`` file, headers renamed, cells as text."""
    book = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in book.namelist():
        shared = [_text(item) for item in ET.fromstring(book.read("xl/sharedStrings.xml")).findall("{*}si")]
    links = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {link.get("Id"): posixpath.join("/xl", link.get("Target")) for link in links}
    out = []
    for sheet_idx, sheet in enumerate(ET.fromstring(book.read("xl/workbook.xml")).findall("{*}sheets/{*}sheet")):
        link = next(value for key, value in sheet.attrib.items() if key.endswith("}id"))
        columns: dict[int, str] = {}
        with book.open(posixpath.normpath(targets[link]).lstrip("/")) as part:
            for number, cells in _sheet_rows(part, shared):
                if number == 1:
                    columns = {i: SHEET_HEADERS[h] for i, h in cells.items() if h in SHEET_HEADERS}
                    continue
                row = {"workbook": name, "sheet_idx": sheet_idx, "sheet_name": sheet.get("name"), "row_idx": number - 2}
                out.append(row | {column: cells.get(i) for i, column in columns.items()})
    return out


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Every sheet row of ``(workbook, content)``; unreadable files carry a ``problem``."""
    return decode_files(files, "workbook", decode_workbook, UNREADABLE, SERVICE_SHEETS)


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`decode_workbooks`, for every ``.xlsx`` file under ``path``."""
    return decode_workbooks(landed_files(spark, path, "*.xlsx", "workbook"))
