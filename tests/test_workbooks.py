import os
import tempfile
import zipfile

from rollcall.plans.migration import Migration
from rollcall.sources.files import readable_rows, unreadable_files
from rollcall.sources.workbooks import decode_workbooks, read_workbooks


def _xlsx(path, sheets):
    """Write a minimal workbook: ``sheets`` is [(name, rows)], cells as inline text or numbers."""

    def col(i):
        s = ""
        i += 1
        while i:
            i, r = divmod(i - 1, 26)
            s = chr(65 + r) + s
        return s

    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types xmlns='http://schemas.openxmlformats.org/package/2006/content-types'/>")
        sheet_tags = "".join(
            f"<sheet name='{n}' sheetId='{i + 1}' r:id='rId{i + 1}'/>" for i, (n, _) in enumerate(sheets)
        )
        z.writestr(
            "xl/workbook.xml",
            "<workbook xmlns='http://schemas.openxmlformats.org/spreadsheetml/2006/main' "
            "xmlns:r='http://schemas.openxmlformats.org/officeDocument/2006/relationships'>"
            f"<sheets>{sheet_tags}</sheets></workbook>",
        )
        rels = "".join(
            f"<Relationship Id='rId{i + 1}' Type='worksheet' Target='worksheets/sheet{i + 1}.xml'/>"
            for i in range(len(sheets))
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships xmlns='http://schemas.openxmlformats.org/package/2006/relationships'>{rels}</Relationships>",
        )
        shared = []
        for i, (_, rows) in enumerate(sheets):
            xml_rows = []
            for r, row in enumerate(rows, 1):
                cells = []
                for c, v in enumerate(row):
                    if v is None:
                        continue
                    ref = f"{col(c)}{r}"
                    if isinstance(v, (int, float)):
                        cells.append(f"<c r='{ref}'><v>{v}</v></c>")
                    else:
                        shared.append(v)
                        cells.append(f"<c r='{ref}' t='s'><v>{len(shared) - 1}</v></c>")
                xml_rows.append(f"<row r='{r}'>{''.join(cells)}</row>")
            z.writestr(
                f"xl/worksheets/sheet{i + 1}.xml",
                "<worksheet xmlns='http://schemas.openxmlformats.org/spreadsheetml/2006/main'>"
                f"<sheetData>{''.join(xml_rows)}</sheetData></worksheet>",
            )
        sst = "".join(f"<si><t xml:space='preserve'>{s}</t></si>" for s in shared)
        z.writestr(
            "xl/sharedStrings.xml",
            f"<sst xmlns='http://schemas.openxmlformats.org/spreadsheetml/2006/main'>{sst}</sst>",
        )


HEADER = ["ID", "Full Name", "Phone Number", "Full Name of Child 1", "Age of Child 1", "Child 1 (check-in)",
          "Full Name of Child 2", "Age of Child 2", "Child 2 (check-in)"]


def test_workbook_rows_feed_the_migration(spark):
    # A made-up two-sheet workbook for the test.
    root = tempfile.mkdtemp(prefix="books-")
    _xlsx(
        os.path.join(root, "services.xlsx"),
        [
            ("First Service", [HEADER, [12, "Pat", 8012345678, "Ada", 7, 1, None, None, None],
                               [13.0, " Sam ", "08000000002", None, None, None, "Bo", "4.0", "1.0"]]),
            ("Second Service", [HEADER, [12, "Pat again", 8012345678, " ADA ", 7, 1]]),
        ],
    )
    rows = readable_rows(read_workbooks(spark, root))
    got = sorted((r.sheet_idx, r.sheet_name, r.row_idx, r.src_id, r.full_name, r.phone_number, r.child1_name)
                 for r in rows.collect())
    assert got == [
        (0, "First Service", 0, "12", "Pat", "8012345678", "Ada"),
        (0, "First Service", 1, "13", " Sam ", "08000000002", None),
        (1, "Second Service", 0, "12", "Pat again", "8012345678", " ADA "),
    ]
    m = Migration(rows)
    assert sorted((p.parent_id, p.full_name) for p in m.parents.collect()) == [(1, "Pat"), (2, " Sam ")]
    assert sorted((c.full_name, c.age) for c in m.children.collect()) == [("Ada", 7), ("Bo", 4)]
    assert m.attendance.count() == 3


def test_cells_are_kept_as_text_and_broken_files_set_aside(spark):
    # A made-up sheet: numbers with exponents, formatted runs, an empty row, a phonetic hint.
    root = tempfile.mkdtemp(prefix="cells-")
    _xlsx(f"{root}/a.xlsx", [("S", [["Phone Number", "ID", "id"], [None, 5, None]])])
    with zipfile.ZipFile(f"{root}/a.xlsx") as z:
        parts = {n: z.read(n).decode() for n in z.namelist()}
    parts["xl/worksheets/sheet1.xml"] = parts["xl/worksheets/sheet1.xml"].replace(
        "</sheetData>",
        "<row r='3'><c r='A3'/></row><row r='5'><c r='A5'><v>8.012345678E9</v></c>"
        "<c r='B5' t='inlineStr'><is><r><t> a</t></r><r><t xml:space='preserve'>b </t></r><rPh><t>x</t></rPh></is></c></row>"
        "<row r='6'><c r='C6'><v>1</v></c></row></sheetData>",
    )
    with zipfile.ZipFile(f"{root}/b.xlsx", "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    files = [("b.xlsx", open(f"{root}/b.xlsx", "rb").read()), ("cut.xlsx", open(f"{root}/b.xlsx", "rb").read()[:300]), ("none.xlsx", b"")]
    decoded = decode_workbooks(spark.createDataFrame(files, "workbook string, content binary"))
    rows = sorted((r.row_idx, r.src_id, r.phone_number, r.full_name) for r in readable_rows(decoded).collect())
    assert rows == [(0, "5", None, None), (3, " ab ", "8012345678", None), (4, None, None, None)]
    assert sorted(r.workbook for r in unreadable_files(decoded, "workbook").collect()) == ["cut.xlsx", "none.xlsx"]
