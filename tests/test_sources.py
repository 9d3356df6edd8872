import csv
import datetime as dt
import io
import os
import tempfile

from pyspark.sql import functions as F

from rollcall.functions.sql import register_sql_functions
from rollcall.operators import quality
from rollcall.plans import forms, loads
from rollcall.schemas import CHILDREN
from rollcall.sources.files import readable_rows, unreadable_files
from rollcall.sources.landing import decode_form_exports, numbered_responses, read_form_exports
from rollcall.sources.tables import Tables, conform_to_schema


def _write_csv(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        w.writerows(rows)


def test_landed_exports_with_both_header_sets(spark):
    # Made-up form exports for the test; the second uses the renamed parent questions.
    root = tempfile.mkdtemp(prefix="landed-")
    _write_csv(
        os.path.join(root, "form_responses_20250302.csv"),
        ["Response Seq", "Timestamp", "Your Name", "Your Phone", "Your Gender", "Which Service", "Child 1 Name", "Child 1 Age", "Child 1 Gender"],
        [["1", "3/2/2025 9:00:00", "Pat, Sr.", "08000000001", "Male", "First Service", "Ada", "7.0", "Female"],
         ["2", "", "Sam", "0800 000 0002", "female", "Second Service", "", "", ""]],
    )
    _write_csv(
        os.path.join(root, "form_responses_20250910.csv"),
        ["Response Seq", "Timestamp", "Parent Full Name", "Parent Phone Number", "Parent Gender", "Which Service", "Child 1 Name", "Child 1 Age", "Child 1 Gender", "Child 2 Name"],
        [["3", "2025-09-07 10:00:00", "Line\nBreak", "08000000003", "Female", "Third Service", "Bo", "4", "Male", "Cy"]],
    )
    rows = numbered_responses(readable_rows(read_form_exports(spark, root)))
    assert rows.columns == [f.name for f in rows.schema.fields]
    staged = {r.response_seq: r for r in forms.stage_form_responses(rows, dt.date(2026, 12, 27)).collect()}
    assert staged[1].parent_name == "Pat, Sr." and staged[1].attendance_date == dt.date(2025, 3, 2)
    assert staged[2].parent_phone == "0800 000 0002" and staged[2].parent_gender == "Male"
    assert staged[2].attendance_date == dt.date(2026, 12, 27)
    assert staged[3].parent_name == "Line\nBreak" and staged[3].named_children == 2
    files = {r.response_seq: r.landed_file for r in rows.collect()}
    assert files[3] == "form_responses_20250910.csv"


def test_absent_audit_columns_take_defaults_explicit_nulls_stay(spark):
    df = spark.createDataFrame([(1, 2, "Kid", "Male", "5")], "child_id long, parent_id long, full_name string, gender string, age string")
    out = conform_to_schema(df, CHILDREN, dt.datetime(2026, 1, 1)).first()
    assert out.is_active is True and out.created_at == dt.datetime(2026, 1, 1) and out.age == 5
    df2 = spark.createDataFrame([(1, None)], "child_id long, is_active boolean")
    assert conform_to_schema(df2, CHILDREN).first().is_active is None


def test_form_export_cells(spark):
    # Made-up exports: a byte-order mark, mixed line ends, repeats, an empty line, a file without most columns.
    files = [
        ("a.csv", "\ufeffWhich Service,Timestamp,Your Name,Parent Full Name,Child 1 Age,Other\r\n"
                  "First Service,t, Pat ,Sam,7.0,x\r\n\r\nFirst Service,t, Pat ,Sam,7.0,x\n,,,\"Lee \"\"L\"\", Jr.\n2\",,\nshort\n".encode()),
        ("b.csv", b"Your Phone\n080\n"),
        ("empty.csv", b""),
        ("header.csv", b"Timestamp\r\n"),
        ("broken.csv", b"Timestamp\n\xff\xfe\n"),
    ]
    decoded = decode_form_exports(spark.createDataFrame(files, "landed_file string, content binary"))
    rows = sorted(readable_rows(decoded).collect(), key=lambda r: (r.landed_file, r.row_idx))
    assert [(r.landed_file, r.row_idx, r.parent_name, r.which_service, r.child1_age) for r in rows] == [
        ("a.csv", 0, " Pat ", "First Service", "7.0"),
        ("a.csv", 1, " Pat ", "First Service", "7.0"),
        ("a.csv", 2, 'Lee "L", Jr.\n2', None, None),
        ("a.csv", 3, None, "short", None),
        ("b.csv", 0, None, "First Service", "0"),
    ]
    assert rows[0].parent_gender == "Male" and rows[0].parent_phone is None and rows[4].parent_phone == "080"
    assert [r.landed_file for r in unreadable_files(decoded, "landed_file").collect()] == ["broken.csv"]


def test_landed_responses_stage_like_the_table(spark, sf001):
    """Responses landed as CSV under both header sets stage to the rows of the form table."""
    table = Tables(spark, sf001).form_responses.dropDuplicates(["response_seq"]).orderBy("response_seq")
    names = {"submitted": "Timestamp", "which_service": "Which Service"}
    names |= {f"child{k}_{c}": f"Child {k} {c.title()}" for k in (1, 2, 3) for c in ("name", "age", "gender")}
    old = {"your_name": "Your Name", "your_phone": "Your Phone", "your_gender": "Your Gender"}
    new = {"parent_full_name": "Parent Full Name", "parent_phone_number": "Parent Phone Number", "parent_gender": "Parent Gender"}
    responses = table.collect()
    half = len(responses) // 2
    files = []
    for name, part, parent in (("1.csv", responses[:half], old), ("2.csv", responses[half:], new)):
        text = io.StringIO()
        w = csv.writer(text)
        w.writerow([*parent.values(), *names.values()])
        for r in part:
            # Either wording may be filled in the table; the file has one of them.
            answers = [r[a] if r[a] is not None else r[b] for a, b in zip(old, new)]
            w.writerow([*answers, *[r[c] for c in names]])
        files.append((name, text.getvalue().encode()))
    decoded = decode_form_exports(spark.createDataFrame(files, "landed_file string, content binary"))
    landed = forms.stage_form_responses(numbered_responses(readable_rows(decoded)))
    expected = [tuple(r)[1:] for r in forms.stage_form_responses(table).orderBy("response_seq").collect()]
    assert [tuple(r)[1:] for r in landed.orderBy("response_seq").collect()] == expected


def test_every_exported_row_is_imported_or_rejected(spark, sf001):
    t = Tables(spark, sf001)
    out = tempfile.mkdtemp(prefix="csv-")
    tables = {"parents": t.parents, "children": t.children, "attendance": t.attendance}
    loads.export_tables_csv(spark, tables, f"{out}/export")
    report = loads.import_migration_csv(spark, f"{out}/export", f"{out}/registry").collect()
    registry = loads.read_registry(spark, f"{out}/registry")
    for name, df in tables.items():
        key = df.columns[0]
        mine = [r for r in report if r.table_name == name]
        assert sorted(r.row_id for r in mine) == sorted(r[key] for r in df.collect())
        assert {r[key] for r in registry[name].collect()} == {r.row_id for r in mine if r.loaded}


def test_import_rejects_with_all_that_belongs_to_a_row(spark):
    # Made-up exports with faults in every table.
    root = tempfile.mkdtemp(prefix="import-")
    tables = {
        "parents": (["parent_id", "full_name", "gender", "phone_number"],
                    [["1", "Pat", "Male", "080"], ["2", "Sam", "", ""], ["x", "Lee", "Male", "081"]]),
        "children": (["child_id", "parent_id", "full_name", "age", "gender", "relationship_to_parent"],
                     [["10", "1", "Ada", "7", "Female", ""], ["11", "2", "Bo", "1", "Male", "Ward"], ["12", "1", "Cy", "old", "Male", ""]]),
        "attendance": (["attendance_id", "child_id", "service_name", "attendance_date", "was_present"],
                       [["5", "10", "First Service", "2026-01-25", "true"], ["4", "10", "First Service", "2026-01-25", "true"],
                        ["6", "11", "Night Service", "2026-01-25", "true"]]),
    }
    for name, (header, rows) in tables.items():
        os.makedirs(f"{root}/{name}")
        _write_csv(f"{root}/{name}/part.csv", header, rows)
    report = loads.import_migration_csv(spark, root, f"{root}/registry").collect()
    assert {(r.table_name, r.row_id, tuple(r.rules), r.age_group) for r in report} == {
        ("parents", 1, (), None),
        ("parents", 2, ("contact", "not_null"), None),
        ("parents", None, ("unreadable",), None),
        ("children", 10, (), "Primary (6-9 years)"),
        ("children", 11, ("foreign_key",), "Nursery (0-2 years)"),
        ("children", 12, ("unreadable",), None),
        ("attendance", 4, (), None),
        ("attendance", 5, ("unique_key",), None),
        ("attendance", 6, ("domain", "foreign_key"), None),
    }
    assert all(r.loaded == (not r.rules) for r in report) and len(report) == 9
    assert [r.age for r in spark.read.parquet(f"{root}/registry/unreadable/children").collect()] == ["old"]
    assert loads.read_registry(spark, f"{root}/registry")["children"].first().relationship_to_parent == "Daughter"


def test_registry_from_files_adds_nothing_twice(spark, sf001):
    t, root = Tables(spark, sf001), tempfile.mkdtemp(prefix="build-")
    counts = {r.table_name: r for r in loads.build_registry_from_files(spark, t.workbook_files, t.form_export_files, f"{root}/a").collect()}
    stored = loads.read_registry(spark, f"{root}/a/registry")
    for name, df in stored.items():
        assert df.count() == counts[name].row_count == counts[name].rows_migrated + counts[name].rows_added > 0
    assert quality.check_foreign_keys(stored).count() == 0
    again = numbered_responses(readable_rows(decode_form_exports(t.form_export_files)))
    assert {r.rows_added for r in loads.weekly_load(spark, again, f"{root}/a/registry", f"{root}/again").collect()} == {0}
    none = loads.build_registry_from_files(spark, t.workbook_files.limit(0), t.form_export_files.limit(0), f"{root}/b")
    assert {(r.rows_migrated, r.rows_added, r.row_count) for r in none.collect()} == {(0, 0, 0)}


def test_sql_functions_agree_with_columns(spark):
    register_sql_functions(spark)
    row = spark.sql(
        "SELECT age_group(-1) a, age_group(2) b, age_group(13) c, age_from_dob(DATE'2020-02-29', DATE'2025-02-28') d,"
        " age_from_dob(DATE'2020-02-29', DATE'2025-03-01') e, default_relationship('', 'Female') f"
    ).first()
    assert tuple(row) == ("Unknown", "Nursery (0-2 years)", "Teens (13+ years)", 4, 5, "Daughter")
