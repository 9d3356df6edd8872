"""Hand-built edge cases of the cleaning rules, merges, checks and reports.

All names, phones and emails below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rollcall.functions import age_from_dob, age_group, decimal_int_or_zero, source_key
from rollcall.operators import quality
from rollcall.operators.changes import derive_child_fields
from rollcall.plans import forms, migration, reports
from rollcall.schemas import ATTENDANCE, CHILDREN, FORM_RESPONSES, PARENTS, SERVICE_SHEETS


def _frame(spark, schema, rows):
    names = schema.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schema)


def test_age_groups_at_band_edges(spark):
    ages = [-1, 0, 2, 3, 5, 6, 9, 10, 12, 13, 99, None]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    got = [r[0] for r in df.select(age_group("age")).collect()]
    assert got == [
        "Unknown", "Nursery (0-2 years)", "Nursery (0-2 years)", "Kindergarten (3-5 years)",
        "Kindergarten (3-5 years)", "Primary (6-9 years)", "Primary (6-9 years)", "Juniors (10-12 years)",
        "Juniors (10-12 years)", "Teens (13+ years)", "Teens (13+ years)", "Unknown",
    ]


def test_age_text_truncates_or_becomes_zero(spark):
    df = spark.createDataFrame([("7",), ("7.9",), ("seven",), ("",), (" 7",), ("70",), (None,), ("-2.5",)], "v string")
    assert [r[0] for r in df.select(decimal_int_or_zero("v")).collect()] == [7, 7, 0, 0, 7, 70, 0, -2]


def test_source_keys(spark):
    df = spark.createDataFrame([("123.0",), (" 123 ",), ("12.5",), ("abc",), (None,), ("  9\t",)], "v string")
    assert [r[0] for r in df.select(source_key("v")).collect()] == [123, 123, None, None, None, 9]


def test_leap_day_birthday_and_derived_fields(spark):
    kids = _frame(spark, CHILDREN, [
        {"child_id": 1, "parent_id": 1, "full_name": "A", "gender": "Female", "date_of_birth": dt.date(2020, 2, 29), "age": 11, "relationship_to_parent": ""},
        {"child_id": 2, "parent_id": 1, "full_name": "B", "gender": "Male", "age": None, "age_group": "Primary (6-9 years)"},
        {"child_id": 3, "parent_id": 1, "full_name": "C", "gender": "M", "age": 4, "relationship_to_parent": "Ward"},
    ])
    before = {r.child_id: tuple(r)[1:] for r in derive_child_fields(kids, dt.date(2025, 2, 28)).collect()}
    after = {r.child_id: tuple(r)[1:] for r in derive_child_fields(kids, dt.date(2025, 3, 1)).collect()}
    assert before[1] == (4, "Kindergarten (3-5 years)", "Daughter")
    assert after[1] == (5, "Kindergarten (3-5 years)", "Daughter")
    assert before[2] == (None, "Primary (6-9 years)", "Son")
    assert before[3] == (4, "Kindergarten (3-5 years)", "Ward")


def _sheet(**cells):
    base = {"workbook": "w.xlsx", "sheet_idx": 0, "sheet_name": "First Service", "row_idx": 0}
    base.update(cells)
    return base


def test_migration_slots_and_child_identity(spark):
    rows = [
        _sheet(row_idx=0, src_id="5", full_name="P", child1_name="  ", child2_name="Ada", child2_age="6", child2_check_in="1.0"),
        _sheet(row_idx=1, src_id="5.0", full_name="P again", child1_name=" ADA ", child1_age="6.0", child1_check_in="yes"),
        _sheet(row_idx=2, src_id="5", child1_name="Ada", child1_age="7", child1_check_in="1"),
        _sheet(row_idx=3, src_id="x", child1_name="Orphan"),
    ]
    sheets = _frame(spark, SERVICE_SHEETS, rows)
    m = migration.Migration(sheets)
    parents = m.parents.collect()
    assert [(p.parent_id, p.full_name, p.email, p.phone_number) for p in parents] == [(1, "P", "", "")]
    kids = sorted((c.child_id, c.full_name, c.age) for c in m.children.collect())
    assert kids == [(1, "Ada", 6), (2, "Ada", 7)]
    att = sorted((a.attendance_id, a.child_id) for a in m.attendance.collect())
    assert att == [(1, 1), (2, 2)]
    stats = m.statistics.first()
    assert (stats.parents, stats.child_slots, stats.children, stats.attendance, stats.rejected_rows) == (1, 3, 2, 2, 1)


def _form(seq, **cells):
    base = {"response_seq": seq, "landed_file": "form_responses_20250309.csv", "submitted": "3/9/2025 10:00:00",
            "your_name": "Pat", "your_phone": "08000000001", "your_gender": "Male", "which_service": "First Service"}
    base.update(cells)
    return base


def _registry(spark, parents=(), children=(), attendance=()):
    return (_frame(spark, PARENTS, list(parents)), _frame(spark, CHILDREN, list(children)), _frame(spark, ATTENDANCE, list(attendance)))


def test_invalid_service_between_valid_responses(spark):
    f = _frame(spark, FORM_RESPONSES, [
        _form(1, child1_name="A"),
        _form(2, which_service="Evening Service", child1_name="B"),
        _form(3, which_service=" Second Service ", child1_name="C"),
        _form(4, which_service=None),
    ])
    q = {r.response_seq: r.reason for r in forms.quarantine_submissions(f).collect()}
    assert q == {2: "bad_service"}


def test_timestamp_rules(spark):
    f = _frame(spark, FORM_RESPONSES, [
        _form(1, submitted="13/45/2025 99:00:00"), _form(2, submitted="n/a"), _form(3, submitted=" "),
        _form(4, submitted="2025-03-09 23:59:59"), _form(5, submitted="3/9/2025 1:02:03 PM"),
        _form(6, submitted="3/9/2025"), _form(7, your_name=None, parent_full_name="Renamed Header"),
    ])
    staged = {r.response_seq: r for r in forms.stage_form_responses(f, dt.date(2026, 12, 27)).collect()}
    assert staged[1].attendance_date is None and staged[2].attendance_date is None
    assert staged[3].attendance_date == dt.date(2026, 12, 27)
    assert {staged[k].attendance_date for k in (4, 5, 6)} == {dt.date(2025, 3, 9)}
    assert staged[7].parent_name == "Renamed Header"
    reasons = {r.response_seq: r.reason for r in forms.quarantine_submissions(f).collect()}
    assert reasons == {1: "bad_timestamp", 2: "bad_timestamp"}


def test_child_at_two_services_counts_once_in_weekly_attendance(spark):
    att = _frame(spark, ATTENDANCE, [
        {"attendance_id": 1, "child_id": 1, "service_name": "First Service", "attendance_date": dt.date(2026, 12, 27), "was_present": True},
        {"attendance_id": 2, "child_id": 1, "service_name": "Second Service", "attendance_date": dt.date(2026, 12, 27), "was_present": True},
        {"attendance_id": 3, "child_id": 2, "service_name": "Second Service", "attendance_date": dt.date(2026, 12, 21), "was_present": None},
    ])
    row = reports.weekly_attendance(att).first()
    assert (row.week_start, row.children_attended) == (dt.date(2026, 12, 21), 1)


def test_contact_rules_and_views(spark):
    p, c, a = _registry(
        spark,
        [
            {"parent_id": 1, "full_name": "Only Secondary", "gender": "Male", "email": "", "phone_number": None, "secondary_phone_number": "0901", "is_active": True},
            {"parent_id": 2, "full_name": "Inactive", "gender": "Female", "email": "x@example.org", "is_active": False},
            {"parent_id": 3, "full_name": "Nothing", "gender": "Female", "email": "", "phone_number": "", "secondary_phone_number": "", "is_active": None},
        ],
        [{"child_id": 5, "parent_id": 2, "full_name": "Kid", "gender": "Male", "age": 4, "age_group": "Kindergarten (3-5 years)", "is_active": True}],
        [
            {"attendance_id": 1, "child_id": 5, "service_name": "First Service", "attendance_date": dt.date(2025, 1, 5), "check_in_time": "09:00:00", "check_out_time": "08:59:59"},
            {"attendance_id": 2, "child_id": 5, "service_name": "First Service", "attendance_date": dt.date(2025, 1, 5), "check_in_time": "09:00:00", "check_out_time": "09:00:00"},
            {"attendance_id": 3, "child_id": 5, "service_name": "First Service", "attendance_date": dt.date(2025, 1, 12), "check_out_time": "08:00:00"},
        ],
    )
    assert [r.parent_id for r in quality.check_contact(p).collect()] == [3]
    assert sorted(r.parent_id for r in quality.audit_missing_contact(p).collect()) == [1, 3]
    assert reports.children_with_parents(p, c).count() == 0
    assert reports.attendance_detail(p, c, a).count() == 3
    assert reports.age_group_stats(c).first().total_children == 1
    assert [r.attendance_id for r in quality.check_time_order(a).collect()] == [1]
    tables = {"parents": p, "children": c, "attendance": a}
    rules = {(r.table_name, r.row_id, r.rule) for r in quality.validate_tables(tables).collect()}
    assert ("attendance", 2, "unique_key") in rules and ("attendance", 1, "unique_key") not in rules
    assert ("attendance", 1, "time_order") in rules


def test_long_fractions_are_not_rounded(spark):
    from rollcall.functions.text import decimal_int_or_zero, source_key

    cells = spark.createDataFrame([("6.9999999999",), ("12.0000000001",), ("12.00000000000",), ("-6.99999999999",)], "c string")
    rows = cells.select(decimal_int_or_zero("c"), source_key("c")).collect()
    assert [tuple(r) for r in rows] == [(6, None), (12, None), (12, 12), (-6, None)]


def test_second_weekly_load_adds_nothing(spark, odd):
    from rollcall import jobs
    from rollcall.plans import loads
    from rollcall.session import run_folder

    registry = loads.create_registry(spark, run_folder(spark, "registry-test"))
    first = {r.table_name: r for r in jobs.weekly_load(spark, odd, registry=registry).collect()}
    again = {r.table_name: r for r in jobs.weekly_load(spark, odd, registry=registry).collect()}
    assert all(r.rows_added > 0 for r in first.values())
    assert {t: (r.rows_before, r.rows_added) for t, r in again.items()} == {t: (r.rows_after, 0) for t, r in first.items()}


def test_changes_reach_the_written_tables(spark):
    import datetime as dt

    from rollcall.operators import changes as log
    from rollcall.schemas import TABLE_SCHEMAS

    # Made-up records: child 1 is edited, child 2 only by an edit that names no field, child 3 not at all.
    old, new = dt.datetime(2026, 1, 1), dt.datetime(2026, 5, 5)

    def record(table, **values):
        return tuple(values.get(f.name) for f in TABLE_SCHEMAS[table].fields)

    kids = [record("children", child_id=i, parent_id=1, full_name=f"Kid {i}", age=4, age_group="old", gender="Male",
                   allergies="nuts", created_at=old, updated_at=old, is_active=True) for i in (1, 2, 3)]
    children = spark.createDataFrame(kids, TABLE_SCHEMAS["children"])
    parents = spark.createDataFrame([record("parents", parent_id=1, full_name="P", gender="Male")], TABLE_SCHEMAS["parents"])
    attendance = spark.createDataFrame([], TABLE_SCHEMAS["attendance"])
    edits = [(1, new, 1, "date_of_birth", "1/6/2016"), (2, new, 1, "allergies", None), (3, new, 2, None, "x")]
    changes = spark.createDataFrame(
        [(i, at, "staff", None, child, "update", field, value) for i, at, child, field, value in edits],
        "change_id long, changed_at timestamp_ntz, changed_by string, parent_id long, child_id long, action string, field_name string, new_value string",
    )
    assert log.apply_field_updates(changes, parents, children).count() == 3
    rows = {r.child_id: r for r in log.apply_admin_changes(changes, parents, children, attendance, as_of=dt.date(2026, 6, 2))["children"].collect()}
    assert (rows[1].age, rows[1].allergies, rows[1].updated_at) == (10, None, new)
    assert (rows[2].allergies, rows[2].updated_at) == ("nuts", new)
    assert (rows[3].age_group, rows[3].updated_at) == ("old", old)
