"""Attendance with the details of its day, against changes replayed one by one."""

import datetime as dt

import pytest

from rollcall import jobs
from rollcall.schemas import AGE_GROUPS
from rollcall.sources.tables import Tables


def _date(text):
    for layout in ("%Y-%m-%d", "%d/%m/%Y"):
        try:
            return dt.datetime.strptime(text, layout).date()
        except ValueError:
            pass
    return None


def _whole(text):
    try:
        return int(text) if text.strip() == text and "_" not in text else None
    except ValueError:
        return None


def _years(born, day):
    early, late, sign = (born, day, 1) if born <= day else (day, born, -1)
    return sign * (late.year - early.year - ((late.month, late.day) < (early.month, early.day)))


def _details(child, changes, day):
    """The child's row on ``day``, after every change up to then in order."""
    row = dict(child)
    for c in changes:
        if c["changed_at"].date() > day:
            break
        field, value = c["field_name"], c["new_value"]
        if c["action"] == "deactivate":
            row["is_active"] = False
        elif field in ("age", "date_of_birth") and value is not None:
            typed = _whole(value) if field == "age" else _date(value)
            row[field] = row[field] if typed is None else typed
        elif c["action"] == "update":
            row[field] = value
    age = _years(row["date_of_birth"], day) if row["date_of_birth"] else row["age"]
    group = row["age_group"]
    if age is not None:
        group = "Unknown" if age < 0 else [label for low, label in AGE_GROUPS if low <= age][-1]
    return row["full_name"], row["special_needs"], row["allergies"], age, group, row["is_active"]


@pytest.mark.parametrize("tables", ["odd", "sf001"])
def test_details_equal_changes_replayed_one_by_one(spark, request, tables):
    folder = request.getfixturevalue(tables)
    t = Tables(spark, folder)
    children = {r.child_id: r.asDict() for r in t.children.collect()}
    log = {r.change_id: r.asDict() for r in t.admin_changes.collect()}
    by_child = {}
    for c in sorted(log.values(), key=lambda c: (c["changed_at"], c["change_id"])):
        if c["child_id"] is not None and c["parent_id"] is None and c["action"] in ("update", "deactivate"):
            by_child.setdefault(c["child_id"], []).append(c)
    want = {
        r.attendance_id: (r.child_id, r.attendance_date, *_details(children[r.child_id], by_child.get(r.child_id, []), r.attendance_date))
        for r in t.attendance.collect()
        if r.child_id in children
    }
    got = jobs.registry_as_of(spark, folder).collect()
    assert len(got) == len(want)
    assert {r[0]: tuple(r)[1:] for r in got} == want
    changed = [a for a, r in want.items() if r[2] != children[r[0]]["full_name"]]
    assert changed or tables == "odd"
