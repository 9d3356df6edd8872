import pytest

from rollcall.plans import migration as m
from rollcall.sources.tables import read_table
from tests.compare import assert_matches_sql

CASES = [
    ("migrate_parents", m.migrate_parents, m.MIGRATE_PARENTS_SQL),
    ("migrate_children", m.migrate_children, m.MIGRATE_CHILDREN_SQL),
    ("migrate_attendance", m.migrate_attendance, m.MIGRATE_ATTENDANCE_SQL),
    ("migration_statistics", m.migration_statistics, m.MIGRATION_STATISTICS_SQL),
    ("sheet_child_slots", m.sheet_child_slots, m.SHEET_CHILD_SLOTS_SQL),
    ("dedupe_parents_by_phone", m.dedupe_parents_by_phone, m.DEDUPE_PARENTS_BY_PHONE_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_migration_matches_sql(spark, request, which, name, fn, sql):
    folder = request.getfixturevalue(which)
    sheets = read_table(spark, folder, "service_sheets")
    assert_matches_sql(fn(sheets), folder, sql)
