import pytest

from rollcall.operators import changes as ch
from rollcall.sources.tables import Tables
from tests.compare import assert_matches_sql

CASES = [
    ("apply_field_updates", lambda t: ch.apply_field_updates(t.admin_changes, t.parents, t.children), ch.APPLY_FIELD_UPDATES_SQL),
    ("soft_delete", lambda t: ch.soft_delete(t.admin_changes, t.parents, t.children), ch.SOFT_DELETE_SQL),
    ("cascade_delete", lambda t: ch.cascade_delete(t.admin_changes, t.parents, t.children, t.attendance), ch.CASCADE_DELETE_SQL),
    ("change_summary", lambda t: ch.change_summary(t.admin_changes, t.parents, t.children, t.attendance), ch.APPLY_ADMIN_CHANGES_SQL),
    ("derive_child_fields", lambda t: ch.derive_child_fields(t.children), ch.DERIVE_CHILD_FIELDS_SQL),
    ("stale_age_groups", lambda t: ch.stale_age_groups(t.children), ch.STALE_AGE_GROUPS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_changes_match_sql(spark, request, which, name, fn, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(fn(Tables(spark, folder)), folder, sql)


def test_applied_tables_lose_only_deleted_rows(spark, odd):
    t = Tables(spark, odd)
    new = ch.apply_admin_changes(t.admin_changes, t.parents, t.children, t.attendance)
    summary = {r.table_name: r for r in ch.change_summary(t.admin_changes, t.parents, t.children, t.attendance).collect()}
    for name in ("parents", "children", "attendance"):
        assert new[name].count() == summary[name].rows_after
    assert new["parents"].columns == t.parents.columns
    assert new["children"].columns == t.children.columns
